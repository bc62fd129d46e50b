-- The ROI table of each delivery day, from the catalogue as it stood at the end of that day.
-- uses: clean_movies, clean_updates
WITH days AS (SELECT DISTINCT arrived_at::DATE AS snapshot_day FROM movie_updates),
winners AS (
    SELECT snapshot_day, title, release_year, genre, production_budget, global_box_office
    FROM clean_updates
    JOIN (SELECT update_id, arrived_at FROM movie_updates) USING (update_id)
    JOIN days ON arrived_at::DATE <= snapshot_day
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_day, title, release_year ORDER BY exported_at DESC NULLS LAST, update_id DESC
    ) = 1
),
originals AS (
    SELECT snapshot_day, title, release_year, genre, production_budget, global_box_office FROM clean_movies, days
)
SELECT snapshot_day, genre, avg(roi) AS roi_promedio, median(roi) AS roi_mediana, count(*) AS peliculas,
    sum(global_box_office) AS revenue_total
FROM (
    SELECT *, (global_box_office - production_budget) / production_budget AS roi
    FROM (FROM originals ANTI JOIN winners USING (snapshot_day, title, release_year) UNION ALL FROM winners)
    WHERE production_budget > 0
)
GROUP BY snapshot_day, genre
