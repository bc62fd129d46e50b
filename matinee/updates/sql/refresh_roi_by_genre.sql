-- The ROI table after the later exports are merged, beside its old values.
-- uses: roi_by_genre, upsert_movies
WITH fresh AS (
    SELECT genre, avg(roi) AS roi_promedio, median(roi) AS roi_mediana, count(*) AS peliculas,
        sum(global_box_office) AS revenue_total
    FROM (
        SELECT *, (global_box_office - production_budget) / production_budget AS roi
        FROM upsert_movies
        WHERE production_budget > 0
    )
    GROUP BY genre
)
SELECT genre, fresh.roi_promedio, fresh.roi_mediana, coalesce(fresh.peliculas, 0) AS peliculas, fresh.revenue_total,
    coalesce(stale.peliculas, 0) AS peliculas_before, stale.roi_promedio AS roi_promedio_before
FROM fresh FULL JOIN roi_by_genre AS stale USING (genre)
