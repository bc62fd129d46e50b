-- Each delivered movie record, compared cell by cell with the stored films of its title and year.
-- uses: clean_landed_movies, clean_movies, delivered_headers
WITH compared AS (
    SELECT record_id, file_id, record.title, record.release_year, count(peer.title) AS peers, [
        if(bool_or(record.genre IS NOT DISTINCT FROM peer.genre), NULL, 'genre'),
        if(bool_or(record.director IS NOT DISTINCT FROM peer.director), NULL, 'director'),
        if(bool_or(record.release_date IS NOT DISTINCT FROM peer.release_date), NULL, 'release_date'),
        if(bool_or(record.production_budget IS NOT DISTINCT FROM peer.production_budget), NULL, 'production_budget'),
        if(bool_or(record.us_box_office IS NOT DISTINCT FROM peer.us_box_office), NULL, 'us_box_office'),
        if(bool_or(record.global_box_office IS NOT DISTINCT FROM peer.global_box_office), NULL, 'global_box_office'),
        if(bool_or(record.opening_day_sales IS NOT DISTINCT FROM peer.opening_day_sales), NULL, 'opening_day_sales'),
        if(bool_or(record.first_week_us_sales IS NOT DISTINCT FROM peer.first_week_us_sales),
            NULL, 'first_week_us_sales'),
        if(bool_or(record.imdb_rating IS NOT DISTINCT FROM peer.imdb_rating), NULL, 'imdb_rating'),
        if(bool_or(record.rotten_tomatoes_score IS NOT DISTINCT FROM peer.rotten_tomatoes_score),
            NULL, 'rotten_tomatoes_score'),
        if(bool_or(record.synopsis IS NOT DISTINCT FROM peer.synopsis), NULL, 'synopsis')
    ] AS unmatched
    FROM (SELECT *, row_number() OVER () AS record_id FROM clean_landed_movies) AS record
    LEFT JOIN clean_movies AS peer ON record.title = peer.title AND record.release_year = peer.release_year
    GROUP BY ALL
),
judged AS (
    SELECT *, list_sort([name FOR name IN unmatched IF list_contains(column_names, name)]) AS changed
    FROM compared JOIN delivered_headers USING (file_id)
)
SELECT file_id, title, release_year,
    CASE WHEN release_year IS NULL THEN 'no_year' WHEN peers = 0 THEN 'new' WHEN len(changed) > 0 THEN 'changed'
        ELSE 'same' END AS status,
    CASE WHEN status = 'changed' THEN array_to_string(changed, ',') END AS changed_columns
FROM judged
