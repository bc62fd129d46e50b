-- One row for each update that changed its film, with the period in which it held.
-- uses: clean_updates
WITH reports AS (
    SELECT *,
        (genre, director, production_budget, us_box_office, global_box_office, opening_day_sales, first_week_us_sales)
            AS figures
    FROM clean_updates
    WHERE exported_at IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY title, release_year, exported_at)
),
changes AS (
    SELECT * FROM reports
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY title, release_year ORDER BY exported_at)
)
SELECT update_id, title, release_year, genre, director, global_box_office,
    row_number() OVER film::INTEGER AS version_no,
    exported_at AS valid_from,
    lead(exported_at) OVER film AS valid_to,
    global_box_office - lag(global_box_office) OVER film AS revenue_change
FROM changes
WINDOW film AS (PARTITION BY title, release_year ORDER BY exported_at)
