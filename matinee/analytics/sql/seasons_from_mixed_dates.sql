-- Films and revenue by month and by the way the date is written.
-- uses: films_with_day
WITH read AS (
    SELECT global_box_office, release_day AS iso, trim(release_date, ' ') AS written,
        CASE WHEN regexp_full_match(written, '\d\d-\d\d-\d{4}') THEN try_strptime(written, '%d-%m-%Y') END AS day_first,
        CASE WHEN regexp_full_match(written, '\d\d/\d\d/\d{4}') THEN try_strptime(written, '%m/%d/%Y') END AS us
    FROM films_with_day
),
months AS (
    SELECT
        CASE
            WHEN iso IS NOT NULL THEN 'iso'
            WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN us IS NOT NULL THEN 'month_first'
            ELSE 'none'
        END AS date_form,
        month(coalesce(iso, day_first, us))::INTEGER AS mes,
        count(*) AS peliculas,
        sum(global_box_office) AS revenue_total
    FROM read
    GROUP BY ALL
)
SELECT date_form, mes,
    coalesce(['verano_uy', 'otono', 'invierno', 'primavera'][mes % 12 // 3 + 1], 'sin_fecha') AS temporada,
    peliculas, revenue_total
FROM months
