-- The rows and revenue of the seven KPI tables once the later exports are merged.
-- uses: upsert_movies
WITH films AS (
    SELECT
        genre,
        director,
        global_box_office AS revenue,
        production_budget > 0 AS has_budget,
        CASE WHEN opening_day_sales > 0 AND us_box_office > 0 THEN opening_day_sales / us_box_office END AS ratio,
        regexp_replace(regexp_replace(trim(release_date, ' '), '^\d{4}$', '\0-1'), '^\d{4}-\d\d?$', '\0-1') AS written,
        month(TRY_CAST(regexp_extract(written, '^(\d{4}-\d\d?-\d\d?)($|[ T])', 1) AS DATE)) % 12 // 3 AS season
    FROM upsert_movies
)
SELECT 'curated/kpi_roi/revenue_por_pelicula' AS table_path, count(*) AS row_count, sum(revenue) AS revenue_sum
FROM films WHERE has_budget
UNION ALL
SELECT 'curated/kpi_roi/roi_por_genero', count(DISTINCT genre), sum(revenue) FROM films WHERE has_budget
UNION ALL
SELECT 'curated/kpi_temporada/ventas_por_temporada', count(DISTINCT coalesce(season, -1)), sum(revenue) FROM films
UNION ALL
SELECT 'curated/kpi_temporada/top_peliculas', count(*), sum(revenue)
FROM (SELECT revenue FROM films ORDER BY revenue DESC LIMIT 100)
UNION ALL
SELECT 'curated/kpi_directores/ranking_directores', count(DISTINCT director), sum(revenue)
FROM films WHERE director IS NOT NULL AND revenue > 0
UNION ALL
SELECT 'curated/kpi_arranque/arranque_por_pelicula', count(ratio), NULL FROM films
UNION ALL
SELECT 'curated/kpi_arranque/arranque_por_genero', count(DISTINCT (genre, ratio >= 0.08, ratio >= 0.15)), NULL
FROM films WHERE ratio IS NOT NULL
