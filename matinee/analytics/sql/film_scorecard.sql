-- Every film with all four KPI measures.
-- uses: films_with_season, director_ranking
SELECT
    title, genre, director, release_year, release_decade, global_box_office,
    CASE WHEN production_budget > 0 THEN (global_box_office - production_budget) / production_budget END AS roi,
    mes,
    temporada,
    CASE WHEN opening_day_sales > 0 AND us_box_office > 0 THEN opening_day_sales / us_box_office END AS ratio_arranque,
    CASE
        WHEN ratio_arranque >= 0.15::DOUBLE THEN 'explota_y_cae'
        WHEN ratio_arranque >= 0.08::DOUBLE THEN 'arranque_normal'
        WHEN ratio_arranque IS NOT NULL THEN 'traccion_sostenida'
    END AS tipo_arranque,
    score_ponderado
FROM films_with_season LEFT JOIN director_ranking USING (director)
