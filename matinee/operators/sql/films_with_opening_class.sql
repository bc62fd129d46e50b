-- The films whose opening is known, with its ratio and class.
-- uses: films_with_opening_ratio
SELECT *,
    CASE
        WHEN ratio_arranque >= 0.15::DOUBLE THEN 'explota_y_cae'
        WHEN ratio_arranque >= 0.08::DOUBLE THEN 'arranque_normal'
        ELSE 'traccion_sostenida'
    END AS tipo_arranque
FROM films_with_opening_ratio
