-- Per numeric movie column, its cells by kind and the range of its numbers.
-- uses: numeric_columns, numeric_cells
WITH cells AS (SELECT * FROM numeric_cells WHERE NOT is_new),
commonest AS (
    SELECT column_name, cell AS top_unreadable
    FROM cells
    WHERE cell IS NOT NULL AND parsed IS NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT
    column_name,
    count(is_new) - count(cell) AS null_cells,
    count(parsed) - count(number) AS nan_cells,
    count(cell) - count(parsed) AS unreadable_cells,
    count(number) AS number_cells,
    count(*) FILTER (number = 0) AS zero_cells,
    count(*) FILTER (number < 0) AS negative_cells,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    any_value(top_unreadable) AS top_unreadable
FROM numeric_columns LEFT JOIN cells USING (column_name) LEFT JOIN commonest USING (column_name)
GROUP BY column_name
