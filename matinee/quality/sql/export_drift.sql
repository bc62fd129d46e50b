-- Per numeric column, the medians of the catalogue and of later exports, and the gap between their distributions.
-- uses: numeric_columns, numeric_cells
WITH shares AS (
    SELECT *,
        count(*) FILTER (NOT is_new) OVER up_to / nullif(count(*) FILTER (NOT is_new) OVER whole, 0) AS old_share,
        count(*) FILTER (is_new) OVER up_to / nullif(count(*) FILTER (is_new) OVER whole, 0) AS new_share
    FROM numeric_cells
    WHERE number IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY number)
)
SELECT
    column_name,
    count(*) FILTER (NOT is_new) AS old_values,
    count(*) FILTER (is_new) AS new_values,
    median(number) FILTER (NOT is_new) AS old_median,
    median(number) FILTER (is_new) AS new_median,
    max(abs(old_share - new_share)) AS max_gap
FROM numeric_columns LEFT JOIN shares USING (column_name)
GROUP BY column_name
