-- Return and break-even rate for each tenth of films by budget.
-- uses: films_with_roi
SELECT
    decile::INTEGER AS decile,
    count(*) AS peliculas,
    min(production_budget) AS budget_min,
    max(production_budget) AS budget_max,
    avg(roi) AS roi_promedio,
    median(roi) AS roi_mediana,
    sum(global_box_office) / sum(production_budget) AS revenue_per_budget,
    count(*) FILTER (global_box_office >= production_budget) / count(*) AS break_even_share
FROM (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY production_budget) - 1) // count(*) OVER () AS decile
    FROM films_with_roi
)
GROUP BY decile
