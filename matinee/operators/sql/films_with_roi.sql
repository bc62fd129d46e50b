-- The films that have a budget, with their return.
-- uses: clean_movies
SELECT *, (global_box_office - production_budget) / production_budget AS roi
FROM clean_movies
WHERE production_budget > 0
