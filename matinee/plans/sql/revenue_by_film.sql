-- Revenue and return of every film with a budget.
-- uses: films_with_roi
SELECT title, release_year, genre, global_box_office, us_box_office, production_budget, roi
FROM films_with_roi
ORDER BY global_box_office DESC, title, release_year, genre, us_box_office, production_budget
