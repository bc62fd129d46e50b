-- The opening ratio and class of every film that has them.
-- uses: films_with_opening_class
SELECT title, genre, release_year, opening_day_sales, us_box_office, ratio_arranque, tipo_arranque
FROM films_with_opening_class
ORDER BY ratio_arranque DESC, title, genre, release_year, opening_day_sales, us_box_office
