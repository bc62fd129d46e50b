-- Slow openers with at least the median US revenue of their genre and year.
-- uses: films_with_opening_class
SELECT title, genre, release_year, us_box_office, ratio_arranque, peer_median,
    rank() OVER (PARTITION BY release_year ORDER BY us_box_office DESC) AS place
FROM (
    SELECT *, median(us_box_office) OVER (PARTITION BY genre, release_year) AS peer_median
    FROM films_with_opening_class
)
WHERE tipo_arranque = 'traccion_sostenida' AND us_box_office >= peer_median
