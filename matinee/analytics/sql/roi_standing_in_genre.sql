-- Every film's place and percentile among the returns of its genre.
-- uses: films_with_roi
SELECT title, genre, release_year, roi,
    rank() OVER (PARTITION BY genre ORDER BY roi DESC) AS place,
    cume_dist() OVER (PARTITION BY genre ORDER BY roi) AS roi_percentile
FROM films_with_roi
