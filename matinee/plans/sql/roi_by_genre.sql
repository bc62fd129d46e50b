-- Mean and exact median return per genre.
-- uses: films_with_roi
SELECT
    genre,
    avg(roi) AS roi_promedio,
    median(roi) AS roi_mediana,
    count(*) AS peliculas,
    sum(global_box_office) AS revenue_total
FROM films_with_roi
GROUP BY genre
ORDER BY roi_promedio DESC, genre
