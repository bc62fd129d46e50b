-- Per genre and review score, its linear and rank correlation with return.
-- uses: films_with_roi
WITH ranked AS (
    SELECT genre, measure, score, roi,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank,
        (rank() OVER by_roi + count(*) OVER by_roi) / 2 AS roi_rank
    FROM films_with_roi UNPIVOT (score FOR measure IN (imdb_rating, rotten_tomatoes_score))
    WHERE global_box_office > 0 AND score BETWEEN 0 AND if(measure = 'imdb_rating', 10, 100)
    WINDOW
        by_score AS (PARTITION BY genre, measure ORDER BY score),
        by_roi AS (PARTITION BY genre, measure ORDER BY roi)
)
SELECT genre, measure, peliculas, if(is_defined, pearson, NULL) AS pearson, if(is_defined, spearman, NULL) AS spearman
FROM (
    SELECT genre, measure, count(*) AS peliculas, corr(score, roi) AS pearson, corr(score_rank, roi_rank) AS spearman,
        count(*) >= 3 AND count(DISTINCT score) > 1 AND count(DISTINCT roi) > 1 AS is_defined
    FROM ranked
    GROUP BY genre, measure
)
