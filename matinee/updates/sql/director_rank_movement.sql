-- Every director's score and place before and after the later exports are merged.
-- uses: director_ranking, updated_director_scores
WITH earlier AS (
    SELECT director, score_ponderado AS score_before, rank() OVER (ORDER BY score_ponderado DESC) AS place_before
    FROM director_ranking
),
later AS (
    SELECT director, score_ponderado AS score_after, rank() OVER (ORDER BY score_ponderado DESC) AS place_after
    FROM updated_director_scores
)
SELECT director, score_before, score_after, place_before, place_after,
    CASE
        WHEN place_before IS NULL THEN 'entered'
        WHEN place_after IS NULL THEN 'left'
        WHEN place_after < place_before THEN 'up'
        WHEN place_after > place_before THEN 'down'
        ELSE 'same'
    END AS movement
FROM earlier FULL JOIN later USING (director)
