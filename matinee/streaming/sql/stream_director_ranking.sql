-- The director ranking once every update has arrived.
-- uses: updated_director_scores
SELECT * FROM updated_director_scores ORDER BY score_ponderado DESC, director
