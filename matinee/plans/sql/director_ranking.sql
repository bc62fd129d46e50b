-- All directors by mean revenue, weighted by their number of films.
-- uses: director_stats
SELECT *, revenue_promedio * ln(1 + peliculas) AS score_ponderado
FROM director_stats
ORDER BY score_ponderado DESC, director
