-- The 100 highest-grossing films of each season, with their share of its revenue.
-- uses: films_with_season
SELECT
    temporada,
    row_number() OVER (season ORDER BY global_box_office DESC, title, genre, release_year)::INTEGER AS place,
    title, genre, release_year, global_box_office,
    global_box_office / nullif(greatest(sum(global_box_office) OVER season, 0), 0) AS season_share
FROM films_with_season
WINDOW season AS (PARTITION BY temporada)
QUALIFY place <= 100
