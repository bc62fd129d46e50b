-- Per genre and KPI group, the films and revenue taken in and left out.
-- uses: clean_movies
SELECT
    genre,
    kpi,
    count(*) FILTER (taken) AS films_in,
    count(*) FILTER (NOT taken) AS films_out,
    sum(if(taken, global_box_office, 0)) AS revenue_in,
    sum(if(taken, 0, global_box_office)) AS revenue_out,
    count(*) FILTER (taken AND global_box_office = 0) AS zero_revenue_in
FROM (
    SELECT
        genre,
        global_box_office,
        production_budget > 0 AS roi,
        true AS temporada,
        director IS NOT NULL AND global_box_office > 0 AS directores,
        opening_day_sales > 0 AND us_box_office > 0 AS arranque
    FROM clean_movies
)
UNPIVOT (taken FOR kpi IN (roi, temporada, directores, arranque))
GROUP BY genre, kpi
