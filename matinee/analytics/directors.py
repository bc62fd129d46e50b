"""Director rankings, extended with ROI and broken down by genre and by year.

Window functions run on rows pre-aggregated by director and genre or year, not on individual films,
so a placeholder director credited with a large share of all films does not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lag

from matinee.functions import measures as M
from matinee.operators.kpis import director_ranking
from matinee.operators.ordering import top_per_group


def director_ranking_with_roi(films: DataFrame) -> DataFrame:
    """Return the director ranking with mean ROI. Films without a budget still count toward all other metrics."""
    return director_ranking(films.withColumn("roi", M.roi()))


def top_directors_per_genre(films: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` directors per genre by score, with the share of their films in that genre."""
    film_count = col("peliculas")
    scored = (
        films.filter(M.counts_for_director())
        .groupBy("genre", "director")
        .agg(
            count("*").alias("peliculas"),
            avg("global_box_office").alias("revenue_promedio"),
        )
        .withColumn(
            "score_ponderado", M.weighted_score(col("revenue_promedio"), film_count)
        )
        .withColumn(
            "genre_focus",
            film_count / F.sum(film_count).over(Window.partitionBy("director")),
        )
    )
    top_directors = top_per_group(
        scored, ["genre"], [desc("score_ponderado"), "director"], n
    )
    return top_directors.select("genre", "place", *scored.drop("genre").columns)


def director_track_record(films: DataFrame) -> DataFrame:
    """Compute each director's cumulative score before and after every year in which they released a film."""
    director_window = Window.partitionBy("director").orderBy("release_year")
    films_to_date = col("films_to_date")
    return (
        films.filter(M.counts_for_director())
        .groupBy("director", "release_year")
        .agg(
            count("*").alias("peliculas"),
            F.sum("global_box_office").alias("revenue_total"),
        )
        .withColumn("films_to_date", F.sum("peliculas").over(director_window))
        .withColumn(
            "score_to_date",
            M.weighted_score(
                F.sum("revenue_total").over(director_window) / films_to_date,
                films_to_date,
            ),
        )
        .withColumn("previous_year", lag("release_year").over(director_window))
        .withColumn("score_before", lag("score_to_date").over(director_window))
    )
