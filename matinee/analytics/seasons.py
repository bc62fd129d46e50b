"""Revenue reports by release month and season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    month,
    rank,
    when,
)

from matinee.functions import measures as M
from matinee.functions.parsing import to_date_like, to_iso_date
from matinee.operators.measures import with_release_season, with_season
from matinee.operators.ordering import top_per_group


def seasons_from_mixed_dates(films: DataFrame) -> DataFrame:
    """Aggregate film count and revenue by month and date format, parsing ISO, dd-mm-yyyy and mm/dd/yyyy dates."""
    parsed_dates = {
        "iso": to_iso_date("release_date"),
        "day_first": to_date_like(
            "release_date", r"\A *(\d\d)-(\d\d)-(\d{4}) *\z", day=1, month=2, year=3
        ),
        "month_first": to_date_like(
            "release_date", r"\A *(\d\d)/(\d\d)/(\d{4}) *\z", month=1, day=2, year=3
        ),
    }
    matched_format = coalesce(
        *(when(isnotnull(fmt), fmt) for fmt in parsed_dates), lit("none")
    )
    return (
        films.withColumns(parsed_dates)
        .groupBy(
            matched_format.alias("date_form"),
            month(coalesce(*parsed_dates)).alias("mes"),
        )
        .agg(
            count("*").alias("peliculas"),
            F.sum("global_box_office").alias("revenue_total"),
        )
        .transform(with_season)
        .select("date_form", "mes", "temporada", "peliculas", "revenue_total")
    )


def top_films_per_season(films: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` highest-grossing films per season, with their share of the season's total revenue."""
    film_columns = ["title", "genre", "release_year"]
    season_df = with_release_season(films).select(
        "temporada", *film_columns, "global_box_office"
    )
    season_totals = season_df.groupBy("temporada").agg(
        F.sum("global_box_office").alias("season_total")
    )
    season_share = M.share(col("global_box_office"), col("season_total"))
    return (
        top_per_group(
            season_df, ["temporada"], [desc("global_box_office"), *film_columns], n
        )
        .join(broadcast(season_totals), "temporada")
        .select(
            "temporada",
            "place",
            *film_columns,
            "global_box_office",
            season_share.alias("season_share")
        )
    )


def filter_known_revenue_and_season(films: DataFrame) -> DataFrame:
    """Add the ``temporada`` column and keep films whose revenue and season are both known."""
    return with_release_season(films).filter(
        M.has_revenue() & (col("temporada") != M.UNDATED)
    )


def best_season_by_genre(films: DataFrame) -> DataFrame:
    """Rank each genre's seasons by mean revenue, with the lift over the genre's mean across all seasons."""
    genre_window = Window.partitionBy("genre")
    genre_mean = F.sum("revenue").over(genre_window) / F.sum("peliculas").over(
        genre_window
    )
    return (
        filter_known_revenue_and_season(films)
        .groupBy("genre", "temporada")
        .agg(count("*").alias("peliculas"), F.sum("global_box_office").alias("revenue"))
        .withColumn("revenue_promedio", col("revenue") / col("peliculas"))
        .withColumn("lift", col("revenue_promedio") / genre_mean)
        .withColumn(
            "place", rank().over(genre_window.orderBy(desc("revenue_promedio")))
        )
        .drop("revenue")
    )
