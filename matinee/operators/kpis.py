"""The seven KPI tables, each a function of the cleaned films.

Their Spanish column names and labels are what the lake's readers depend on. ``peliculas`` counts
rows rather than titles: cleaning leaves no film untitled, and this way the titles are never read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, median

from matinee.functions import measures as M
from matinee.functions.parsing import to_number
from matinee.operators.measures import (
    with_opening,
    with_release_month,
    with_roi,
    with_season,
)
from matinee.operators.medians import with_median_input

# Film columns that the director table averages if the films have them, and the names of those means.
_OPTIONAL_DIRECTOR_MEANS = {"roi": "roi_promedio", "imdb_rating": "rating_promedio"}


def sort_for_report(table: DataFrame, measure: str | None = None) -> DataFrame:
    """Sort by a measure, highest first, then by the other columns, so that ties always fall the same way."""
    leading = [desc(measure)] if measure else []
    return table.orderBy(*leading, *(name for name in table.columns if name != measure))


def revenue_by_film(films: DataFrame) -> DataFrame:
    """Revenue and return of every film with a budget, highest revenue first."""
    table = films.select(
        "title",
        "release_year",
        "genre",
        "global_box_office",
        "us_box_office",
        "production_budget",
    )
    # The return follows from the other columns, so it breaks no tie and need not be shuffled.
    return with_roi(sort_for_report(table, "global_box_office"))


def roi_by_genre(films: DataFrame) -> DataFrame:
    """Mean and exact median return per genre, best mean first. ``films`` are scanned at least twice."""
    returns = with_median_input(with_roi(films), ["genre"], "roi", "middle_roi")
    table = returns.groupBy("genre").agg(
        avg("roi").alias("roi_promedio"),
        median("middle_roi").alias("roi_mediana"),
        count("*").alias("peliculas"),
        F.sum("global_box_office").alias("revenue_total"),
    )
    return sort_for_report(table, "roi_promedio")


def sales_by_season(
    films: DataFrame, calendar: M.Calendar = M.SOUTHERN, date_format: str | None = None
) -> DataFrame:
    """Total and mean revenue per release season, all years pooled, highest total first."""
    dated = with_season(with_release_month(films, date_format), calendar)
    table = dated.groupBy("temporada").agg(
        F.sum("global_box_office").alias("revenue_total"),
        avg("global_box_office").alias("revenue_promedio"),
        count("*").alias("peliculas"),
    )
    return sort_for_report(table, "revenue_total")


def top_films(films: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` films with the highest global revenue."""
    table = films.select("title", "genre", "release_year", "global_box_office")
    return sort_for_report(table, "global_box_office").limit(n)


def director_stats(films: DataFrame) -> DataFrame:
    """Per director, over their films with known revenue: the count, mean and total revenue.

    Mean return and mean rating are added if the films have ``roi`` and ``imdb_rating``.
    """
    optional_means = [
        avg(to_number(source)).alias(mean)
        for source, mean in _OPTIONAL_DIRECTOR_MEANS.items()
        if source in films.columns
    ]
    return (
        films.filter(M.counts_for_director())
        .groupBy("director")
        .agg(
            count("*").alias("peliculas"),
            avg("global_box_office").alias("revenue_promedio"),
            F.sum("global_box_office").alias("revenue_total"),
            *optional_means,
        )
    )


def director_scores(films: DataFrame) -> DataFrame:
    """``director_stats`` with the weighted score ``score_ponderado``, in no order."""
    score = M.weighted_score(col("revenue_promedio"), col("peliculas"))
    return director_stats(films).withColumn("score_ponderado", score)


def director_ranking(films: DataFrame) -> DataFrame:
    """All directors by weighted score, best first."""
    return sort_for_report(director_scores(films), "score_ponderado")


def opening_by_film(films: DataFrame) -> DataFrame:
    """The opening ratio and class of every film that has them, fastest opening first."""
    table = films.select(
        "title", "genre", "release_year", "opening_day_sales", "us_box_office"
    )
    # Ratio and class follow from the other columns, so they need not be shuffled.
    return with_opening(table.orderBy(M.opening_ratio().desc(), *table.columns))


def opening_by_genre(films: DataFrame) -> DataFrame:
    """How many films of each genre fall in each opening class."""
    table = (
        with_opening(films)
        .groupBy("genre", "tipo_arranque")
        .agg(count("*").alias("peliculas"))
    )
    return sort_for_report(table)
