"""Market share by genre and revenue concentration within each genre."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit

from matinee.functions import measures as M
from matinee.operators.ordering import with_running_totals
from matinee.storage.scratch import materialize


def genre_share_by_year(films: DataFrame) -> DataFrame:
    """Compute revenue, market share, year-over-year growth and a rolling five-year total per genre and year."""
    yearly = films.groupBy("genre", "release_year").agg(
        count("*").alias("peliculas"), F.sum("global_box_office").alias("revenue_total")
    )
    # Cast to long: years are not range-checked, and a window frame preceding the minimum int would overflow.
    genre_window = Window.partitionBy("genre").orderBy(col("release_year").cast("long"))
    revenue = col("revenue_total")
    total = F.sum("revenue_total")
    return yearly.select(
        "*",
        M.share(revenue, total.over(Window.partitionBy("release_year"))).alias(
            "year_share"
        ),
        M.share(revenue, total.over(genre_window.rangeBetween(-1, -1))).alias(
            "growth_factor"
        ),
        total.over(genre_window.rangeBetween(-4, 0)).alias("revenue_5y"),
    )


def revenue_concentration(films: DataFrame) -> DataFrame:
    """Compute each genre's Gini coefficient, the number of films earning 80% of revenue, and the top 1%'s share."""
    revenue_groups = materialize(
        films.filter(M.has_revenue())
        .groupBy("genre", "global_box_office")
        .agg(count("*").alias("films"), F.sum("global_box_office").alias("revenue"))
    )
    film_revenue = col("global_box_office")
    needed_for_80_pct = (4 * col("revenue_total") - 5 * col("revenue_after")) / (
        5 * film_revenue
    )
    needed_for_top_1_pct = ceil(col("films_total") / 100) - col("films_after")
    # Mean of the Gini weights 2i - n - 1 over the ranks of films tied on revenue.
    gini_weight = col("films_before") - col("films_after")
    return (
        with_running_totals(
            revenue_groups, ["genre"], "global_box_office", ["films", "revenue"]
        )
        .groupBy("genre")
        .agg(
            F.sum("films").alias("peliculas"),
            F.sum("revenue").alias("revenue_total"),
            (
                F.sum(gini_weight * col("revenue"))
                / (F.sum("films") * F.sum("revenue"))
            ).alias("gini"),
            F.sum(_count_selected_films(needed_for_80_pct)).alias("films_for_80"),
            (
                F.sum(_count_selected_films(needed_for_top_1_pct) * film_revenue)
                / F.sum("revenue")
            ).alias("top_share"),
        )
    )


def _count_selected_films(remaining: Column) -> Column:
    """Count the films to select from a revenue group, given how many are still needed after all higher groups."""
    return ceil(least(greatest(remaining, lit(0)), col("films")))
