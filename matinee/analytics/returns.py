"""ROI analysis by budget, genre and review score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    lit,
    median,
    stddev_pop,
    try_divide,
    when,
)

from matinee.functions import measures as M
from matinee.operators.measures import with_roi
from matinee.operators.medians import with_median_input
from matinee.operators.ordering import with_ranks, with_running_totals
from matinee.schema import SCORE_SCALES
from matinee.storage.scratch import materialize

_MIN_FILMS_FOR_CORRELATION = 3


def roi_by_budget_decile(films: DataFrame) -> DataFrame:
    """Compute ROI and break-even rate per exact budget decile; equal budgets fall in the same decile."""
    roi_df = materialize(
        with_roi(films).select("production_budget", "global_box_office", "roi")
    )
    budget = col("production_budget")
    revenue = col("global_box_office")
    return (
        with_median_input(
            roi_df.withColumn("decile", _budget_decile(roi_df)),
            ["decile"],
            "roi",
            "middle_roi",
        )
        .groupBy("decile")
        .agg(
            count("*").alias("peliculas"),
            F.min(budget).alias("budget_min"),
            F.max(budget).alias("budget_max"),
            avg("roi").alias("roi_promedio"),
            median("middle_roi").alias("roi_mediana"),
            (F.sum(revenue) / F.sum(budget)).alias("revenue_per_budget"),
            (count_if(revenue >= budget) / count("*")).alias("break_even_share"),
        )
    )


def _budget_decile(films: DataFrame) -> Column:
    """Collect each decile's minimum budget and build an expression that assigns deciles without shuffling films."""
    budget_counts = materialize(
        films.groupBy("production_budget").agg(count("*").alias("films"))
    )
    lower_bounds = (
        with_running_totals(budget_counts, [], "production_budget", ["films"])
        .groupBy(expr("1 + 10 * films_before div films_total"))
        .agg(F.min("production_budget"))
    )
    decile = lit(1)
    for decile_number, min_budget in sorted(lower_bounds.collect()):
        decile = when(col("production_budget") >= min_budget, decile_number).otherwise(
            decile
        )
    return decile


def roi_standing_in_genre(films: DataFrame) -> DataFrame:
    """Compute each film's exact ROI rank and percentile within its genre."""
    roi_df = with_roi(films).select("title", "genre", "release_year", "roi")
    group_size = col("peers")
    num_above = col("above")
    return with_ranks(roi_df, ["genre"], "roi").select(
        *roi_df.columns,
        (num_above + 1).alias("place"),
        ((group_size - num_above) / group_size).alias("roi_percentile"),
    )


def rating_roi_correlation(films: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations between each review score and ROI, per genre."""
    scored = (
        with_roi(films.filter(M.has_revenue()))
        .withColumns(
            {name: M.valid_score(name, scale) for name, scale in SCORE_SCALES.items()}
        )
        .unpivot(["genre", "roi"], list(SCORE_SCALES), "measure", "score")
        .filter("score IS NOT NULL")
    )
    mean_rank = (col("below") + 1 + col("peers") - col("above")) / 2
    for column in ("score", "roi"):
        ranked = with_ranks(scored, ["genre", "measure"], column)
        scored = ranked.select(*scored.columns, mean_rank.alias(f"{column}_rank"))
    return scored.groupBy("genre", "measure").agg(
        count("*").alias("peliculas"),
        _correlation("score", "roi").alias("pearson"),
        _correlation("score_rank", "roi_rank").alias("spearman"),
    )


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null for too few rows or constant input.

    Avoids ``corr``, which fails on constant input in ANSI mode.
    """
    is_defined = (
        (count("*") >= _MIN_FILMS_FOR_CORRELATION)
        & (F.min(x) < F.max(x))
        & (F.min(y) < F.max(y))
    )
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
