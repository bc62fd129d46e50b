"""Fast approximate reports based on sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sqrt,
    when,
)

from matinee.functions.text import row_hash
from matinee.operators.cleaning import clean_movie_columns, normalize_raw_rows
from matinee.operators.measures import with_release_season, with_roi
from matinee.operators.skew import partial_merge_key

# These add a relative rank error of at most 1 / accuracy and 0.5 / summary size, respectively.
_QUANTILE_ACCURACY = 4000
_QUANTILE_SUMMARY_SIZE = 1000
# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_roi_quantiles(
    films: DataFrame, percentages: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate ROI percentiles per genre. Each result is an observed value, not an interpolation.

    Each group of input partitions is summarized by evenly spaced quantiles, weighted by its film count.
    """
    probabilities = expr(
        f"array({', '.join(f'{(step + 0.5) / _QUANTILE_SUMMARY_SIZE}D' for step in range(_QUANTILE_SUMMARY_SIZE))})"
    )
    summaries = (
        with_roi(films)
        .select("genre", "roi", partial_merge_key())
        .groupBy("genre", "_heat")
        .agg(
            count("*").alias("weight"),
            percentile_approx("roi", probabilities, _QUANTILE_ACCURACY).alias("found"),
        )
        .select("genre", "weight", explode("found").alias("roi"))
    )
    window = Window.partitionBy("genre")
    weight_sum = F.sum("weight")
    quantiles = [
        F.min(when(100 * col("through") >= pct * col("total"), col("roi")))
        for pct in percentages
    ]
    return (
        summaries.withColumns(
            {
                "through": weight_sum.over(window.orderBy("roi")),
                "total": weight_sum.over(window),
            }
        )
        .groupBy(
            "genre", expr(f"total div {_QUANTILE_SUMMARY_SIZE}").alias("peliculas")
        )
        .agg(map_from_arrays(lit(list(percentages)), array(*quantiles)).alias("found"))
        .select("*", explode("found").alias("quantile_pct", "roi_quantile"))
        .select("genre", "quantile_pct", "peliculas", "roi_quantile")
    )


def approx_catalog_counts(films: DataFrame) -> DataFrame:
    """Estimate distinct titles and directors by genre and decade; subtotals merge the partial HLL sketches."""
    source_columns = {"titles": "title", "directors": "director"}
    partial_groups = films.select("*", partial_merge_key()).groupBy(
        "genre", "release_decade", "_heat"
    )
    sketches = partial_groups.agg(
        count("*").alias("films"),
        *(
            hll_sketch_agg(source, _SKETCH_BITS).alias(name)
            for name, source in source_columns.items()
        ),
    )
    return sketches.rollup("genre", "release_decade").agg(
        F.sum("films").alias("peliculas"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in source_columns
        ),
    )


def sampled_season_estimate(
    raw_df: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the season table from a ``1 / one_in`` sample of films, with the standard error of its revenue.

    Rows are sampled by a hash of their raw values, so duplicates are kept or dropped together, the
    sample is deterministic, and only sampled rows reach the deduplication shuffle.
    """
    normalized = normalize_raw_rows(raw_df)
    hash_fraction = row_hash(normalized.columns, seed) / 2.0**64 + 0.5
    sampled = clean_movie_columns(
        normalized.filter(hash_fraction <= 1 / one_in),
        ["release_date", "global_box_office"],
    )
    revenue = col("global_box_office")
    return (
        with_release_season(sampled)
        .groupBy("temporada")
        .agg(
            count("*").alias("sampled_films"),
            (one_in * count("*")).alias("peliculas"),
            (one_in * F.sum(revenue)).alias("revenue_total"),
            sqrt(one_in * (one_in - 1) * F.sum(revenue * revenue)).alias(
                "revenue_error"
            ),
        )
    )
