"""Exact medians for groups of any size.

Spark's ``median`` buffers every distinct value of a group in one task. However, clamping values to
bounds that enclose the middle values does not change the median. These operators use histograms
to find narrow bounds for each group and clamp all values to them, so that ``median`` only has to
buffer the few distinct values that remain.

Nulls are ignored, as in ``median``; NaN is not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    signum,
    when,
    width_bucket,
)

from matinee.operators.lookup import LookupTable

MAX_BRACKET_ROWS = 100_000
_BUCKETS_PER_LOG_UNIT = 32
_BUCKETS_PER_BRACKET = 4096

# Expands each row into every group it belongs to, reading and modifying only the key columns.
Pooling = Callable[[DataFrame], DataFrame]


def log_bucket(value: Column, buckets_per_unit: int) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value`` and does not require a known range."""
    return floor(signum(value) * log1p(F.abs(value)) * buckets_per_unit)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output: str,
    pool: Pooling | None = None,
) -> DataFrame:
    """Return one row per group with the median of ``value_col`` as ``output``. ``df`` should be materialized."""
    return (
        with_median_input(df, keys, value_col, output, pool=pool)
        .groupBy(*keys, output)
        .agg(count("*").alias("_rows"))
        .groupBy(*keys)
        .agg(percentile(output, 0.5, col("_rows")).alias(output))
    )


def with_median_input(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output: str,
    weight: str | None = None,
    pool: Pooling | None = None,
) -> DataFrame:
    """Add ``output``, a low-cardinality column with the same per-group median as ``value_col``.

    Follow with ``groupBy(*keys).agg(median(output), ...)`` to compute the median alongside other
    aggregates. Each histogram pass scans ``df`` once, so it should be materialized. One pass handles
    millions of rows per group, and each additional pass handles groups a few thousand times larger.
    ``weight`` names an optional frequency column. ``pool`` expands each row into several groups,
    as in a cube; the first histogram is then built at the finest grain and rolled up.
    """
    value = col(value_col)
    low = col("_low")
    high = col("_high")
    clamped = when(value < low, low).when(value > high, high).otherwise(value)
    values_df = df.select(*keys, value_col, *filter(None, [weight])).filter(
        value.isNotNull()
    )

    bounds = find_median_bounds(
        values_df,
        keys,
        value_col,
        log_bucket(value, _BUCKETS_PER_LOG_UNIT),
        weight,
        pool,
    )
    if pool:
        df, values_df = pool(df), pool(values_df)
    while (bounds.metrics["widest"] or 0) > MAX_BRACKET_ROWS:
        clamped_df = bounds.join(values_df).withColumn(value_col, clamped)
        # A zero-width or unbounded interval cannot be subdivided; it contains only its two endpoints.
        refined_bucket = coalesce(
            width_bucket(value, low, high, _BUCKETS_PER_BRACKET),
            (value > low).cast("long"),
        )
        bounds = find_median_bounds(clamped_df, keys, value_col, refined_bucket, weight)
    return bounds.join(df).withColumn(output, clamped).drop("_low", "_high", "_between")


def find_median_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket: Column,
    weight: str | None = None,
    pool: Pooling | None = None,
) -> LookupTable:
    """Find each group's median bounds, ``_low`` and ``_high``, and an upper bound on the rows ``_between`` them."""
    histogram_df = df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.sum(weight or lit(1)).alias("_rows"),
        F.min(value_col).alias("_min"),
        F.max(value_col).alias("_max"),
    )
    if pool:
        rollup_aggs = (
            F.sum("_rows").alias("_rows"),
            F.min("_min").alias("_min"),
            F.max("_max").alias("_max"),
        )
        histogram_df = pool(histogram_df).groupBy(*keys, "_bucket").agg(*rollup_aggs)
    group_window = Window.partitionBy(*keys)
    median_buckets_df = histogram_df.select(
        "*",
        F.sum("_rows").over(group_window.orderBy("_bucket")).alias("_through"),
        F.sum("_rows").over(group_window).alias("_total"),
    ).filter("_total BETWEEN 2 * (_through - _rows) AND 2 * _through")
    # If the median falls between two buckets, the lower one's max and the upper one's min are the two middle values.
    endpoints = F.min("_max"), F.max("_min")
    bounds_df = median_buckets_df.groupBy(*keys).agg(
        least(*endpoints).alias("_low"),
        greatest(*endpoints).alias("_high"),
        when(F.max("_min") < F.min("_max"), F.sum("_rows")).alias("_between"),
    )
    return LookupTable(bounds_df, keys, widest=F.max("_between"))
