"""Running totals, ranks and lag/lead for groups too large for a single task.

A window over ``partitionBy(keys)`` sorts each group in a single task. These operators split the
order column into range buckets at its quantiles and run the window over each group's buckets in
parallel. A second window, over one summary row per bucket, supplies the offsets and boundary values
from other buckets. The quantiles only affect load balancing; the results are exact.

Keys must be non-null, and the order column must be numeric and non-null.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    get,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from matinee.operators.skew import hot_keys, key_hash, shuffle_partitions
from matinee.storage.scratch import materialize

_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 65_536
_TOP_N_SALT_BUCKETS = 256


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_before``, ``<amount>_after`` and ``<amount>_total`` for each amount column.

    These are the sums over the group's preceding, following and all rows; any that the caller does
    not select are pruned. ``order_col`` must be unique within a group. ``df`` is scanned three
    times, so it should be materialized.
    """
    bucketed_df = _with_range_bucket(
        df, order_col, _bucket_splits(_quantiles(df, order_col))
    )
    group_window = Window.partitionBy(*keys)
    bucket_window = Window.partitionBy(*keys, "_step")

    offset_exprs, total_exprs = {}, {}
    for amount_col in amount_cols:
        offset_exprs[f"{amount_col}_total"] = F.sum(amount_col).over(group_window)
        for name, direction in (
            (f"{amount_col}_before", asc),
            (f"{amount_col}_after", desc),
        ):
            offset_exprs[name] = _sum_of_preceding(
                amount_col, group_window.orderBy(direction("_step"))
            )
            total_exprs[name] = col(name) + _sum_of_preceding(
                amount_col, bucket_window.orderBy(direction(order_col))
            )

    bucket_totals_df = bucketed_df.groupBy(*keys, "_step").agg(
        *(F.sum(amount_col).alias(amount_col) for amount_col in amount_cols)
    )
    offsets_df = bucket_totals_df.withColumns(offset_exprs).drop(*amount_cols)
    return (
        _join_block_summary(bucketed_df, offsets_df, [*keys, "_step"])
        .withColumns(total_exprs)
        .drop("_step")
    )


def with_ranks(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add the group size as ``peers`` and the number of rows in the group ``below`` and ``above`` each row.

    ``order_col`` is a double column and may contain ties. A hot value that spans several quantiles
    gets its own bucket, and its rows, which need no sorting, are salted across tasks.
    """
    # Materialize the row ID so that each row gets the same salt across scans and retries.
    df = materialize(df.withColumn("_ticket", monotonically_increasing_id()))
    quantile_counts = Counter(_quantiles(df, order_col))
    hot_values = {value: count for value, count in quantile_counts.items() if count > 1}
    splits = _bucket_splits(
        [*quantile_counts, *(math.nextafter(value, math.inf) for value in hot_values)]
    )
    num_salts = get(
        expr(f"array({', '.join(str(hot_values.get(split, 1)) for split in splits)})"),
        col("_step"),
    )
    salted_df = (
        _with_range_bucket(df, order_col, splits)
        .withColumn("_lane", pmod("_ticket", num_salts))
        .drop("_ticket")
    )

    block_keys = [*keys, "_step", "_lane"]
    group_window = Window.partitionBy(*keys).orderBy("_step")
    bucket_window = Window.partitionBy(*block_keys).orderBy(order_col)
    row_count = F.sum("count")
    offsets_df = (
        salted_df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            zeroifnull(
                row_count.over(group_window.rangeBetween(Window.unboundedPreceding, -1))
            ).alias("_before"),
            row_count.over(group_window).alias("_through"),
            row_count.over(Window.partitionBy(*keys)).alias("peers"),
        )
    )
    cumulative_count = when(num_salts > 1, col("_through")).otherwise(
        col("_before") + F.count("*").over(bucket_window)
    )
    return (
        _join_block_summary(salted_df, offsets_df, block_keys)
        .withColumns(
            {
                "below": col("_before") + rank().over(bucket_window) - 1,
                "above": col("peers") - cumulative_count,
            }
        )
        .drop("_step", "_lane", "_before", "_through")
    )


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the values of the ``previous`` and ``following`` rows.

    Optimized for many small groups and a few large ones: only hot keys are split into range buckets.
    ``order_col`` must be unique within a group, and ``df`` should be materialized.
    """
    is_hot_key = key_hash(keys).isin(list(hot_keys(df, keys)))
    bucketed_df = _with_range_bucket(
        df, order_col, _bucket_splits(_quantiles(df.filter(is_hot_key), order_col))
    )
    bucketed_df = bucketed_df.withColumn(
        "_step", when(is_hot_key, col("_step")).otherwise(0)
    )

    block_keys = [*keys, "_step"]
    group_window = Window.partitionBy(*keys).orderBy("_step")
    bucket_window = Window.partitionBy(*block_keys).orderBy(order_col)
    boundaries_df = (
        bucketed_df.filter(is_hot_key)
        .groupBy(*block_keys)
        .agg(
            F.count("*").alias("_rows"),
            min_by(value_col, order_col).alias("_first"),
            max_by(value_col, order_col).alias("_last"),
        )
        .select(
            *block_keys,
            _sum_of_preceding("_rows", group_window).alias("position"),
            lag("_last").over(group_window).alias("previous"),
            lead("_first").over(group_window).alias("following"),
        )
    )
    lag_lead_exprs = {
        name: when(shift(order_col).over(bucket_window).isNull(), col(name)).otherwise(
            shift(value_col).over(bucket_window)
        )
        for name, shift in (("previous", lag), ("following", lead))
    }
    position = zeroifnull("position") + row_number().over(bucket_window)
    return (
        _join_block_summary(bucketed_df, boundaries_df, block_keys)
        .withColumns({"position": position, **lag_lead_exprs})
        .drop("_step")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based row number as ``place``.

    Runs in two stages to avoid skew: a local top-N salted by input partition, then a final top-N per group.
    """
    salted_window = Window.partitionBy(*keys, "_heat").orderBy(*order_cols)
    group_window = Window.partitionBy(*keys).orderBy(*order_cols)
    return (
        df.withColumn("_heat", spark_partition_id() % _TOP_N_SALT_BUCKETS)
        .withColumn("place", row_number().over(salted_window))
        .filter(col("place") <= n)
        .withColumn("place", row_number().over(group_window))
        .filter(col("place") <= n)
        .drop("_heat")
    )


def _join_block_summary(
    df: DataFrame, summary_df: DataFrame, block_keys: list[str]
) -> DataFrame:
    """Attach each block's summary with a shuffle hash join, whose partitioning the subsequent window reuses.

    Without the hint, Spark may broadcast ``df`` instead, which would put each group back into a single task.
    """
    return df.join(summary_df.hint("shuffle_hash"), block_keys, "left")


def _sum_of_preceding(amount_col: str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(amount_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _normalize_sort_key(order_col: str) -> Column:
    """Cast the order column to double; adding zero normalizes -0.0, which binary search treats as distinct from 0.0."""
    return col(order_col).cast("double") + 0.0


def _quantiles(df: DataFrame, order_col: str) -> list[float]:
    num_buckets = min(_BUCKETS_PER_PARTITION * shuffle_partitions(df), _MAX_BUCKETS)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    return df.select(_normalize_sort_key(order_col).alias("value")).approxQuantile(
        "value", probabilities, 0.25 / num_buckets
    )


def _bucket_splits(boundaries: Iterable[float]) -> list[float]:
    """Return sorted splits from -inf to inf; 0 is included because Bucketizer requires at least two buckets."""
    return sorted({-math.inf, 0.0, *boundaries, math.inf})


def _with_range_bucket(df: DataFrame, order_col: str, splits: list[float]) -> DataFrame:
    bucketizer = Bucketizer(
        splits=splits, inputCol="_order", outputCol="_step", handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("_order", _normalize_sort_key(order_col))
    )
    return bucketed_df.withColumn("_step", zeroifnull("_step").cast("int")).drop(
        "_order"
    )
