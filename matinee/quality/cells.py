"""Data quality reports on raw movie values, showing what cleaning drops or masks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from matinee.functions.parsing import to_number
from matinee.operators.cleaning import (
    COPY_COUNT_COLUMN,
    count_copies,
    rejection_reason,
    normalize_raw_rows,
)
from matinee.operators.ordering import with_running_totals
from matinee.operators.skew import partial_merge_key
from matinee.schema import NUMERIC_COLUMNS
from matinee.storage.scratch import materialize

QUARANTINE = "quarantine/movies"


def rejected_movies(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw row that cleaning rejects or deduplicates, with ``reason`` and ``dropped_rows``."""
    reason = rejection_reason()
    dropped_count = col(COPY_COUNT_COLUMN) - reason.isNull().cast("long")
    return (
        count_copies(normalize_raw_rows(raw_df))
        .withColumns(
            {"reason": coalesce(reason, lit("repeat")), "dropped_rows": dropped_count}
        )
        .filter("dropped_rows > 0")
        .drop(COPY_COUNT_COLUMN)
    )


def numeric_column_profile(
    raw_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Profile each numeric column: counts by category, min, max, mean and most frequent unparseable value.

    All columns are profiled in one scan. Parseable values are pre-aggregated into a single group per
    column, so only the distinct unparseable strings add to the shuffle.
    """
    parsed, number = col("parsed"), col("number")
    categories = {
        "null_cells": isnull("cell"),
        "nan_cells": isnan(parsed),
        "unreadable_cells": isnotnull("unreadable"),
        "number_cells": number.isNotNull(),
        "zero_cells": number == 0,
        "negative_cells": number < 0,
    }
    partial_stats = (
        _unpivot_cells(raw_df, columns)
        .withColumn("parsed", to_number("cell"))
        .withColumn("number", when(~isnan(parsed), parsed))
        .withColumn("unreadable", when(parsed.isNull(), col("cell")))
        .groupBy("column_name", "unreadable")
        .agg(
            *(
                count_if(condition).alias(category)
                for category, condition in categories.items()
            ),
            F.min(number).alias("smallest"),
            F.max(number).alias("largest"),
            F.sum(number).alias("total"),
        )
    )
    frequency_sort_key = struct(-col("unreadable_cells"), "unreadable")
    profile = partial_stats.groupBy("column_name").agg(
        *(F.sum(category).alias(category) for category in categories),
        F.min("smallest").alias("min_value"),
        F.max("largest").alias("max_value"),
        try_divide(F.sum("total"), F.sum("number_cells")).alias("mean_value"),
        min_by("unreadable", frequency_sort_key).alias("top_unreadable"),
    )
    return _pad_missing_column_rows(profile, columns).na.fill(0, list(categories))


def export_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compare two raw tables, returning both medians and the exact Kolmogorov-Smirnov distance per numeric column."""
    cells = _unpivot_cells(old_df, columns).withColumn("is_new", lit(False))
    cells = cells.union(_unpivot_cells(new_df, columns).withColumn("is_new", lit(True)))
    value_counts = materialize(
        cells.withColumn("value", to_number("cell"))
        .groupBy("column_name", "value")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    ).na.drop()

    drift = (
        with_running_totals(value_counts, ["column_name"], "value", ["old", "new"])
        .groupBy("column_name")
        .agg(
            F.sum("old").alias("old_values"),
            F.sum("new").alias("new_values"),
            _median_value("old").alias("old_median"),
            _median_value("new").alias("new_median"),
            F.max(F.abs(_empirical_cdf("old") - _empirical_cdf("new"))).alias(
                "max_gap"
            ),
        )
    )
    return _pad_missing_column_rows(drift, columns).na.fill(
        0, ["old_values", "new_values"]
    )


def _empirical_cdf(count_column: str) -> Column:
    return try_divide(
        col(f"{count_column}_before") + col(count_column), col(f"{count_column}_total")
    )


def _median_value(count_column: str) -> Column:
    """Compute the exact median from cumulative value counts by averaging the one or two middle values."""
    count = col(count_column)
    count_before = col(f"{count_column}_before")
    is_middle = (count > 0) & col(f"{count_column}_total").between(
        2 * count_before, 2 * (count_before + count)
    )
    return avg(when(is_middle, col("value")))


def frequent_values(
    raw_df: DataFrame,
    columns: Sequence[str] = ("director", "title"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find values frequent enough to be likely placeholders, in one pass using fixed-size sketches.

    Values in more than ``min_share`` of the rows are always reported, and those below half that share
    never are. The error in ``estimated_rows`` is less than ``min_share / 4`` of the row count.
    """
    top_k = int(2 / min_share)
    max_tracked = int(20 / min_share)
    merge_groups = (
        normalize_raw_rows(raw_df)
        .select(*columns, partial_merge_key())
        .groupBy("_heat")
    )
    partial_sketches = merge_groups.agg(
        F.count("*").alias("_rows"),
        *(
            call_function("approx_top_k_accumulate", name, lit(max_tracked)).alias(name)
            for name in columns
        ),
    )
    merged = {
        name: call_function("approx_top_k_combine", name, lit(max_tracked))
        for name in columns
    }
    # Group by a constant: unlike a global aggregate, this yields no row when there are no sketches to combine.
    estimates = partial_sketches.groupBy(lit("all")).agg(
        F.sum("_rows").alias("_rows"),
        *(
            call_function("approx_top_k_estimate", merged[name], lit(top_k)).alias(name)
            for name in columns
        ),
    )
    return (
        estimates.unpivot("_rows", list(columns), "column_name", "top")
        .select(
            "column_name", "_rows", inline("top").alias("cell_value", "estimated_rows")
        )
        .filter(
            isnotnull("cell_value")
            & (col("estimated_rows") >= 0.75 * min_share * col("_rows"))
        )
        .drop("_rows")
    )


def _unpivot_cells(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return normalize_raw_rows(raw_df).unpivot([], list(columns), "column_name", "cell")


def _pad_missing_column_rows(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column missing from the report."""
    names = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return names.join(report, "column_name", "left")
