"""Backfill point-in-time snapshots of the ROI table as of the end of each delivery day.

To avoid rebuilding the catalogue for every day, each film record is assigned a validity period and
records are pre-aggregated by period. Only records near some day's median keep their exact ROI and
are exploded individually to each day of their period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    percentile,
    struct,
    to_date,
    when,
)

from matinee.operators.cleaning import convert_movies, normalize_raw_rows
from matinee.operators.lookup import LookupTable
from matinee.operators.measures import with_roi
from matinee.operators.medians import log_bucket, find_median_bounds, with_median_input
from matinee.plans.lake import Lake
from matinee.schema import FILM_KEY, RETURN_COLUMNS
from matinee.storage.scratch import materialize
from matinee.storage.tables import replace_partitions
from matinee.updates.catalogue import RECENCY_COLUMNS, get_latest_updates

ROI_HISTORY = "curated/kpi_roi/roi_por_genero_diario"

_ROI_INPUT_COLUMNS = ("genre", *RETURN_COLUMNS)
_PERIOD_KEYS = ("genre", "since", "until")
_SNAPSHOT_KEYS = ("snapshot_day", "genre")
_BUCKETS_PER_LOG_UNIT = 256


def backfill_roi_history(
    lake: Lake,
    films_df: DataFrame,
    raw_updates_df: DataFrame,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Overwrite the partitions for ``days`` (all update arrival dates by default) and return the full history."""
    updates_df = normalize_raw_rows(raw_updates_df).withColumn(
        "since", to_date("arrived_at")
    )
    if days is None:
        days = [row.since for row in updates_df.select("since").distinct().collect()]
    history_df = _daily_roi(
        materialize(_build_validity_periods(films_df, convert_movies(updates_df))), days
    )
    replace_partitions(history_df, lake.path(ROI_HISTORY), "snapshot_day", days)
    return (
        lake.spark.read.schema(history_df.schema)
        .parquet(lake.path(ROI_HISTORY))
        .select(history_df.columns)
    )


def _build_validity_periods(films_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Assign a validity period ``[since, until)`` to each film version with a budget. Null bounds are open-ended."""
    arrival_window = Window.partitionBy(*FILM_KEY).orderBy("since")
    recency = struct(*RECENCY_COLUMNS)
    versions_df = materialize(
        get_latest_updates(
            updates_df.select(
                *FILM_KEY, *_ROI_INPUT_COLUMNS, *RECENCY_COLUMNS, "since"
            ),
            [*FILM_KEY, "since"],
        )
        .withColumn("wins", recency == F.max(recency).over(arrival_window))
        .filter("wins")
        .select(
            *FILM_KEY,
            *_ROI_INPUT_COLUMNS,
            "since",
            lead("since").over(arrival_window).alias("until"),
        )
    )
    first_updates = LookupTable(
        versions_df.groupBy(*FILM_KEY).agg(F.min("since").alias("until")), FILM_KEY
    )
    originals_df = first_updates.join(
        films_df.select(*FILM_KEY, *_ROI_INPUT_COLUMNS), store_rows=True
    )
    periods_df = with_roi(
        versions_df.unionByName(originals_df, allowMissingColumns=True)
    )
    return periods_df.select(*_PERIOD_KEYS, "roi", "global_box_office")


def _daily_roi(periods_df: DataFrame, days: Sequence[date]) -> DataFrame:
    bucket = col("bucket")
    periods_df = periods_df.withColumn(
        "bucket", log_bucket(col("roi"), _BUCKETS_PER_LOG_UNIT)
    )
    histograms_df = (
        periods_df.groupBy(*_PERIOD_KEYS, bucket)
        .count()
        .select("*", _explode_snapshot_days(days))
    )
    median_bounds_df = find_median_bounds(
        histograms_df, _SNAPSHOT_KEYS, "bucket", bucket, weight="count"
    ).table
    genre_bounds = LookupTable(
        median_bounds_df.groupBy("genre").agg(
            F.min("_low").alias("low"), F.max("_high").alias("high")
        ),
        ["genre"],
    )

    # Outside the range of daily medians, only whether a value is below or above matters, so map it to -inf or +inf.
    tail_sentinel = when(bucket < col("low"), float("-inf")).when(
        bucket > col("high"), float("inf")
    )
    daily_df = materialize(
        genre_bounds.join(periods_df, "inner")
        .groupBy(*_PERIOD_KEYS, tail_sentinel.otherwise(col("roi")).alias("value"))
        .agg(
            count("*").alias("films"),
            F.sum("roi").alias("roi"),
            F.sum("global_box_office").alias("revenue"),
        )
        .select(
            "genre", "value", "films", "roi", "revenue", _explode_snapshot_days(days)
        )
    )
    return (
        with_median_input(daily_df, _SNAPSHOT_KEYS, "value", "middle", weight="films")
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            (F.sum("roi") / F.sum("films")).alias("roi_promedio"),
            percentile("middle", 0.5, col("films")).alias("roi_mediana"),
            F.sum("films").alias("peliculas"),
            F.sum("revenue").alias("revenue_total"),
        )
    )


def _explode_snapshot_days(days: Sequence[date]) -> Column:
    """Explode each row into one row per snapshot day within its validity period."""

    def is_in_period(day: Column) -> Column:
        return coalesce((day >= col("since")) & (day < col("until")), lit(True))

    days_array = expr(
        f"array({', '.join(repr(day.isoformat()) for day in set(days))})"
    ).cast("array<date>")
    return explode(F.filter(days_array, is_in_period)).alias("snapshot_day")
