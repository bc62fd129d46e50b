"""Streaming queries that maintain the KPI tables. Read their output with ``runner.live_table``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    isnan,
    lit,
    row_number,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from matinee.functions.measures import seconds_between
from matinee.functions.parsing import to_number
from matinee.operators import kpis
from matinee.operators.cleaning import (
    DIGEST_COLUMN,
    convert_movies,
    rejection_reason,
    normalize_raw_rows,
    with_digest,
)
from matinee.operators.lookup import LookupTable
from matinee.plans.lake import Lake
from matinee.schema import FILM_KEY
from matinee.storage.scratch import materialize_and_measure
from matinee.streaming.repeats import deduplicate_stream
from matinee.streaming.runner import (
    live_table,
    start_foreach_batch,
    start_live_table,
    start_running_totals,
)
from matinee.updates.catalogue import clean_updates, get_latest_updates

SEASON_SALES = "live/ventas_por_temporada"
TOP_FILMS = "live/top_peliculas"
UPDATE_QUALITY = "live/daily_update_quality"

_CANDIDATES_STATE_TABLE = "state/top_peliculas/contenders"
_CHANGED_FILMS_STATE_TABLE = "state/top_peliculas/changes"
_CANDIDATES_PER_RANK = 10
_LATE_AFTER_SECONDS = 24 * 60 * 60


def start_season_sales(
    lake: Lake, movies_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the sales-by-season table from a stream of raw movie rows."""
    converted_df = convert_movies(with_digest(normalize_raw_rows(movies_df)))
    input_columns = [
        name
        for name in ("release_date", "global_box_office")
        if name in converted_df.columns
    ]

    def merge_season_totals(partials_df: DataFrame) -> DataFrame:
        revenue = F.sum("revenue_total")
        film_count = F.sum("peliculas")
        seasons_df = partials_df.groupBy("temporada").agg(
            revenue.alias("revenue_total"),
            (revenue / film_count).alias("revenue_promedio"),
            film_count.alias("peliculas"),
        )
        return kpis.sort_for_report(seasons_df.coalesce(1), "revenue_total")

    new_films_df = deduplicate_stream(
        converted_df.select(*input_columns, DIGEST_COLUMN)
    )
    return start_running_totals(
        lake,
        SEASON_SALES,
        new_films_df,
        kpis.sales_by_season,
        merge_season_totals,
        every,
    )


def start_top_films(
    lake: Lake, updates_df: DataFrame, n: int = 100, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``n`` highest-grossing films, based on each film's latest update.

    The state store holds the latest record per film, and each micro-batch emits only the affected films.
    These are merged into a stored candidate set: all films down to a cutoff, at most ten per rank.
    The set is rebuilt from the full changelog only if corrections leave fewer than ``n`` candidates.
    """
    columns = ["update_id", "title", "genre", "release_year", "global_box_office"]
    sort_key = struct(
        (0 - col("global_box_office")).alias("shortfall"),
        "title",
        "genre",
        "release_year",
    )
    target = live_table(lake, TOP_FILMS)
    candidates = live_table(lake, _CANDIDATES_STATE_TABLE)

    def select_candidates(films_df: DataFrame) -> DataFrame:
        return (
            films_df.select(columns)
            .orderBy(desc("global_box_office"), sort_key)
            .limit(_CANDIDATES_PER_RANK * n)
        )

    def try_merge_candidates(changed_df: DataFrame) -> DataFrame | None:
        if (
            not candidates.exists()
            or (cutoff := candidates.read().agg(F.max(sort_key)).first()[0]) is None
        ):
            return None
        unchanged_df = LookupTable(changed_df.select(*FILM_KEY), FILM_KEY).join(
            candidates.read(), "anti"
        )
        eligible_df = changed_df.filter(
            sort_key
            <= struct(*(lit(cutoff[name]).alias(name) for name in cutoff.asDict()))
        )
        merged_df, metrics = materialize_and_measure(
            select_candidates(unchanged_df.union(eligible_df.select(columns))),
            films=count("*"),
        )
        return merged_df if metrics["films"] >= n else None

    def update_top_films(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = try_merge_candidates(
            lake.write(f"{_CHANGED_FILMS_STATE_TABLE}/batch={batch_id}", batch_df)
        )
        candidates.replace(
            select_candidates(get_latest_updates(lake.read(_CHANGED_FILMS_STATE_TABLE)))
            if merged_df is None
            else merged_df
        )
        top_df = candidates.read().orderBy(sort_key).limit(n)
        target.replace(
            top_df.select(
                row_number().over(Window.orderBy(sort_key)).alias("place"), *columns
            )
        )

    latest_df = get_latest_updates(
        clean_updates(updates_df).select("exported_at", *columns)
    )
    return start_foreach_batch(lake, TOP_FILMS, latest_df, update_top_films, every)


def start_update_quality(
    lake: Lake, updates_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_update_quality``. Late-arriving records update the metrics for their export day."""
    # State is one row per day regardless of input volume, so a few state partitions are enough.
    return start_live_table(
        lake,
        UPDATE_QUALITY,
        daily_update_quality(updates_df),
        every,
        state_partitions=4,
    )


def daily_update_quality(updates_df: DataFrame) -> DataFrame:
    """Count received, late, rejected and zero-filled revenue records per export day, and report the maximum delay."""
    delay_seconds = seconds_between(col("exported_at"), col("arrived_at"))
    is_rejected = rejection_reason().isNotNull()
    revenue = to_number("global_box_office")
    return (
        normalize_raw_rows(updates_df)
        .groupBy(to_date("exported_at").alias("export_day"))
        .agg(
            count("*").alias("records"),
            count_if(delay_seconds > _LATE_AFTER_SECONDS).alias("late_records"),
            count_if(is_rejected).alias("rejected_records"),
            count_if(~is_rejected & (revenue.isNull() | isnan(revenue))).alias(
                "zero_filled_records"
            ),
            floor(F.max(delay_seconds)).cast("long").alias("max_delay_seconds"),
        )
    )
