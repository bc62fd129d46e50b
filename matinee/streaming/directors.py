"""Incrementally update the director ranking from corrections, processing only the affected films and directors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    floor,
    greatest,
    inline,
    lit,
    log10,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from matinee.functions import measures as M
from matinee.operators.lookup import LookupTable
from matinee.plans.lake import Lake
from matinee.schema import CREDIT_COLUMNS, FILM_KEY
from matinee.storage.scratch import materialize_and_measure
from matinee.storage.snapshots import KeyedTable
from matinee.streaming.runner import start_foreach_batch
from matinee.updates.catalogue import (
    RECENCY_COLUMNS,
    Catalogue,
    clean_updates,
    get_latest_updates,
    find_unmerged_updates,
)

DIRECTOR_RANKING = "live/ranking_directores"

_CREDITS_STATE_TABLE = "state/ranking_directores/credits"
_CREDIT_STATE_COLUMNS = (*FILM_KEY, *CREDIT_COLUMNS, *RECENCY_COLUMNS)
_CREDIT_SCHEMA = (
    "title string, release_year int, director string, global_box_office double, "
    "exported_at timestamp_ntz, update_id bigint"
)
_UNITS_DECIMAL_TYPE = "decimal(38, 18)"
_RANKING_SCHEMA = (
    "director string, peliculas bigint, revenue_promedio double, revenue_total double, score_ponderado double, "
    f"sums array<struct<scale: double, films: bigint, units: {_UNITS_DECIMAL_TYPE}>>"
)


def start_director_ranking(
    lake: Lake, updates_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Initialize the ranking from the catalogue and apply a stream of raw updates. The catalogue is not modified.

    Each micro-batch looks up the current credits for its films, retracts the superseded ones from
    the director totals and adds the new ones. The ranking is committed first, with the batch ID, so
    a batch replayed after a restart is not double-counted.
    """
    credits = KeyedTable(
        lake.spark, lake.path(_CREDITS_STATE_TABLE), FILM_KEY, _CREDIT_SCHEMA
    )
    ranking = _ranking_table(lake)
    if not ranking.exists():
        credits.replace(Catalogue(lake).stored().select(*_CREDIT_STATE_COLUMNS))
        ranking.replace(
            _aggregate_director_scores(_to_revenue_deltas(credits.read(), +1))
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = LookupTable(
            get_latest_updates(batch_df),
            FILM_KEY,
            buckets=collect_set(credits.bucket()),
        )
        credits_df = credits.read(incoming.metrics["buckets"])
        upserts = find_unmerged_updates(credits_df, incoming)
        if not upserts.metrics["films"]:
            return
        if not ranking.has_batch(batch_id):
            deltas_df, metrics = materialize_and_measure(
                _to_revenue_deltas(upserts.join(credits_df, "semi"), -1).union(
                    _to_revenue_deltas(upserts.table, +1)
                ),
                buckets=collect_set(ranking.bucket()),
            )
            current_sums_df = ranking.read(metrics["buckets"]).select(
                "director", inline("sums")
            )
            ranking.replace(
                _aggregate_director_scores(current_sums_df.union(deltas_df)),
                metrics["buckets"],
                batch_id,
            )
        credits.replace(
            upserts.join(credits_df, "anti").unionByName(upserts.table),
            incoming.metrics["buckets"],
        )

    return start_foreach_batch(
        lake,
        DIRECTOR_RANKING,
        clean_updates(updates_df).select(*_CREDIT_STATE_COLUMNS),
        upsert_batch,
        every,
    )


def read_director_ranking(lake: Lake) -> DataFrame:
    """Read the latest committed director ranking, unsorted."""
    return _ranking_table(lake).read().drop("sums")


def _ranking_table(lake: Lake) -> KeyedTable:
    return KeyedTable(
        lake.spark, lake.path(DIRECTOR_RANKING), ["director"], _RANKING_SCHEMA
    )


def _to_revenue_deltas(credits_df: DataFrame, sign: int) -> DataFrame:
    """Convert revenue to signed decimals scaled by a power of a million, so retractions cancel additions exactly."""
    revenue = col("global_box_office")
    scale = F.pow(1e6, greatest(floor(log10(revenue) / 6), lit(-51)))
    delta_columns = {
        "scale": scale,
        "films": lit(sign),
        "units": (sign * revenue / scale).cast(_UNITS_DECIMAL_TYPE),
    }
    return (
        credits_df.filter(M.counts_for_director())
        .withColumns(delta_columns)
        .select("director", *delta_columns)
    )


def _aggregate_director_scores(partials_df: DataFrame) -> DataFrame:
    film_count = F.sum("films")
    total_revenue = F.sum(col("units").cast("double") * col("scale"))
    return (
        partials_df.groupBy("director", "scale")
        .agg(F.sum("films").alias("films"), F.sum("units").alias("units"))
        .filter("films > 0")
        .groupBy("director")
        .agg(
            film_count.alias("peliculas"),
            (total_revenue / film_count).alias("revenue_promedio"),
            total_revenue.alias("revenue_total"),
            M.weighted_score(total_revenue / film_count, film_count).alias(
                "score_ponderado"
            ),
            collect_list(struct("scale", "films", "units")).alias("sums"),
        )
    )
