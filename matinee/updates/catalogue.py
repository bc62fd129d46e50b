"""Upsert incremental exports into the film catalogue, keyed by title and year."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct

from matinee.operators.cleaning import convert_movies, normalize_raw_rows
from matinee.operators.lookup import LookupTable
from matinee.plans.lake import MOVIES, Lake
from matinee.schema import FILM_KEY

# Sort columns that determine the latest update. Null export times sort first.
RECENCY_COLUMNS = ("exported_at", "update_id")


def clean_updates(raw_df: DataFrame) -> DataFrame:
    """Convert and filter raw updates using the movie cleaning rules, ignoring arrival time."""
    return convert_movies(normalize_raw_rows(raw_df).drop("arrived_at"))


def get_latest_updates(
    updates_df: DataFrame, keys: Sequence[str] = FILM_KEY
) -> DataFrame:
    """Return the latest update per key. Uses an aggregation, which combines map-side and supports streaming."""
    value_columns = [
        name
        for name in dict.fromkeys([*RECENCY_COLUMNS, *updates_df.columns])
        if name not in keys
    ]
    latest_df = updates_df.groupBy(*keys).agg(
        F.max(struct(*value_columns)).alias("newest")
    )
    return latest_df.select(*keys, "newest.*").select(updates_df.columns)


def apply_updates(films_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest update per key, replacing all matching films. Adds ``update_id`` (null if not updated)."""
    upserts = LookupTable(get_latest_updates(updates_df).drop("exported_at"), FILM_KEY)
    return upserts.join(films_df, "anti").unionByName(
        upserts.table, allowMissingColumns=True
    )


def find_unmerged_updates(films_df: DataFrame, incoming: LookupTable) -> LookupTable:
    """Return the updates that are newer than those already merged into ``films_df``.

    ``incoming`` must hold one update per key. The result's ``films`` metric is its row count.
    """
    recency = struct(*RECENCY_COLUMNS)
    existing_df = incoming.join(
        films_df.filter(isnotnull("update_id")).select(
            *FILM_KEY, recency.alias("held")
        ),
        "semi",
    )
    newer_df = incoming.table.join(existing_df, list(FILM_KEY), "left").filter(
        isnull("held") | (recency > col("held"))
    )
    return LookupTable(
        newer_df.select(incoming.table.columns), FILM_KEY, films=count("*")
    )


class Catalogue:
    """The lake's raw movies table, used as a merge target.

    Each merged film stores its update's export time and ID, so a late-arriving older export cannot
    overwrite it. Merges are order-independent, idempotent and safe to retry after an interruption
    at any point. Rebuilding the lake discards all merged updates.
    """

    def __init__(self, lake: Lake):
        self.lake = lake

    def merge(
        self, updates_df: DataFrame, before_change: Callable[[], object] = lambda: None
    ) -> None:
        """Upsert cleaned updates. If any is newer than the stored data, call ``before_change`` and rewrite the table."""
        self.lake.finish_rewrite(MOVIES.table)
        films_df = self.stored()
        upserts = find_unmerged_updates(
            films_df, LookupTable(get_latest_updates(updates_df), FILM_KEY)
        )
        if upserts.metrics["films"]:
            before_change()
            merged_df = upserts.join(films_df, "anti").unionByName(
                upserts.table, allowMissingColumns=True
            )
            self.lake.rewrite(MOVIES.table, merged_df)

    def read(self, *columns: str) -> DataFrame:
        """Read the current films with title, year, ``update_id`` and the given ``columns`` (all by default)."""
        films_df = self.stored().drop("exported_at")
        return (
            films_df.select(*FILM_KEY, *columns, "update_id") if columns else films_df
        )

    def stored(self) -> DataFrame:
        """Read the current films with ``exported_at`` and ``update_id``, which are null where no update was merged."""
        films_df = self.lake.read(MOVIES.table)
        if "update_id" in films_df.columns:
            return films_df
        return films_df.selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS exported_at",
            "CAST(NULL AS bigint) AS update_id",
        )
