"""Streaming ingestion of cleaned rows into the raw zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.cleaning import convert_movies, normalize_raw_rows, with_digest
from matinee.plans.deliveries import DELIVERED_RATINGS, load_delivered_ratings
from matinee.plans.lake import Lake
from matinee.sources.feeds import FEED_SCHEMAS
from matinee.streaming.repeats import deduplicate_stream
from matinee.streaming.runner import start_foreach_batch

CLEANED_EXPORTS = "raw/movies/later_exports"


def start_ratings_load(
    lake: Lake, files_df: DataFrame, lines_path: str, every: str | None = None
) -> StreamingQuery:
    """Ingest the ratings files listed in the ``files_df`` stream from the Parquet table at ``lines_path``.

    Each file maps to one partition of the raw table. A batch replayed after a restart overwrites
    its own partitions, so no file ends up duplicated or partially loaded.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        # Refresh the file listing on every batch, since new lines arrive together with their files.
        lines_df = lake.spark.read.schema(FEED_SCHEMAS["landing_lines"]).parquet(
            lines_path
        )
        load_delivered_ratings(lake, batch_df, lines_df)

    return start_foreach_batch(lake, DELIVERED_RATINGS, files_df, load_batch, every)


def start_export_cleaning(
    lake: Lake, updates_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Clean and append incremental exports, deduplicating on field values and export time.

    Each micro-batch writes its own partition and overwrites it if replayed after a restart.
    """
    cleaned_df = deduplicate_stream(
        convert_movies(
            with_digest(normalize_raw_rows(updates_df).drop("update_id", "arrived_at"))
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.write(f"{CLEANED_EXPORTS}/batch={batch_id}", batch_df)

    return start_foreach_batch(lake, CLEANED_EXPORTS, cleaned_df, write_batch, every)
