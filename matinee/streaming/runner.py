"""Start streaming queries with checkpoints in the lake and a disk-backed state store."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matinee.plans.lake import Lake
from matinee.storage.scratch import materialize, scratch_scope
from matinee.storage.snapshots import SnapshotTable

# Late data is always accepted, so state is never evicted. Use RocksDB to keep it on disk instead of the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def live_table(lake: Lake, table: str) -> SnapshotTable:
    """Return a snapshot table in the lake for a streaming query to overwrite after each micro-batch."""
    return SnapshotTable(lake.spark, lake.path(table))


def start(
    lake: Lake,
    table: str,
    writer: DataStreamWriter,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume the streaming query that writes to ``table``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped. Otherwise,
    it processes the available data and terminates. ``state_partitions`` sets the number of state
    partitions and defaults to the session's shuffle partition count.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", lake.path(f"checkpoints/{table}")
    )

    settings = {
        name: lake.spark.conf.get(name, default)
        for name, default in _STATE_STORE_DEFAULTS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # A query copies the session's settings on startup, so they can be restored immediately afterwards.
    with session_settings(lake.spark, settings):
        return writer.start()


def start_foreach_batch(
    lake: Lake,
    table: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of new or updated rows. The last batch may be replayed."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return start(
        lake,
        table,
        stream_df.writeStream.outputMode("update").foreachBatch(
            process_batch_with_cleanup
        ),
        every,
    )


def start_running_totals(
    lake: Lake,
    table: str,
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_totals: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Maintain a small table of running totals.

    ``aggregate_batch`` produces partial aggregates in the table's schema, and ``merge_totals`` combines them.
    The table records its last batch ID, so a batch replayed after a restart is not double-counted.
    """
    target = live_table(lake, table)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a skipped batch, since streaming state is only committed once the batch is fully consumed.
        partials_df = materialize(aggregate_batch(batch_df))
        if not target.has_batch(batch_id):
            target.replace(
                merge_totals(
                    target.read().unionByName(partials_df)
                    if target.exists()
                    else partials_df
                ),
                batch_id,
            )

    return start_foreach_batch(lake, table, stream_df, merge_batch, every)


def start_live_table(
    lake: Lake,
    table: str,
    aggregated_df: DataFrame,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Overwrite ``table`` with the complete result of a streaming aggregation after each micro-batch."""
    target = live_table(lake, table)
    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: target.replace(batch_df)
    )
    return start(lake, table, writer, every, state_partitions)
