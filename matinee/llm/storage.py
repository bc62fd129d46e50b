"""Storage helpers that reduce disk usage and shuffles for corpus-sized intermediate tables."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_ONE_TASK_PER_BUCKET_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each write."""
    return _settings(spark, _LOW_DISK_CONF)


def write_sorted(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write and return a table bucketed and sorted by ``key``, so joins on that key need no shuffle.

    The input should already be hash-partitioned to match, so that each bucket is written as one file.
    """
    spark = df.sparkSession
    with _temporary_table(spark) as table_name, _settings(
        spark, _ONE_TASK_PER_BUCKET_CONF
    ):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=path
        )
        return spark.table(table_name)


def read_sorted(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed table written by ``write_sorted``."""
    with _temporary_table(spark) as table_name:
        bucket_spec = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {{path}}",
            path=path,
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Bucketing can only be declared through the catalog, but a DataFrame stays usable after the entry is dropped.
    """
    table_name = f"matinee_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
