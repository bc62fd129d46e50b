"""Writers for full-table and partition-level overwrites."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]""")


def write_parquet(df: DataFrame, path: str, mode: str) -> None:
    """Write Parquet with the ``_SUCCESS`` marker that ``is_write_complete`` needs, even if the cluster disables it.

    Compression defaults to Zstandard unless the session configures a codec.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, mode=mode, compression=codec)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    write_parquet(df, path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_folder(path: str, partition_column: str, value: object) -> str:
    """Return the Hive-style directory path for a partition value."""
    escaped_value = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", str(value)
    )
    return f"{path}/{partition_column}={escaped_value}"


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_column: str,
    partition_values: Iterable[object],
    file_format: str = "parquet",
    row_order: Sequence[str] = (),
) -> None:
    """Overwrite the partitions in ``partition_values`` with ``df``, leaving other partitions unchanged.

    Spark's dynamic partition overwrite skips partitions that receive no rows, which would leave stale
    data, so those are emptied explicitly. The ``row_order`` columns sort the rows within each part
    file and are dropped before writing.
    """
    observation = Observation()
    (
        df.observe(observation, collect_set(partition_column).alias("values"))
        .sortWithinPartitions(partition_column, *row_order)
        .drop(*row_order)
        .write.partitionBy(partition_column)
        .save(path, file_format, mode="overwrite", partitionOverwriteMode="dynamic")
    )
    empty_df = df.drop(partition_column, *row_order).limit(0)
    for value in set(partition_values) - set(observation.get["values"]):
        empty_df.write.save(
            partition_folder(path, partition_column, value),
            file_format,
            mode="overwrite",
        )
