"""Read text files as numbered lines, and CSV files as deliveries."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    url_decode,
    xxhash64,
)

from matinee.operators.records import LINE_COLUMNS
from matinee.storage.scratch import materialize


def file_names(text_df: DataFrame) -> list[str]:
    """Return the names of a scan's input files, which must be unique."""
    names = [unquote(uri.rpartition("/")[2]) for uri in text_df.inputFiles()]
    if len(set(names)) < len(names):
        raise ValueError("Files that are ingested together must have different names.")
    return names


def url_decoded(column: str) -> Column:
    """URL-decode a file name or path from ``_metadata``, preserving literal plus signs."""
    return url_decode(replace(column, lit("+"), lit("%2B")))


def number_lines(text_df: DataFrame, file_id: Column, split_start: Column) -> DataFrame:
    """Convert a text scan to ``(file_id, line_id, line_text)``; line ids increase from 1 within a file, with gaps.

    ``split_start`` is the byte offset, within its file, of the split that a line was read from.
    """
    lines = text_df.select(
        file_id.alias("file_id"),
        split_start.alias("start"),
        monotonically_increasing_id().alias("arrival"),
        col("value").alias("line_text"),
    )
    # A split's line count is below twice its size in bytes, so splits can be numbered independently without collisions.
    line_id = 2 * col("start") + row_number().over(
        Window.partitionBy("file_id", "start").orderBy("arrival")
    )
    return lines.withColumn("line_id", line_id).select(*LINE_COLUMNS)


def read_csv_as_deliveries(
    spark: SparkSession,
    path: str,
    source_name: str,
    dialect: str | Callable[[str], str],
) -> tuple[DataFrame, DataFrame]:
    """Read the CSV files at ``path``, whose headers may all differ, as ``files`` and ``lines`` tables.

    ``dialect`` may be a function of a file's name. A file's id is the hash of its name, so a
    redelivered file replaces its earlier rows.
    """
    text_df = spark.read.text(path)
    lines = number_lines(
        text_df,
        xxhash64(url_decoded("_metadata.file_name")),
        col("_metadata.file_block_start"),
    )
    return build_delivery_tables(file_names(text_df), lines, source_name, dialect)


def build_delivery_tables(
    names: Sequence[str],
    lines: DataFrame,
    source_name: str,
    dialect: str | Callable[[str], str],
) -> tuple[DataFrame, DataFrame]:
    """Split numbered lines into a ``files`` table with the headers and a ``lines`` table with the remaining lines.

    Each ``file_id`` in ``lines`` must be the hash of a file name in ``names``.
    """
    lines = materialize(lines)
    listing = {
        "file_name": names,
        "dialect": [dialect(name) if callable(dialect) else dialect for name in names],
    }
    files = lines.sparkSession.createDataFrame(
        pa.table(listing), "file_name string, dialect string"
    ).select(
        xxhash64("file_name").alias("file_id"),
        lit(source_name).alias("source_name"),
        *listing
    )
    headers = lines.filter("line_id = 1").selectExpr(
        "file_id", "line_text AS header_line"
    )
    return files.join(headers, "file_id", "left"), lines.filter("line_id > 1")
