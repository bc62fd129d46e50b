"""Land an unmodified copy of a CSV export, and read that copy back.

A single file can only have one writer, so the copy is partitioned: each input split is copied by its
own task to ``landed_file=<name>/landed_offset=<approximate byte offset>``. Each partition contains
only complete records, so Spark's CSV reader can parse a file of any size, partition by partition.

Read in offset order, a file's partitions reproduce its lines byte for byte. Spark's text reader drops
a byte-order mark, and its writer always terminates the last line; the ``_files`` metadata table next
to the partitions records both, so the original can be reconstructed exactly. Compressed exports stay
compressed.
"""

import re
from collections.abc import Callable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from matinee.functions.parsing import named
from matinee.sources.record_pieces import FILE, OFFSET, align_splits_to_records
from matinee.sources.text_files import (
    build_delivery_tables,
    file_names,
    number_lines,
    url_decoded,
)
from matinee.storage.filesystem import read_first_bytes
from matinee.storage.tables import partition_folder, write_table

_FILE_METADATA_TABLE = "_files/table"
_PARTITION_SCHEMA = f"{FILE} string, {OFFSET} bigint"
_LINE_END = re.compile(rb"\r\n|\r(?=.)|\n", re.DOTALL)
_MAX_HEADER_BYTES = 1 << 16
_CODECS = {
    "gz": "gzip",
    "bz2": "bzip2",
    "deflate": "deflate",
    "lz4": "lz4",
    "snappy": "snappy",
}


def land_export(
    spark: SparkSession, path: str, folder: str, **options: Any
) -> DataFrame:
    """Overwrite the copy in ``folder`` with the files at ``path``; return their metadata (see ``read_landed_files``).

    ``options`` are Spark CSV reader options.
    """
    csv_options = _normalize_options(options)
    if "\n".encode(_encoding(csv_options)) != b"\n":
        raise ValueError(
            f"Text in {_encoding(csv_options)} cannot be split into lines; convert it to UTF-8 first."
        )
    text_df = spark.read.text(path, lineSep="\n")
    separator = "\n"
    names = file_names(text_df)
    # Splitting only on line feeds preserves carriage returns in the text.
    if (
        line_ending := csv_options.get("linesep") or _detect_line_ending(text_df)
    ) not in ("\n", "\r\n"):
        text_df = spark.read.text(path, lineSep=line_ending)
        separator = line_ending
    lines = text_df.select(
        "value",
        url_decoded("_metadata.file_name").alias(FILE),
        col("_metadata.file_block_start").alias(OFFSET),
        col("_metadata.file_size").alias("size"),
        monotonically_increasing_id().alias("arrival"),
    )
    aligned = (
        align_splits_to_records(lines, csv_options, _encoding(csv_options))
        if _is_multi_line(csv_options)
        else lines
    )
    (
        aligned.sortWithinPartitions(FILE, OFFSET, "arrival")
        .select("value", FILE, OFFSET)
        .write.partitionBy(FILE, OFFSET)
        .option("compression", _detect_common_codec(names))
        .save(
            folder,
            "text",
            mode="overwrite",
            partitionOverwriteMode="static",
            lineSep=separator,
        )
    )
    return write_table(
        _describe_files(lines, names, folder, separator),
        f"{folder}/{_FILE_METADATA_TABLE}",
    )


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metadata of a landed export, one row per file.

    The columns are ``archivo`` (file name), ``hdfs_path`` (path of the copy), ``filas_aprox`` (line count
    minus one), ``line_end``, ``lost_byte_order_mark`` and ``gained_last_line_end``. The last two flags
    are derived from byte sizes, and are null for a compressed file.
    """
    return spark.read.parquet(f"{folder}/{_FILE_METADATA_TABLE}")


def scan_landed_export(
    spark: SparkSession, folder: str, schema: StructType, **options: Any
) -> DataFrame:
    """Read the records of a landed export; ``options`` must match those it was landed with."""
    csv_options = _normalize_options(options)
    part_files = _read_landed_lines(spark, folder).inputFiles()
    # Multiple files must share one header. Spark validates this, unless it had to auto-generate a column name.
    check_headers = sum(
        f"/{OFFSET}=0/" in part_file for part_file in part_files
    ) > 1 and all(name != f"_c{index}" for index, name in enumerate(schema.names))

    def read_records(**extra_options: str) -> DataFrame:
        def read_csv(**header_options: bool) -> DataFrame:
            return spark.read.options(**csv_options, **extra_options).csv(
                folder, f"{schema.toDDL()}, {_PARTITION_SCHEMA}", **header_options
            )

        first_partitions = read_csv(
            header=True, enforceSchema=not check_headers
        ).filter(col(OFFSET) == 0)
        return first_partitions.union(read_csv(header=False).filter(col(OFFSET) > 0))

    if not _is_multi_line(csv_options) or "linesep" in csv_options:
        return read_records().drop(FILE, OFFSET)

    # The reader would infer the line ending from a partition's first line break, which may be inside a cell.
    def read_with_line_ending(line_ending: str, names: list[str]) -> DataFrame:
        records = (
            read_records(linesep=line_ending)
            .filter(col(FILE).isin(names))
            .drop(FILE, OFFSET)
        )
        string_columns = [
            name
            for name, dtype in records.dtypes
            if dtype == "string" and line_ending != "\n"
        ]
        quote = csv_options.get("quote", '"')
        return records.withColumns(
            {
                name: _normalize_line_endings(named(name), line_ending, quote)
                for name in string_columns
            }
        )

    line_ending_groups = (
        read_landed_files(spark, folder)
        .groupBy("line_end")
        .agg(collect_list("archivo"))
        .collect()
    )
    return reduce(
        DataFrame.union, [read_with_line_ending(*group) for group in line_ending_groups]
    )


def read_landed_deliveries(
    spark: SparkSession,
    folder: str,
    source_name: str,
    dialect: str | Callable[[str], str],
) -> tuple[DataFrame, DataFrame]:
    """Read a landed export as ``files`` and ``lines`` tables, like ``read_csv_as_deliveries``."""
    names = [
        file.archivo
        for file in read_landed_files(spark, folder).select("archivo").collect()
    ]
    split_start = col(OFFSET) + col("_metadata.file_block_start")
    lines = number_lines(_read_landed_lines(spark, folder), xxhash64(FILE), split_start)
    return build_delivery_tables(names, lines, source_name, dialect)


def _normalize_line_endings(cell: Column, line_ending: str, quote: str) -> Column:
    """Normalise a cell to match what the CSV reader returns when it auto-detects the line ending.

    With an explicit ``lineSep``, the reader preserves line endings inside quotes, and leaves the CR of a
    CRLF on a record's last cell if that cell has unescaped quotes.
    """
    has_trailing_cr = (
        cell.startswith(quote) & cell.endswith("\r") & lit(line_ending == "\r\n")
    )
    trimmed = when(has_trailing_cr, left(cell, length(cell) - 1)).otherwise(cell)
    return replace(trimmed, lit(line_ending), lit("\n"))


def _read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"value string, {_PARTITION_SCHEMA}").text(folder)


def _describe_files(
    lines: DataFrame, names: list[str], folder: str, separator: str
) -> DataFrame:
    line = col("value")
    ends_with_cr = line.endswith("\r")
    other_line_breaks = octet_length(line) - octet_length(
        replace(line, lit("\r" if separator == "\n" else "\n"))
    )
    file_stats = lines.groupBy(col(FILE).alias("archivo")).agg(
        F.sum(1 + other_line_breaks - ends_with_cr.cast("int")).alias("lines"),
        (F.max("size") - F.sum(octet_length(line) + len(separator.encode()))).alias(
            "uncopied"
        ),
        min_by(ends_with_cr, when(col(OFFSET) == 0, col("arrival"))).alias(
            "has_return"
        ),
    )
    listing = {
        "archivo": names,
        "hdfs_path": [partition_folder(folder, FILE, name) for name in names],
    }
    size_diff = zeroifnull("uncopied")
    is_uncompressed = size_diff.isin(-1, 0, 2, 3)
    return (
        lines.sparkSession.createDataFrame(pa.table(listing))
        .join(file_stats.hint("shuffle_hash"), "archivo", "left")
        .select(
            *listing,
            (zeroifnull("lines") - 1).alias("filas_aprox"),
            when(col("has_return"), "\r" + separator)
            .otherwise(separator)
            .alias("line_end"),
            when(is_uncompressed, size_diff > 0).alias("lost_byte_order_mark"),
            when(is_uncompressed, size_diff.isin(-1, 2)).alias("gained_last_line_end"),
        )
    )


def _detect_line_ending(text_df: DataFrame) -> str:
    """Return the first line ending found in the input files' leading bytes, defaulting to LF."""
    prefixes = (
        read_first_bytes(text_df.sparkSession, uri, _MAX_HEADER_BYTES)
        for uri in sorted(text_df.inputFiles())
    )
    return next(
        (match[0].decode() for match in map(_LINE_END.search, prefixes) if match), "\n"
    )


def _detect_common_codec(names: list[str]) -> str:
    """Return the compression codec implied by all the file extensions, or ``none`` if they do not share one."""
    codecs = {_CODECS.get(name.rpartition(".")[2], "none") for name in names}
    return codecs.pop() if len(codecs) == 1 else "none"


def _normalize_options(options: Mapping[str, Any]) -> dict[str, str]:
    return {name.lower(): str(value) for name, value in options.items()}


def _encoding(csv_options: Mapping[str, str]) -> str:
    return csv_options.get("encoding", csv_options.get("charset", "UTF-8"))


def _is_multi_line(csv_options: Mapping[str, str]) -> bool:
    return csv_options.get("multiline", "false").lower() == "true"
