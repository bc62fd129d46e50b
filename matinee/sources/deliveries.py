"""Read deliveries: many CSV files, each with its own header and dialect, represented as two tables.

``files`` has one row per file (``file_id``, ``source_name``, ``file_name``, ``dialect``,
``header_line``) and ``lines`` one row per line after the header (``file_id``, ``line_id``,
``line_text``). All files are read in one query plan, and large files are distributed across all tasks.
"""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    sort_array,
    transform,
    when,
)

from matinee.functions.csv_text import (
    BACKSLASH,
    DIALECTS,
    DOUBLED,
    is_blank,
    normalized_name,
    split_fields,
)
from matinee.operators.lookup import LookupTable
from matinee.operators.records import (
    LINE_COLUMNS,
    assemble_records,
    mark_multiline_spans,
    mark_single_line_records,
)
from matinee.storage.scratch import materialize

log = logging.getLogger(__name__)


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's raw ``header_names``, normalised ``column_names`` and duplicate-name flag ``header_clash``."""
    raw_names = split_fields(col("header_line"), col("dialect"))
    return (
        files.withColumn("header_names", coalesce(raw_names, array()))
        .withColumn("column_names", transform("header_names", normalized_name))
        .withColumn(
            "header_clash", size(array_distinct("column_names")) < size("column_names")
        )
    )


def missing_header_columns(required: Column) -> Column:
    """Return the required names missing from ``column_names``, sorted and comma-separated, or null if none are."""
    return nullif(
        array_join(sort_array(array_except(required, "column_names")), ","), lit("")
    )


def filter_usable_files(files: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Keep the files whose columns can be resolved by name, and log each skipped file with the reason."""
    rejection_reason = (
        when(
            ~col("dialect").isin(*DIALECTS), concat(lit("unknown dialect "), "dialect")
        )
        .when(isnull("header_line"), "it has no header")
        .when(col("header_clash"), "its header names a column twice")
        .otherwise(
            concat(
                lit("its header lacks "), missing_header_columns(lit(list(required)))
            )
        )
    )
    checked = with_header(files).withColumn("refusal", rejection_reason)
    for name, reason in (
        checked.select("file_name", "refusal")
        .filter("refusal IS NOT NULL")
        .toLocalIterator()
    ):
        log.warning("Skipping %s: %s.", name, reason)
    return checked.filter("refusal IS NULL").select(files.columns)


def line_counts(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, line_count)`` for each file that has lines."""
    return lines.groupBy("file_id").agg(count("*").alias("line_count"))


def file_has_column(name: str) -> Column:
    """Check whether the row's source file has the column. Applies to rows of ``DeliveryReader.distinct_cells``."""
    return col(f"_index_{name}") >= 0


class DeliveryReader:
    """Parses the files that have a header and a known dialect, and selects ``columns`` from them by name.

    ``self.files`` is a lookup table of those files, keyed by ``file_id``, with the columns added by ``with_header``.
    """

    def __init__(self, files: DataFrame, lines: DataFrame, columns: Sequence[str] = ()):
        self._columns = list(columns)
        readable = with_header(
            files.filter(isnotnull("header_line") & col("dialect").isin(*DIALECTS))
        )
        indexes = {
            f"_index_{name}": expr(f"int(array_position(column_names, '{name}')) - 1")
            for name in columns
        }
        self.files = LookupTable(
            readable.withColumns(indexes),
            ["file_id"],
            dialects=collect_set("dialect"),
            first=F.min("file_id"),
            last=F.max("file_id"),
        )
        # The range filter is pushed down to the scan, so reading a few new files skips most lines of older ones.
        in_range = col("file_id").between(
            self.files.metrics["first"], self.files.metrics["last"]
        )
        self._lines = lines.select(*LINE_COLUMNS).filter(in_range)

    @cached_property
    def marked_lines(self) -> DataFrame:
        """The lines, with the columns added by ``mark_multiline_spans``. Spans are computed once and materialized."""
        marked = mark_single_line_records(self._lines_in(BACKSLASH))
        if DOUBLED in self.files.metrics["dialects"]:
            marked = marked.union(
                materialize(mark_multiline_spans(self._lines_in(DOUBLED)))
            )
        return marked

    def record_counts(self) -> DataFrame:
        """Return ``(file_id, records)`` for each file that has records, without parsing them."""
        first_lines = self.marked_lines.filter(
            ~col("continues") & ~is_blank(col("line_text"))
        )
        return first_lines.groupBy("file_id").agg(count("*").alias("records"))

    def records(self) -> DataFrame:
        """Return every record with its parsed ``fields`` and file metadata, regardless of field count."""
        record = col("record")
        records = self.files.join(
            assemble_records(self.marked_lines).filter(~is_blank(record))
        )
        return records.withColumn("fields", split_fields(record, col("dialect")))

    def cells(self) -> DataFrame:
        """Return ``file_id`` and the selected columns of every record as strings; empty and missing cells are null."""
        return self.records().selectExpr("file_id", *self._cells_by_name())

    def distinct_cells(self) -> DataFrame:
        """Like ``cells``, but deduplicate each file on all its columns and add the indexes for ``file_has_column``."""
        width = size("column_names")
        resized_fields = F.slice(
            concat("fields", array_repeat(lit(""), width - size("fields"))), 1, width
        )
        deduplicated = (
            self.records().select("file_id", resized_fields.alias("fields")).distinct()
        )
        indexes = [f"_index_{name}" for name in self._columns]
        return self.files.join(deduplicated).selectExpr(
            "file_id", *self._cells_by_name(), *indexes
        )

    def _lines_in(self, dialect: str) -> DataFrame:
        if dialect not in self.files.metrics["dialects"]:
            return self._lines.limit(0)
        joined = self.files.join(self._lines, "inner")
        return joined.filter(col("dialect") == dialect).select(self._lines.columns)

    def _cells_by_name(self) -> list[str]:
        return [
            f"nullif(get(fields, _index_{name}), '') AS {name}"
            for name in self._columns
        ]


def scan_deliveries(
    files: DataFrame, lines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Read all usable files into one table of ``file_id`` and ``columns``, regardless of their column order."""
    return DeliveryReader(filter_usable_files(files), lines, columns).cells()
