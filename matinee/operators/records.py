"""Assemble CSV records from physical lines when quoted fields may contain line breaks.

Spark's ``multiLine`` reader parses each file in a single task, since it cannot tell whether a line
starts inside a quoted field. This module uses a running count instead: a line with an odd number of
quotes toggles the quote state, so each pair of toggles delimits one multiline record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    octet_length,
    sort_array,
    struct,
    when,
)

from matinee.functions.csv_text import quote_count
from matinee.operators.ordering import with_running_totals

LINE_COLUMNS = ("file_id", "line_id", "line_text")
# A record must fit in one task's memory, along with its lines and parsed fields. Spark's own limit is 2 GB.
MAX_RECORD_BYTES = 256 << 20


class RecordTooLarge(ValueError):
    """A record is too large for one task, most likely because an unclosed quote extends it to the end of the file."""


def mark_multiline_spans(lines: DataFrame) -> DataFrame:
    """Add a ``continues`` flag (the line continues a record) and a ``span`` ID to materialized lines.

    ``span`` numbers the multiline records within a file, and is null for single-line records.
    """
    quote_toggles = lines.select(
        *LINE_COLUMNS, (quote_count(col("line_text")) % 2).alias("switches")
    )
    return (
        with_running_totals(quote_toggles, ["file_id"], "line_id", ["switches"])
        .withColumn("continues", col("switches_before") % 2 == 1)
        .withColumn(
            "span",
            when(
                col("continues") | (col("switches") == 1), expr("switches_before div 2")
            ),
        )
        .select(*LINE_COLUMNS, "continues", "span")
    )


def mark_single_line_records(lines: DataFrame) -> DataFrame:
    """Return the same columns as ``mark_multiline_spans`` for files with one record per line."""
    return lines.selectExpr(
        *LINE_COLUMNS, "false AS continues", "CAST(NULL AS bigint) AS span"
    )


def assemble_records(marked_lines: DataFrame) -> DataFrame:
    """Build ``(file_id, record)`` from materialized marked lines, keeping blanks. Only multiline spans are shuffled.

    Span sizes are checked first, so an oversized record raises ``RecordTooLarge`` instead of crashing a task.
    """
    spans = marked_lines.filter("span IS NOT NULL").groupBy("file_id", "span")
    span_sizes = spans.agg(
        F.min("line_id").alias("line_id"),
        F.sum(octet_length("line_text") + 1).alias("size"),
    )
    for span in (
        span_sizes.filter(col("size") > MAX_RECORD_BYTES)
        .orderBy("file_id", "line_id")
        .take(1)
    ):
        raise RecordTooLarge(
            f"The record from line {span.line_id} of file {span.file_id} has {span.size:,} bytes."
        )
    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))
    multiline_records = spans.agg(
        array_join(sorted_lines["line_text"], "\n").alias("record")
    ).drop("span")
    return (
        marked_lines.filter("span IS NULL")
        .selectExpr("file_id", "line_text AS record")
        .union(multiline_records)
    )
