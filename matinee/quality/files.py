"""Checks on delivered files, to run before they are loaded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from matinee.functions.csv_text import is_blank, split_fields
from matinee.plans.deliveries import filter_files_by_source
from matinee.plans.lake import MOVIES, REPORTS
from matinee.sources.deliveries import (
    DeliveryReader,
    line_counts,
    missing_header_columns,
    with_header,
)

# One bit flag per inferable column type, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMERIC_PATTERN = r"\A *+(?:[-+.\deE]++|NaN) *+\z"
_DATE_OR_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?)?\z"
)


def infer_file_schemas(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the raw and normalised name, non-empty cell count and narrowest type of each column in each file.

    Each cell maps to a bitmask of compatible types, so a single ``bit_and`` infers the column's type.
    """
    reader = DeliveryReader(files, lines)
    profiles = (
        _extract_cells_by_line(reader)
        .filter("cell != ''")
        .groupBy("file_id", "index")
        .agg(
            bit_and(_compatible_type_mask(col("cell"))).alias("fitting"),
            count("*").alias("filled_cells"),
        )
    )
    compatible_types = [
        when(col("fitting").bitwiseAND(bit) > 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return (
        reader.files.table.select(
            "*", posexplode("header_names").alias("index", "header_name")
        )
        .join(profiles, ["file_id", "index"], "left")
        .select(
            "file_id",
            (col("index") + 1).alias("column_no"),
            "header_name",
            get("column_names", "index").alias("column_name"),
            coalesce(*compatible_types, lit("string")).alias("inferred_type"),
            zeroifnull("filled_cells").alias("filled_cells"),
        )
    )


def _extract_cells_by_line(reader: DeliveryReader) -> DataFrame:
    """Return ``(file_id, index, cell)`` rows. Multiline cells are always strings, so they get a newline placeholder."""
    lines = reader.files.join(reader.marked_lines).withColumn(
        "fields", _split_line_fields()
    )
    record_window = Window.partitionBy("file_id", "span").orderBy("line_id")
    separator_count = size("fields") - 1
    multiline_parts = lines.filter("span IS NOT NULL").select(
        "file_id",
        "fields",
        "continues",
        (F.sum(separator_count).over(record_window) - separator_count)
        .cast("int")
        .alias("first"),
        lead("line_id").over(record_window).isNotNull().alias("goes_on"),
    )
    single_line_records = lines.filter(isnull("span") & ~is_blank(col("line_text")))
    return (
        multiline_parts.union(
            single_line_records.selectExpr("file_id", "fields", "false", "0", "false")
        )
        .withColumn("unfinished", when(col("goes_on"), separator_count))
        .select(
            "file_id",
            "continues",
            "first",
            "unfinished",
            posexplode_outer("fields").alias("place", "cell"),
        )
        .filter("place > 0 OR NOT continues")
        .selectExpr(
            "file_id",
            "first + place AS index",
            "if(place = unfinished, '\\n', cell) AS cell",
        )
    )


def _split_line_fields() -> Column:
    """Split a marked line into fields. On a continuation line, the first field continues the previous cell."""
    line = col("line_text")
    return split_fields(
        when(col("continues"), concat(lit('"'), line)).otherwise(line), col("dialect")
    )


def _compatible_type_mask(cell: Column) -> Column:
    def bit_if_castable(type_name: str) -> Column:
        return when(
            cell.try_cast(type_name).isNotNull(), _TYPE_BITS[type_name]
        ).otherwise(0)

    is_valid_date = (
        cell.rlike(_DATE_OR_TIMESTAMP_PATTERN) & cell.try_cast("date").isNotNull()
    )
    date_bit = when(cell.contains(":"), 0).otherwise(_TYPE_BITS["date"])
    return (
        when(
            cell.rlike(_INTEGER_PATTERN),
            bit_if_castable("int") + bit_if_castable("bigint") + _TYPE_BITS["double"],
        )
        .when(is_valid_date, date_bit + _TYPE_BITS["timestamp"])
        .when(cell.rlike(_NUMERIC_PATTERN), bit_if_castable("double"))
        .otherwise(0)
    )


def check_required_columns(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report whether each lake table can be built from each movies file, and the reason if it cannot."""
    required_by_table = {"raw": (), **{report.name: report.needs for report in REPORTS}}
    targets = map_from_arrays(
        lit(list(required_by_table)),
        lit(
            [[*MOVIES.required_columns, *names] for names in required_by_table.values()]
        ),
    )
    is_buildable = isnull("missing_columns") & ~col("header_clash")
    return (
        with_header(filter_files_by_source(MOVIES, files))
        .join(line_counts(lines), "file_id", "left")
        .select("*", explode(targets).alias("target", "needed"))
        .withColumn("missing_columns", missing_header_columns(col("needed")))
        .select(
            "file_id",
            "target",
            "missing_columns",
            "header_clash",
            is_buildable.alias("buildable"),
            zeroifnull(when(~is_buildable, col("line_count"))).alias("blocked_lines"),
        )
    )


def landing_line_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each file's line count with its record count, and count its malformed records.

    Separators are counted per line without assembling records, so the audit also handles files in
    which an unclosed quote turns all remaining lines into one record.
    """
    reader = DeliveryReader(files, lines)
    line = col("line_text")
    is_single_line = isnull("span")
    # Each group is either one multiline record or all standalone lines with the same separator count.
    group_stats = (
        reader.files.join(reader.marked_lines)
        .withColumn("separators", size(_split_line_fields()) - 1)
        .groupBy(
            "file_id",
            size("column_names").alias("width"),
            "span",
            when(is_single_line, col("separators")),
        )
        .agg(
            count("*").alias("line_count"),
            count_if(is_single_line & is_blank(line)).alias("blank_lines"),
            count_if("continues").alias("continuation_lines"),
            count_if(~col("continues") & ~is_blank(line)).alias("records"),
            count_if(
                is_single_line & ~is_blank(line) & (line == col("header_line"))
            ).alias("header_repeats"),
            (
                1
                + when(is_single_line, F.max("separators")).otherwise(
                    F.sum("separators")
                )
            ).alias("fields"),
        )
    )
    counts = group_stats.groupBy("file_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("line_count", "blank_lines", "continuation_lines", "records")
        ),
        expr("sum(records) FILTER (WHERE fields < width)").alias("short_records"),
        expr("sum(records) FILTER (WHERE fields > width)").alias("long_records"),
        F.sum("header_repeats").alias("header_repeats"),
    )
    return (
        reader.files.table.select("file_id").join(counts, "file_id", "left").na.fill(0)
    )
