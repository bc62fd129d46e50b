"""Clean raw CSV rows into typed movies and ratings.

Steps tolerate varying schemas: a conversion is skipped if its column is missing,
and unknown columns are passed through.
"""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull, isnull, lit, when, zeroifnull

from matinee.functions.measures import decade
from matinee.functions.parsing import named, quoted, to_number, to_year
from matinee.functions.text import row_hash
from matinee.operators.key_filter import KeyBloomFilter
from matinee.schema import (
    MONEY_COLUMNS,
    REQUIRED_FILM_COLUMNS,
    REQUIRED_RATING_COLUMNS,
    SCORE_SCALES,
)
from matinee.storage.scratch import materialize

COPY_COUNT_COLUMN = "_copies"
DIGEST_COLUMN = "_digest"

_ROW_HASH_COLUMN = "_row_hash"
_CONVERTERS = {"double": to_number, "int": to_year}


class HeaderError(ValueError):
    """Raised when a source header has missing or duplicate columns."""


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Trim and lowercase the column names and replace each remaining space with ``_``."""
    names = ["_".join(header.strip().split(" ")).lower() for header in rows.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise HeaderError(
            f"The header names these columns more than once: {', '.join(duplicates)}"
        )
    return rows.toDF(*names)


def empty_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null, as the CSV reader does; whitespace-only strings are kept."""
    return rows.replace("", None)


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal."""
    return rows.distinct()


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate like ``drop_duplicate_rows`` and add each row's occurrence count as ``_copies``."""
    return rows.groupBy(*map(named, rows.columns)).agg(
        F.count("*").alias(COPY_COUNT_COLUMN)
    )


def count_stored_copies(rows: DataFrame) -> DataFrame:
    """Compute ``count_copies`` for materialized input, scanning it three times to avoid shuffling most rows.

    Rows with a unique hash cannot be duplicates and need no shuffle. The rest are compared on all columns.
    """
    hashed_df = rows.withColumn(_ROW_HASH_COLUMN, row_hash(rows.columns, seed=0))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy(_ROW_HASH_COLUMN)
        .count()
        .filter("count > 1")
        .select(_ROW_HASH_COLUMN)
    )
    bloom_filter = KeyBloomFilter(duplicate_hashes_df, [_ROW_HASH_COLUMN])
    unique_df = (
        bloom_filter.absent(hashed_df)
        .drop(_ROW_HASH_COLUMN)
        .withColumn(COPY_COUNT_COLUMN, lit(1).cast("long"))
    )
    return unique_df.union(
        count_copies(bloom_filter.possible(hashed_df).drop(_ROW_HASH_COLUMN))
    )


def with_digest(rows: DataFrame) -> DataFrame:
    """Add the SHA-256 digest of each row for use as a deduplication key.

    Bytes FF and FE never occur in UTF-8, so they serve as an unambiguous field delimiter and null marker.
    """
    # Adding zero normalizes -0.0 to 0.0 so that equal values get the same digest.
    field_exprs = [
        f"string({quoted(name)}{' + 0' * (dtype == 'double')})"
        for name, dtype in rows.dtypes
    ]
    fields_sql = ", ".join(f"nvl({expr}, string(X'FE'))" for expr in field_exprs)
    return rows.withColumn(
        DIGEST_COLUMN,
        F.expr(f"unhex(sha2(concat_ws(string(X'FF'), {fields_sql}), 256))"),
    )


def require_values(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.na.drop(subset=list(columns))


def coerce_nullable(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns to ``double`` or ``int``; unparseable values become null."""
    applicable_types = {
        name: dtype for name, dtype in types.items() if name in rows.columns
    }
    return rows.withColumns(
        {name: _CONVERTERS[dtype](name) for name, dtype in applicable_types.items()}
    )


def coerce_money(rows: DataFrame, columns: Iterable[str] = MONEY_COLUMNS) -> DataFrame:
    """Convert monetary columns to doubles; missing, unparseable and NaN values become 0."""
    present_cols = [name for name in columns if name in rows.columns]
    return coerce_nullable(rows, dict.fromkeys(present_cols, "double")).na.fill(
        0.0, present_cols
    )


def require_year(rows: DataFrame, column: str = "release_year") -> DataFrame:
    """Convert the year to an integer and drop rows where it is missing or unparseable. Its range is not validated."""
    if column not in rows.columns:
        return rows
    return coerce_nullable(rows, {column: "int"}).filter(named(column).isNotNull())


def with_decade(rows: DataFrame, column: str = "release_year") -> DataFrame:
    """Add ``release_decade``, such as ``1990s``, from an integer year."""
    return (
        rows.withColumn("release_decade", decade(named(column)))
        if column in rows.columns
        else rows
    )


def normalize_raw_rows(raw: DataFrame) -> DataFrame:
    """Normalize column names and replace empty strings with null so that raw rows can be compared."""
    return empty_to_null(normalize_headers(raw))


def convert_movies(rows: DataFrame) -> DataFrame:
    """Apply the row-level movie cleaning steps. Also supports streaming DataFrames."""
    return (
        rows.transform(require_values, REQUIRED_FILM_COLUMNS)
        .transform(coerce_money)
        .transform(coerce_nullable, dict.fromkeys(SCORE_SCALES, "double"))
        .transform(require_year)
        .transform(with_decade)
    )


def convert_ratings(rows: DataFrame) -> DataFrame:
    """Apply the row-level rating cleaning steps. Unlike for films, the year is nullable."""
    return coerce_nullable(
        require_values(rows, REQUIRED_RATING_COLUMNS),
        {"rating": "double", "year": "int"},
    )


def clean_movies(raw: DataFrame) -> DataFrame:
    """Return typed films. Deduplication runs first, so rows that only match after conversion are all kept."""
    return convert_movies(drop_duplicate_rows(normalize_raw_rows(raw)))


def clean_movie_columns(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Compute ``clean_movies(raw).select(columns)`` with a much smaller shuffle.

    Deduplication still considers all raw columns, but only their digest and the selected columns are shuffled.
    """
    films = convert_movies(with_digest(normalize_raw_rows(raw))).select(
        *dict.fromkeys(columns), DIGEST_COLUMN
    )
    return drop_duplicate_rows(films).drop(DIGEST_COLUMN)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Return typed ratings. Deduplication runs first, so rows that only match after conversion are all kept."""
    return convert_ratings(drop_duplicate_rows(normalize_raw_rows(raw)))


def rejection_reason(has_year_column: bool = True) -> Column:
    """Return the reason ``convert_movies`` would drop a raw row, or null if it is valid. The year column is optional."""
    reason = when(isnull("title"), "no_title").when(isnull("genre"), "no_genre")
    return (
        reason.when(to_year("release_year").isNull(), "bad_year")
        if has_year_column
        else reason
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return one row counting the movie rows read and those remaining after each filtering step, in a single pass."""
    normalized_df = normalize_raw_rows(raw)
    flags_df = with_digest(normalized_df).select(
        DIGEST_COLUMN,
        (isnotnull("title") & isnotnull("genre")).alias("is_named"),
        rejection_reason("release_year" in normalized_df.columns)
        .isNull()
        .alias("is_clean"),
    )
    return count_copies(flags_df).agg(
        zeroifnull(F.sum(COPY_COUNT_COLUMN)).alias("rows_read"),
        F.count("*").alias("rows_distinct"),
        count_if("is_named").alias("rows_named"),
        count_if("is_clean").alias("rows_clean"),
    )
