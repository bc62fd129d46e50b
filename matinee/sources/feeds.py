"""Feed tables: raw source data that upstream has already written to Parquet.

A feed folder contains ``<name>.parquet``, a file or a folder of files, for each table below.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.cleaning import clean_movie_columns, clean_movies, clean_ratings
from matinee.schema import (
    FILM_COLUMNS,
    NAME_COLUMNS,
    RATING_COLUMNS,
    REQUIRED_RATING_COLUMNS,
)
from matinee.storage.filesystem import escape_glob

_RAW_FILM_SCHEMA = ", ".join(f"{name} string" for name in FILM_COLUMNS)

FEED_SCHEMAS = {
    "movies": _RAW_FILM_SCHEMA,
    "ratings": ", ".join(f"{name} string" for name in RATING_COLUMNS),
    "movie_updates": f"update_id bigint, exported_at timestamp_ntz, arrived_at timestamp_ntz, {_RAW_FILM_SCHEMA}",
    "landing_files": (
        "file_id bigint, source_name string, file_name string, dialect string, "
        "arrived_at timestamp_ntz, header_line string"
    ),
    "landing_lines": "line_id bigint, file_id bigint, line_text string",
}


def feed_path(folder: str, name: str) -> str:
    """Return the path of a feed table."""
    return f"{folder}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed table without cleaning it."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(folder, name))


def stream_feed(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 2**39
) -> DataFrame:
    """Read a feed table as a file stream. A backlog is split into micro-batches, so a restart redoes at most one."""
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
    pattern = f"{escape_glob(str(folder))}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(FEED_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def read_films(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read and clean the movies feed. Pass ``columns`` to prune all other columns before the shuffle."""
    raw = _prefilter_empty_values(read_feed(spark, folder, "movies"), NAME_COLUMNS)
    return clean_movie_columns(raw, columns) if columns else clean_movies(raw)


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the ratings feed."""
    return clean_ratings(
        _prefilter_empty_values(
            read_feed(spark, folder, "ratings"), REQUIRED_RATING_COLUMNS
        )
    )


def read_deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the tables of delivered files and their lines."""
    return read_feed(spark, folder, "landing_files"), read_feed(
        spark, folder, "landing_lines"
    )


def _prefilter_empty_values(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with null or empty ``columns`` via Parquet predicate pushdown; cleaning would drop them anyway."""
    return raw.filter(" AND ".join(f"{name} != ''" for name in columns))
