"""Landing and raw loads for deliveries, where each file has its own header and is overwritten independently."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when, zeroifnull
from pyspark.sql.types import StructType

from matinee.operators import cleaning
from matinee.operators.lookup import LookupTable
from matinee.plans.lake import MOVIES, RATINGS, SOURCES, Lake, Source
from matinee.schema import FILM_COLUMNS, MONEY_COLUMNS, RATING_COLUMNS, SCORE_SCALES
from matinee.sources.deliveries import (
    DeliveryReader,
    file_has_column,
    line_counts,
    filter_usable_files,
)
from matinee.sources.manifests import build_ingestion_records, write_manifest
from matinee.storage.scratch import materialize
from matinee.storage.tables import partition_folder, replace_partitions

log = logging.getLogger(__name__)

LANDED_FILES = "landing/deliveries"
DELIVERED_MOVIES = "raw/deliveries/movies"
DELIVERED_RATINGS = "raw/deliveries/ratings"


@dataclass(frozen=True)
class DeliveryLoadResult:
    """The full stored table, and ``(file_id, file_name, rows_read, rows_clean)`` for the files just loaded."""

    rows: DataFrame
    counts: DataFrame


def filter_files_by_source(source: Source, files: DataFrame) -> DataFrame:
    """Return the files delivered by the given source."""
    return files.filter(col("source_name") == source.name)


def land_deliveries(
    lake: Lake,
    files: DataFrame,
    lines: DataFrame,
    descriptions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write each file's text unchanged to the landing zone, then overwrite and return the ingestion records.

    Each file is written in parallel as a folder of part files, which reproduce the original when
    concatenated in part-number order. ``descriptions`` maps source names to description overrides.
    """
    known_files = files.filter(
        col("source_name").isin([source.name for source in SOURCES])
    )
    # Only names are collected to the driver, as in any partitioned write.
    listing = known_files.select("file_name", "source_name").collect()
    sources = _sources_present({file.source_name for file in listing})
    paths = _write_landing_files(
        known_files,
        lines,
        lake.path(LANDED_FILES),
        [file.file_name for file in listing],
    )

    total_lines = zeroifnull("line_count") + isnotnull("header_line").cast("long")
    landed = materialize(
        known_files.join(paths, "file_name")
        .join(line_counts(lines), "file_id", "left")
        .withColumns({"archivo": col("file_name"), "filas_aprox": total_lines - 1})
    )
    now, manifests = datetime.now(timezone.utc), []
    for source in sources:
        description = (descriptions or {}).get(source.name, source.description)
        manifests.append(
            build_ingestion_records(
                filter_files_by_source(source, landed), source.label, description, now
            )
        )
        write_manifest(manifests[-1], lake.path(source.manifest))
    return reduce(DataFrame.union, manifests)


def clean_delivered_movies(
    files: DataFrame, lines: DataFrame
) -> tuple[DeliveryReader, DataFrame]:
    """Clean each usable movies file independently and return the reader and the rows, with ``file_id``."""
    reader = DeliveryReader(
        filter_usable_files(
            filter_files_by_source(MOVIES, files), MOVIES.required_columns
        ),
        lines,
        FILM_COLUMNS,
    )
    return reader, _convert_present_columns(reader.distinct_cells()).select(
        "file_id", *FILM_COLUMNS, "release_decade"
    )


def clean_delivered_ratings(
    files: DataFrame, lines: DataFrame
) -> tuple[DeliveryReader, DataFrame]:
    """Clean each usable ratings file independently and return the reader and the rows, with ``file_id``."""
    reader = DeliveryReader(
        filter_usable_files(
            filter_files_by_source(RATINGS, files), RATINGS.required_columns
        ),
        lines,
        RATING_COLUMNS,
    )
    return reader, cleaning.convert_ratings(reader.distinct_cells()).select(
        "file_id", *RATING_COLUMNS
    )


def report_row_counts(reader: DeliveryReader, stored_df: DataFrame) -> DataFrame:
    """Log and return ``(file_id, file_name, rows_read, rows_clean)`` for the reader's files."""
    read_counts = reader.record_counts().withColumnRenamed("records", "rows_read")
    clean_counts = stored_df.groupBy("file_id").agg(count("*").alias("rows_clean"))
    files = reader.files.table.select("file_id", "file_name")
    counts = materialize(
        files.join(read_counts, "file_id", "left")
        .join(clean_counts, "file_id", "left")
        .na.fill(0)
    )
    for file in counts.toLocalIterator():
        log.info(
            "%s: %d rows read, %d left after cleaning.",
            file.file_name,
            file.rows_read,
            file.rows_clean,
        )
    return counts


def load_delivered_movies(
    lake: Lake, files: DataFrame, lines: DataFrame
) -> DeliveryLoadResult:
    """Clean each movies file independently and overwrite its partition in the raw table."""
    reader, films = clean_delivered_movies(files, lines)
    _replace_file_partitions(lake, DELIVERED_MOVIES, reader, films)
    stored_df = _read_file_partitions(lake, DELIVERED_MOVIES, films.schema)
    return DeliveryLoadResult(stored_df, report_row_counts(reader, stored_df))


def load_delivered_ratings(lake: Lake, files: DataFrame, lines: DataFrame) -> None:
    """Clean each ratings file independently and overwrite its partition in the raw table."""
    _replace_file_partitions(
        lake, DELIVERED_RATINGS, *clean_delivered_ratings(files, lines)
    )


def read_delivered_ratings(lake: Lake) -> DataFrame:
    """Read the rows of all ratings files loaded so far. The result may be empty."""
    return _read_file_partitions(
        lake,
        DELIVERED_RATINGS,
        "file_id bigint, title string, rating double, year int, votes string",
    )


def _sources_present(source_names: set[str]) -> list[Source]:
    for source in SOURCES:
        if source.name in source_names:
            continue
        if not source.optional:
            raise FileNotFoundError(
                f"No file of the required source {source.name} was delivered."
            )
        log.warning(
            "Skipping the optional source %s: no file was delivered.", source.name
        )
    return [source for source in SOURCES if source.name in source_names]


def _write_landing_files(
    files: DataFrame, lines: DataFrame, folder: str, file_names: list[str]
) -> DataFrame:
    """Write the files' headers and lines in order and return ``(file_name, hdfs_path)``."""
    # Headers have a null line_id, so they sort first.
    headers = files.filter("header_line IS NOT NULL").selectExpr(
        "file_name AS archivo", "header_line AS line_text"
    )
    all_lines = (
        LookupTable(files.selectExpr("file_id", "file_name AS archivo"), ["file_id"])
        .join(lines, "inner")
        .select("archivo", "line_id", "line_text")
        .unionByName(headers, allowMissingColumns=True)
        .repartitionByRange("archivo", "line_id")
    )
    replace_partitions(
        all_lines, folder, "archivo", file_names, "text", row_order=["line_id"]
    )
    paths = {
        "file_name": file_names,
        "hdfs_path": [partition_folder(folder, "archivo", name) for name in file_names],
    }
    return files.sparkSession.createDataFrame(pa.table(paths))


def _convert_present_columns(raw_df: DataFrame) -> DataFrame:
    """Convert rows from multiple files like ``convert_movies``, leaving columns missing from a row's file null."""
    return (
        raw_df.transform(cleaning.require_values, MOVIES.required_columns)
        .transform(cleaning.coerce_money)
        .withColumns(
            {name: when(file_has_column(name), col(name)) for name in MONEY_COLUMNS}
        )
        .transform(
            cleaning.coerce_nullable,
            {"release_year": "int", **dict.fromkeys(SCORE_SCALES, "double")},
        )
        .filter(isnotnull("release_year") | ~file_has_column("release_year"))
        .transform(cleaning.with_decade)
    )


def _replace_file_partitions(
    lake: Lake, table: str, reader: DeliveryReader, df: DataFrame
) -> None:
    file_ids = (
        file.file_id for file in reader.files.table.select("file_id").toLocalIterator()
    )
    replace_partitions(df, lake.path(table), "file_id", file_ids)


def _read_file_partitions(
    lake: Lake, table: str, schema: StructType | str
) -> DataFrame:
    return (
        lake.spark.read.schema(schema)
        .parquet(lake.path(table))
        .selectExpr("file_id", "* EXCEPT (file_id)")
    )
