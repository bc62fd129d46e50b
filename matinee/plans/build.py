"""Batch pipeline: CSV exports to landing, landing to raw, raw to the curated KPI tables."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull
from pyspark.sql.types import StructType

from matinee.operators.cleaning import (
    COPY_COUNT_COLUMN,
    HeaderError,
    count_stored_copies,
    normalize_headers,
    normalize_raw_rows,
)
from matinee.plans.lake import MOVIES, RATINGS, REPORTS, Lake, Report, Source
from matinee.sources.csv_files import scan_csv
from matinee.sources.landing import land_export, scan_landed_export
from matinee.sources.manifests import build_ingestion_records, write_manifest
from matinee.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class CsvExport:
    """A source's CSV file, or folder of files sharing a header, that has passed header validation."""

    source: Source
    path: str
    schema: StructType
    csv_options: Mapping[str, Any]


@dataclass(frozen=True)
class RawLoadResult:
    """A stored raw table, with its row counts before and after cleaning."""

    rows: DataFrame
    rows_read: int
    rows_clean: int


def build_lake(
    spark: SparkSession,
    movies_path: str,
    root: str,
    ratings_path: str | None = None,
    *,
    reports: Sequence[Report] = REPORTS,
    **csv_options: Any,
) -> DataFrame:
    """Land and clean both exports, publish the KPI tables, and return the lake's inventory.

    Both headers are validated before anything is overwritten. Every step overwrites its output, so
    an interrupted run can be recovered by rerunning it. If there is no ratings file, the run
    continues and leaves existing ratings unchanged.

    Only CSV rows that are potential duplicates are shuffled; the reports read the raw Parquet table.
    """
    lake = Lake(spark, root)
    report_columns = [name for report in reports for name in report.needs]
    movies = open_export(spark, MOVIES, movies_path, report_columns, **csv_options)
    ratings = open_export(spark, RATINGS, ratings_path, **csv_options)

    load_results = run_concurrently(
        spark, [partial(ingest, lake, export) for export in (movies, ratings) if export]
    )
    publish_reports(lake, load_results[0].rows, reports)
    return lake.inventory()


def publish_reports(
    lake: Lake, films: DataFrame, reports: Sequence[Report] = REPORTS
) -> None:
    """Rebuild the curated tables from materialized films. Each report scans only the columns it needs."""
    run_concurrently(
        lake.spark, [partial(lake.publish, report, films) for report in reports]
    )


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so small jobs can use capacity that large ones leave idle.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def load_source(
    lake: Lake, source: Source, path: str, **csv_options: Any
) -> RawLoadResult | None:
    """Load one export into the raw zone. If an optional source is missing, write nothing and return ``None``."""
    export = open_export(lake.spark, source, path, **csv_options)
    return ingest(lake, export) if export else None


def open_export(
    spark: SparkSession,
    source: Source,
    path: str | None,
    needs: Iterable[str] = (),
    **csv_options: Any,
) -> CsvExport | None:
    """Read only the export's header and raise ``HeaderError`` if any required column is missing."""
    if path is None and source.optional:
        log.warning("Skipping the optional source %s: no file was given.", source.name)
        return None
    raw_df = scan_csv(
        spark, path, optional=source.optional, **{"inferSchema": False, **csv_options}
    )
    if raw_df is None:
        return None
    if missing := sorted(
        {*source.required_columns, *needs} - set(normalize_headers(raw_df).columns)
    ):
        raise HeaderError(f"{path} lacks the columns {', '.join(missing)}")
    return CsvExport(source, path, raw_df.schema, csv_options)


def land(lake: Lake, source: Source, path: str, **csv_options: Any) -> DataFrame:
    """Overwrite the source's landing copy and manifest, and return one ingestion record per file."""
    files = land_export(lake.spark, path, lake.path(source.landing), **csv_options)
    return write_manifest(
        build_ingestion_records(files, source.label, source.description),
        lake.path(source.manifest),
    )


def ingest(lake: Lake, export: CsvExport) -> RawLoadResult:
    """Copy the export to the landing zone, then overwrite the raw table from that copy."""
    source = export.source
    options = export.csv_options
    land(lake, source, export.path, **options)
    return store_raw(
        lake,
        source,
        scan_landed_export(
            lake.spark, lake.path(source.landing), export.schema, **options
        ),
    )


def store_raw(lake: Lake, source: Source, raw_df: DataFrame) -> RawLoadResult:
    """Clean materialized rows and write them to the source's raw table, collecting row counts during the write."""
    # Observe both counts in the write stage, where retried tasks are not double-counted.
    read_obs, clean_obs = Observation(), Observation()
    with scratch_scope():
        deduped = count_stored_copies(normalize_raw_rows(raw_df)).observe(
            read_obs, zeroifnull(F.sum(COPY_COUNT_COLUMN)).alias("rows")
        )
        cleaned = source.convert(deduped.drop(COPY_COUNT_COLUMN)).observe(
            clean_obs, count("*").alias("rows")
        )
        result = RawLoadResult(
            lake.write(source.table, cleaned),
            read_obs.get["rows"],
            clean_obs.get["rows"],
        )
    log.info(
        "%s: %d rows read, %d left after cleaning.",
        source.name,
        result.rows_read,
        result.rows_clean,
    )
    return result
