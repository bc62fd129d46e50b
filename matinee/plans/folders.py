"""Batch pipeline for folders of delivered CSV files, each with its own header."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from matinee.functions.csv_text import BACKSLASH
from matinee.plans.build import land, run_concurrently
from matinee.plans.deliveries import (
    clean_delivered_movies,
    clean_delivered_ratings,
    report_row_counts,
)
from matinee.plans.lake import MOVIES, RATINGS, REPORTS, Lake
from matinee.sources.deliveries import DeliveryReader, missing_header_columns
from matinee.sources.landing import read_landed_deliveries
from matinee.storage.filesystem import glob_exists
from matinee.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def build_lake_from_folders(
    spark: SparkSession,
    movies_path: str,
    root: str,
    ratings_path: str | None = None,
    dialect: str | Callable[[str], str] = BACKSLASH,
) -> DataFrame:
    """Land every file, clean it according to its own columns, and overwrite the raw and KPI tables.

    Paths are folders or glob patterns, and ``dialect`` may be a function of the file name. Rejected files
    and missing KPI columns are reported before any table is overwritten; a file missing a KPI's column is
    excluded from that KPI only. Returns ``(item, row_count, revenue_sum)`` for each table and each file.
    """
    lake = Lake(spark, root)
    input_paths = {MOVIES: movies_path, RATINGS: ratings_path}
    paths = {
        source: path for source, path in input_paths.items() if _has_files(spark, path)
    }
    if MOVIES not in paths:
        raise FileNotFoundError(f"There is no movies file at {movies_path}.")
    if RATINGS not in paths:
        log.warning(
            "Skipping the optional source %s: no file was delivered.", RATINGS.name
        )
    manifests = run_concurrently(
        spark, [partial(land, lake, source, path) for source, path in paths.items()]
    )

    with scratch_scope():
        deliveries = {
            source: read_landed_deliveries(
                spark, lake.path(source.landing), source.name, dialect
            )
            for source in paths
        }
        reader, films = clean_delivered_movies(*deliveries[MOVIES])
        _warn_missing_kpi_columns(reader)
        films = materialize(films)
        report_row_counts(reader, films)
        cleaned_by_source = {MOVIES: films}
        if RATINGS in paths:
            _, cleaned_by_source[RATINGS] = clean_delivered_ratings(
                *deliveries[RATINGS]
            )
        writes = [
            partial(lake.write, source.table, df.drop("file_id"))
            for source, df in cleaned_by_source.items()
        ]
        stored_df, *_ = run_concurrently(spark, writes)

    # Cleaning fills or requires money and year values, so a null there means the file lacked that column.
    run_concurrently(
        spark,
        [
            partial(lake.publish, report, stored_df.dropna(subset=report.needs))
            for report in REPORTS
        ],
    )
    files = reduce(DataFrame.union, manifests).select(
        concat(lit("landing/"), "archivo"), "filas_aprox", lit(None)
    )
    return lake.inventory().withColumnRenamed("table_path", "item").union(files)


def _has_files(spark: SparkSession, path: str | None) -> bool:
    return bool(
        path and glob_exists(spark, path) and spark.read.text(path).inputFiles()
    )


def _warn_missing_kpi_columns(reader: DeliveryReader) -> None:
    missing_by_file = reader.files.table.select(
        "file_name",
        *(missing_header_columns(lit(list(report.needs))) for report in REPORTS),
    )
    for file_name, *missing_by_report in missing_by_file.toLocalIterator():
        for report, columns in zip(REPORTS, missing_by_report):
            if columns:
                log.warning(
                    "%s cannot feed %s: its header lacks %s.",
                    file_name,
                    report.name,
                    columns,
                )
