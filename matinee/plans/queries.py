"""Entry points that run the lake's jobs on a feed folder. Any output tables are written under ``root``."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.functions.csv_text import BACKSLASH, DOUBLED
from matinee.plans import lake
from matinee.plans.deliveries import (
    filter_files_by_source,
    land_deliveries,
    load_delivered_movies,
)
from matinee.plans.lake import Lake
from matinee.schema import (
    CREDIT_COLUMNS,
    FILM_COLUMNS,
    NAME_COLUMNS,
    OPENING_COLUMNS,
    RETURN_COLUMNS,
)
from matinee.sources.deliveries import scan_deliveries
from matinee.sources.feeds import read_deliveries, read_films
from matinee.storage.scratch import materialize, shared_folder


def land_source_files(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Copy the delivered files unchanged to the landing zone and record what was ingested."""
    # Ingestion records include the landing paths, so a feed's default root is kept stable across runs.
    default_root = f"{shared_folder(spark)}/matinee-landing-{uuid.uuid5(uuid.NAMESPACE_URL, str(folder)).hex}"
    return land_deliveries(
        Lake(spark, root or default_root), *read_deliveries(spark, folder)
    )


def scan_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered movies files that have one record per line into a single DataFrame."""
    return _scan_movies_files(spark, folder, BACKSLASH)


def scan_multiline_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered movies files that may have multiline fields into a single DataFrame."""
    return _scan_movies_files(spark, folder, DOUBLED)


def clean_landed_movies(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Clean each delivered movies file according to its own columns and write the rows to the raw zone."""
    return load_delivered_movies(
        Lake(spark, root), *read_deliveries(spark, folder)
    ).rows


def store_raw_movies(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Overwrite the raw movies table with the cleaned movies feed."""
    return Lake(spark, root).write(lake.MOVIES.table, read_films(spark, folder))


def revenue_by_film(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the revenue and ROI of every film with a budget."""
    films = read_films(spark, folder, *NAME_COLUMNS, *RETURN_COLUMNS, "us_box_office")
    return _publish_and_read_sorted(Lake(spark, root), lake.REVENUE_BY_FILM, films)


def roi_by_genre(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the mean and median ROI per genre."""
    films = materialize(read_films(spark, folder, "genre", *RETURN_COLUMNS))
    return _publish_and_read_sorted(Lake(spark, root), lake.ROI_BY_GENRE, films)


def sales_by_season(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish revenue per release season."""
    films = read_films(spark, folder, "release_date", "global_box_office")
    return _publish_and_read_sorted(Lake(spark, root), lake.SALES_BY_SEASON, films)


def top_films(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the 100 highest-grossing films."""
    films = read_films(spark, folder, *NAME_COLUMNS, "global_box_office")
    return _publish_and_read_sorted(Lake(spark, root), lake.TOP_FILMS, films)


def director_ranking(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish all directors, ranked by weighted revenue score."""
    films = read_films(spark, folder, *CREDIT_COLUMNS, "imdb_rating")
    return _publish_and_read_sorted(Lake(spark, root), lake.DIRECTOR_RANKING, films)


def opening_by_film(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish each film's opening performance."""
    films = read_films(spark, folder, *NAME_COLUMNS, *OPENING_COLUMNS)
    return _publish_and_read_sorted(Lake(spark, root), lake.OPENING_BY_FILM, films)


def opening_by_genre(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish the number of films per genre and opening class."""
    films = read_films(spark, folder, "genre", *OPENING_COLUMNS)
    return _publish_and_read_sorted(Lake(spark, root), lake.OPENING_BY_GENRE, films)


def _publish_and_read_sorted(
    target: Lake, report: lake.Report, films: DataFrame
) -> DataFrame:
    return target.read_in_order(report.table, target.publish(report, films).schema)


def _scan_movies_files(spark: SparkSession, folder: str, dialect: str) -> DataFrame:
    files, lines = read_deliveries(spark, folder)
    return scan_deliveries(
        filter_files_by_source(lake.MOVIES, files).filter(col("dialect") == dialect),
        lines,
        FILM_COLUMNS,
    )
