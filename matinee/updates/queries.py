"""Jobs that process later exports from a feed folder. Any output tables are written under ``root``."""

from pyspark.sql import DataFrame, SparkSession

from matinee.plans.lake import MOVIES, Lake
from matinee.schema import CREDIT_COLUMNS, FILM_KEY, NAME_COLUMNS, RETURN_COLUMNS
from matinee.sources.feeds import read_feed, read_films
from matinee.updates import backfill, history, movement
from matinee.updates.catalogue import Catalogue, clean_updates


def upsert_movies(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Upsert the later exports into the movies table and return the result."""
    return _load_merged_catalogue(spark, folder, root).read()


def film_version_history(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the version history of each film's reported figures."""
    return Lake(spark, root).write(
        history.VERSION_HISTORY,
        history.film_version_history(_read_clean_updates(spark, folder)),
    )


def refresh_roi_by_genre(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge the later exports, refresh the ROI table and return its new and old values."""
    return movement.refresh_roi_by_genre(
        _load_catalogue(spark, folder, root), _read_clean_updates(spark, folder)
    )


def republish_kpis_after_merge(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge the later exports and publish all seven KPI tables from the result."""
    return movement.republish_kpis(_load_merged_catalogue(spark, folder, root))


def backfill_roi_history(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Backfill an end-of-day snapshot of the ROI table for every delivery date."""
    films = read_films(spark, folder, *NAME_COLUMNS, *RETURN_COLUMNS)
    return backfill.backfill_roi_history(
        Lake(spark, root), films, read_feed(spark, folder, "movie_updates")
    )


def director_rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Report which directors enter, leave, rise or fall in the ranking after applying the later exports."""
    films = read_films(spark, folder, *FILM_KEY, *CREDIT_COLUMNS)
    return movement.director_rank_movement(films, _read_clean_updates(spark, folder))


def _read_clean_updates(spark: SparkSession, folder: str) -> DataFrame:
    return clean_updates(read_feed(spark, folder, "movie_updates"))


def _load_catalogue(spark: SparkSession, folder: str, root: str | None) -> Catalogue:
    lake = Lake(spark, root)
    lake.write_if_absent(MOVIES.table, read_films(spark, folder))
    return Catalogue(lake)


def _load_merged_catalogue(
    spark: SparkSession, folder: str, root: str | None
) -> Catalogue:
    catalogue = _load_catalogue(spark, folder, root)
    catalogue.merge(_read_clean_updates(spark, folder))
    return catalogue
