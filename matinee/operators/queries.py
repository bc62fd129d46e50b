"""Run individual transformations on a feed folder to inspect their output on real data."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import cleaning, kpis, measures
from matinee.schema import CREDIT_COLUMNS
from matinee.sources.feeds import read_feed, read_films


def distinct_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw movie rows with exact duplicates removed."""
    return cleaning.drop_duplicate_rows(_read_normalized_feed(spark, folder, "movies"))


def named_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw movie rows with a non-null title and genre."""
    return cleaning.require_values(
        _read_normalized_feed(spark, folder, "movies"), ["title", "genre"]
    )


def movies_with_typed_money(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw movie rows with monetary columns converted to doubles; missing or unparseable values become 0."""
    return cleaning.coerce_money(_read_normalized_feed(spark, folder, "movies"))


def ratings_with_typed_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw rating rows with numeric rating and year; missing or unparseable values become null."""
    return cleaning.coerce_nullable(
        _read_normalized_feed(spark, folder, "ratings"),
        {"rating": "double", "year": "int"},
    )


def movies_with_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw movie rows with a parseable year, converted to an integer."""
    return cleaning.require_year(_read_normalized_feed(spark, folder, "movies"))


def movies_with_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw movie rows with a parseable year, adding the release decade."""
    return cleaning.with_decade(movies_with_year(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the movie rows remaining after each cleaning step."""
    return cleaning.cleaning_audit(read_feed(spark, folder, "movies"))


def films_with_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Return films that have a budget, with their ROI."""
    return measures.with_roi(read_films(spark, folder))


def films_with_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return films with their release month."""
    return measures.with_release_month(read_films(spark, folder))


def films_with_season(spark: SparkSession, folder: str) -> DataFrame:
    """Return films with their release month and season."""
    return measures.with_season(films_with_month(spark, folder))


def films_with_opening_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return films that have opening data, with their opening ratio."""
    return measures.with_opening_ratio(read_films(spark, folder))


def films_with_opening_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return films that have opening data, with their opening ratio and class."""
    return measures.with_opening_class(films_with_opening_ratio(spark, folder))


def director_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return film count, revenue and mean rating per director."""
    films = read_films(spark, folder, *CREDIT_COLUMNS, "imdb_rating")
    return kpis.director_stats(films)


def _read_normalized_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return cleaning.normalize_raw_rows(read_feed(spark, folder, name))
