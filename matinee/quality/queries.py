"""Data-quality reports that run on a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.kpis import director_ranking
from matinee.plans.lake import Lake
from matinee.quality import cells, cleaned, differences, files
from matinee.schema import (
    CREDIT_COLUMNS,
    NUMERIC_COLUMNS,
    OPENING_COLUMNS,
    RETURN_COLUMNS,
)
from matinee.sources.feeds import read_deliveries, read_feed, read_films
from matinee.storage.scratch import materialize


def infer_file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column names and types of every delivered file."""
    return files.infer_file_schemas(*read_deliveries(spark, folder))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report which tables can be built from each delivered movies file."""
    return files.check_required_columns(*read_deliveries(spark, folder))


def landing_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the blank lines, continuation lines and malformed records in every delivered file."""
    return files.landing_line_audit(*read_deliveries(spark, folder))


def diff_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Report which delivered films are new and which columns differ from the stored values."""
    return differences.diff_deliveries(
        *read_deliveries(spark, folder), read_films(spark, folder)
    )


def quarantine_rejected_movies(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write the movie rows rejected by cleaning to the quarantine table, with the rejection reason."""
    return Lake(spark, root).write(
        cells.QUARANTINE, cells.rejected_movies(read_feed(spark, folder, "movies"))
    )


def numeric_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the missing, unparseable and suspicious values in each numeric movie column."""
    return cells.numeric_column_profile(read_feed(spark, folder, "movies"))


def export_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift in numeric values between the catalogue and later exports."""
    return cells.export_drift(
        read_feed(spark, folder, "movies"), read_feed(spark, folder, "movie_updates")
    )


def frequent_credits_and_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find directors and titles frequent enough to be placeholders."""
    return cells.frequent_values(read_feed(spark, folder, "movies"))


def repeated_film_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find film keys (title and year) that still have duplicates after cleaning."""
    return cleaned.repeated_film_keys(read_films(spark, folder))


def implausible_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Find films with inconsistent or out-of-range values."""
    films = read_films(
        spark, folder, "title", "genre", "release_date", *NUMERIC_COLUMNS
    )
    return cleaned.implausible_figures(films)


def kpi_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the totals of the KPI tables by genre."""
    films = read_films(
        spark, folder, "genre", "director", *RETURN_COLUMNS, *OPENING_COLUMNS
    )
    return cleaned.kpi_reconciliation(films)


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find genres and directors with multiple spellings."""
    films = read_films(spark, folder, "genre", *CREDIT_COLUMNS)
    return cleaned.label_variants(films)


def director_ranking_respelled(spark: SparkSession, folder: str) -> DataFrame:
    """Rank directors after mapping each name to its canonical spelling."""
    films = materialize(read_films(spark, folder, *CREDIT_COLUMNS, "imdb_rating"))
    return director_ranking(cleaned.with_canonical_labels(films, ["director"]))
