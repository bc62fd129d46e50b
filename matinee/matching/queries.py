"""Entry points that run the matching jobs on a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from matinee.matching import consolidation, exact, fuzzy, identity
from matinee.plans.lake import Lake
from matinee.schema import FILM_KEY, NAME_COLUMNS
from matinee.sources.feeds import read_films, read_ratings


def film_ratings_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return every film with its mean rating from the ratings source."""
    films = read_films(spark, folder, *NAME_COLUMNS, "global_box_office", "imdb_rating")
    return exact.film_ratings_join(films, read_ratings(spark, folder))


def rating_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare film coverage and ratings between the two sources."""
    films = read_films(spark, folder, *FILM_KEY, "imdb_rating")
    return exact.rating_source_agreement(films, read_ratings(spark, folder))


def fuzzy_title_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best film within edit distance 1 and one year of each unmatched rating."""
    films = read_films(spark, folder, *FILM_KEY)
    return fuzzy.fuzzy_title_match(films, read_ratings(spark, folder))


def film_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the listings that refer to the same film."""
    films = read_films(
        spark, folder, *FILM_KEY, "director", "production_budget", "us_box_office"
    )
    return identity.film_identity_clusters(films)


def consolidate_films(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge each film's listings into one master record and write the result to the lake."""
    master_records = consolidation.consolidate_films(read_films(spark, folder))
    return Lake(spark, root).write(consolidation.MASTER_FILMS, master_records)
