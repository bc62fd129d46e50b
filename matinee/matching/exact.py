"""Match ratings to films by title and year, ignoring only case and whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    trim,
    when,
)

from matinee.functions import measures as M
from matinee.functions.text import match_key
from matinee.operators.lookup import LookupTable
from matinee.schema import RATING_SCALE

MATCH_COLUMNS = ["key", "year"]


def keyed_films(films: DataFrame) -> DataFrame:
    """Add the ``key`` and ``year`` join columns and drop films with a blank title."""
    return films.withColumns(
        {"key": match_key(col("title")), "year": col("release_year")}
    ).filter(trim("title") != "")


def keyed_ratings(ratings: DataFrame) -> DataFrame:
    """Add the ``key`` join column and drop ratings with a blank title or a null year."""
    return ratings.filter((trim("title") != "") & isnotnull("year")).withColumn(
        "key", match_key(col("title"))
    )


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Return the keyed ratings with a value between 0 and ``RATING_SCALE``."""
    return keyed_ratings(ratings).filter(col("rating").between(0, RATING_SCALE))


def film_ratings_join(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return every film with its rating count and mean. Ratings are aggregated first to avoid join fan-out."""
    rating_stats = (
        usable_ratings(ratings)
        .groupBy("key", col("year").alias("release_year"))
        .agg(count("*").alias("matched_ratings"), avg("rating").alias("source_rating"))
    )
    films_with_key = films.select(
        "title",
        "genre",
        "release_year",
        "global_box_office",
        "imdb_rating",
        match_key(col("title")).alias("key"),
    )
    joined = LookupTable(rating_stats, ["key", "release_year"]).join(
        films_with_key, store_rows=True
    )
    return joined.drop("key").na.fill(0, ["matched_ratings"])


def rating_source_agreement(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare the two sources per decade: title coverage, and the rating difference for titles rated in both."""
    from_films = keyed_films(films).select(
        *MATCH_COLUMNS,
        lit(True).alias("is_film"),
        M.valid_score("imdb_rating", RATING_SCALE).alias("movie")
    )
    from_ratings = keyed_ratings(ratings).select(
        *MATCH_COLUMNS,
        lit(False).alias("is_film"),
        M.valid_score("rating", RATING_SCALE).alias("source")
    )
    per_title = (
        from_films.unionByName(from_ratings, allowMissingColumns=True)
        .groupBy(*MATCH_COLUMNS)
        .agg(
            bool_or("is_film").alias("in_movies"),
            bool_or(~col("is_film")).alias("in_ratings"),
            avg("movie").alias("movie"),
            avg("source").alias("source"),
        )
    )
    abs_diff = F.abs(col("movie") - col("source"))
    return per_title.groupBy(M.decade(col("year")).alias("release_decade")).agg(
        count_if(~col("in_ratings")).alias("only_movies"),
        count_if(~col("in_movies")).alias("only_ratings"),
        count_if(col("in_movies") & col("in_ratings")).alias("in_both"),
        count(abs_diff).alias("compared"),
        avg(when(abs_diff.isNotNull(), col("movie"))).alias("movie_mean"),
        avg(when(abs_diff.isNotNull(), col("source"))).alias("source_mean"),
        avg(abs_diff).alias("mean_gap"),
    )
