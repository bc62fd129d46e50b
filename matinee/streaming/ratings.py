"""Incrementally update the average audience rating per genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from matinee.matching.exact import MATCH_COLUMNS, keyed_films, usable_ratings
from matinee.operators.cleaning import (
    DIGEST_COLUMN,
    convert_ratings,
    normalize_raw_rows,
    with_digest,
)
from matinee.operators.lookup import LookupTable
from matinee.plans.lake import Lake
from matinee.storage.snapshots import KeyedTable
from matinee.streaming.repeats import deduplicate_stream
from matinee.streaming.runner import start_running_totals

GENRE_RATINGS = "live/ratings_by_genre"

_TITLE_GENRES_STATE_TABLE = "state/ratings_by_genre/title_genres"


def start_genre_ratings(
    lake: Lake, ratings_df: DataFrame, films_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join a stream of raw ratings to a static catalogue of cleaned films and average them by genre.

    Each micro-batch is pre-aggregated by title to avoid skew from popular titles. It is then joined to
    only the catalogue buckets containing those titles, and the results are merged into the genre table.
    """
    title_genres = KeyedTable(
        lake.spark,
        lake.path(_TITLE_GENRES_STATE_TABLE),
        MATCH_COLUMNS,
        "key string, year int, genre string",
    )
    if not title_genres.exists():
        title_genres.replace(
            keyed_films(films_df).select(*MATCH_COLUMNS, "genre").distinct()
        )

    def aggregate_and_join_genres(batch_df: DataFrame) -> DataFrame:
        title_stats_df = batch_df.groupBy(*MATCH_COLUMNS).agg(
            count("rating").alias("matched_ratings"),
            avg("rating").alias("rating_promedio"),
            count_if(isnull("rating")).alias("rated_titles"),
        )
        incoming = LookupTable(
            title_stats_df, MATCH_COLUMNS, buckets=collect_set(title_genres.bucket())
        )
        return incoming.join(
            title_genres.read(incoming.metrics["buckets"]), "inner"
        ).drop(*MATCH_COLUMNS)

    def merge_genre_totals(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("genre").agg(
            F.sum("matched_ratings").alias("matched_ratings"),
            expr("sum(rating_promedio * matched_ratings) / sum(matched_ratings)").alias(
                "rating_promedio"
            ),
            F.sum("rated_titles").alias("rated_titles"),
        )

    # Each rating also emits a title-only row. Deduplication keeps the first per title, giving a distinct title count.
    events_df = usable_ratings(
        convert_ratings(with_digest(normalize_raw_rows(ratings_df)))
    ).select(*MATCH_COLUMNS, inline(array(struct("rating", DIGEST_COLUMN), lit(None))))
    return start_running_totals(
        lake,
        GENRE_RATINGS,
        deduplicate_stream(events_df),
        aggregate_and_join_genres,
        merge_genre_totals,
        every,
    )
