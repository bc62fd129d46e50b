"""Find every film within edit distance 1 and one year of a rating, using blocking to avoid a cross join.

A single edit leaves one half of a film's key intact, so the halves serve as blocking keys. Each film is
shuffled twice, once per half, and each rating six times, once per half for each of the three candidate
film key lengths. Only the columns needed for matching are shuffled.

Within a block, the other half is split into segments, one character each unless the key is long. A single
edit affects at most one segment, so the prefix and suffix around it must match the rating's key. These are
hashed into a signature, and only keys that share a signature are compared.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    right,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from matinee.matching.exact import MATCH_COLUMNS, keyed_films, keyed_ratings
from matinee.matching.tiles import FILM, ClueIndex, Search, listed, search_tiles, tiled
from matinee.operators.skew import shuffle_partitions
from matinee.storage.scratch import materialize_and_measure

_SEGMENTS_PER_HALF = 32
_KEYS_PER_GROUP = 10_000
_PAIR_SCHEMA = "rating_key string, rating_year int, by_head boolean, film_key string, film_year int"


def fuzzy_title_match(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the candidate count and best matching film for each rated title and year with no exact match.

    Candidates are ranked by edit distance, then year difference, then year, then key, all ascending.
    """
    all_keys = keyed_films(films).select(*MATCH_COLUMNS, lit(True).alias("is_film"))
    all_keys = all_keys.union(keyed_ratings(ratings).select(*MATCH_COLUMNS, lit(False)))
    distinct_keys, metrics = materialize_and_measure(
        all_keys.groupBy(*MATCH_COLUMNS).agg(bool_or("is_film").alias("is_film")),
        keys=count("*"),
    )
    num_groups = max(
        shuffle_partitions(distinct_keys), metrics["keys"] // _KEYS_PER_GROUP
    )
    film_blocks = _block_by_key_halves(
        distinct_keys.filter("is_film AND year IS NOT NULL"), [0], num_groups
    )
    rating_blocks = _block_by_key_halves(
        distinct_keys.filter("NOT is_film"), [-1, 0, 1], num_groups
    )
    pairs = search_tiles(
        _with_segment_signatures(tiled(film_blocks, rating_blocks, "group")),
        _build_tile_search,
        _PAIR_SCHEMA,
    )

    # Keys that share both halves are paired twice; deduplicate by keeping the match on the first half.
    half_length = expr("int(length(film_key) div 2)")
    is_first_match = col("by_head") | (
        left("rating_key", half_length) != left("film_key", half_length)
    )
    sort_key = struct(
        "edits", F.abs(col("film_year") - col("rating_year")), "film_year", "film_key"
    )
    return (
        pairs.withColumn("edits", levenshtein("rating_key", "film_key", 1))
        .filter(is_first_match & (col("edits") >= 0))
        .groupBy("rating_key", "rating_year")
        .agg(count("*").alias("candidates"), F.min(sort_key).alias("best"))
        .select("*", "best.film_key", "best.film_year", "best.edits")
        .drop("best")
    )


def _block_by_key_halves(
    df: DataFrame, length_deltas: list[int], num_groups: int
) -> DataFrame:
    """Hash each key into one ``group`` by prefix and one by suffix, split as for a film key of length ``size``."""
    half = expr(
        "if(by_head, left(key, int(size div 2)), right(key, size - int(size div 2)))"
    )
    return (
        df.select(*MATCH_COLUMNS, explode(lit([True, False])).alias("by_head"))
        .withColumn(
            "size", explode(array(*(length("key") - delta for delta in length_deltas)))
        )
        .filter("size > 1 OR (size = 1 AND by_head)")
        .withColumn("group", pmod(xxhash64("size", "by_head", half), lit(num_groups)))
    )


def _with_segment_signatures(blocks: DataFrame) -> DataFrame:
    """Add ``clues``: hashes of the prefix and suffix around each segment of the other half, per candidate year."""

    def hash_context(segment: Column) -> Column:
        start, stop = (
            col("first")
            + floor(boundary.cast("long") * col("width") / col("segments")).cast("int")
            for boundary in (segment, segment + 1)
        )
        prefix = left("key", start)
        suffix = right("key", col("size") - stop)
        return xxhash64("size", start, prefix, suffix)

    def hash_with_year(offset: int) -> Column:
        return transform(
            "surroundings", lambda x: xxhash64(x, col("year").cast("long") + offset)
        )

    signatures = when(col("side") == FILM, hash_with_year(0)).otherwise(
        concat(*map(hash_with_year, (-1, 0, 1)))
    )
    return (
        blocks.withColumn("first", expr("if(by_head, int(size div 2), 0)"))
        .withColumn("width", expr("if(by_head, size - first, int(size div 2))"))
        .withColumn("segments", least("width", lit(_SEGMENTS_PER_HALF)))
        .withColumn(
            "surroundings",
            transform(sequence(lit(0), col("segments") - 1), hash_context),
        )
        .select(*blocks.columns, signatures.alias("clues"))
    )


def _build_tile_search(films: pa.RecordBatch, _: pa.RecordBatch) -> Search:
    index, films = ClueIndex(*listed(films["clues"])), films.select(MATCH_COLUMNS)

    def search(ratings: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rating_idx, film_idx in index.pairs(ratings["clues"]):
            columns = [
                *ratings.select([*MATCH_COLUMNS, "by_head"]).take(rating_idx).columns,
                *films.take(film_idx).columns,
            ]
            yield pa.record_batch(
                columns,
                ["rating_key", "rating_year", "by_head", "film_key", "film_year"],
            )

    return search
