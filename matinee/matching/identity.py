"""Cluster listings of the same film across spelling variants, title changes and re-releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, trim

from matinee.functions import measures as M
from matinee.functions.text import match_key
from matinee.operators.components import connected_components
from matinee.operators.lookup import LookupTable
from matinee.operators.skew import key_hash
from matinee.schema import FILM_KEY
from matinee.storage.scratch import materialize

# Listings sort by year and then title, so a component's smallest node is its earliest, canonical listing.
_LISTING_KEYS = ("release_year", "title")
_TITLE_MATCH_KEYS = ("director", "key")
_FINANCIAL_MATCH_KEYS = (
    "director",
    "release_year",
    "production_budget",
    "us_box_office",
)


def film_identity_clusters(films: DataFrame) -> DataFrame:
    """Return each listing (a distinct title and year) with its cluster's earliest listing and size.

    Two listings with the same director are linked if their titles match and their years differ by at most
    one, or if they have the same year, budget and US revenue. Clusters are the connected components.
    """
    listings = materialize(
        films.select(*FILM_KEY, "director", "production_budget", "us_box_office")
    )
    members = linked_listings(listings)
    sizes = LookupTable(
        members.groupBy("root").agg((count("*") + 1).alias("cluster_size")), ["root"]
    )
    clustered = sizes.join(members).unionByName(
        sizes.table.withColumn("node", col("root"))
    )
    return (
        listings.select(*FILM_KEY)
        .distinct()
        .join(
            clustered.select("node.*", "root", "cluster_size"), list(FILM_KEY), "left"
        )
        .select(
            *FILM_KEY,
            coalesce("root.title", "title").alias("cluster_title"),
            coalesce("root.release_year", "release_year").alias("cluster_year"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def linked_listings(films: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for all but the earliest listing of each cluster. Expects materialized ``films``."""
    with_director = films.filter("director IS NOT NULL").select(
        *_FINANCIAL_MATCH_KEYS, "title", struct(*_LISTING_KEYS).alias("listing")
    )
    with_title = with_director.filter(trim("title") != "").withColumn(
        "key", match_key(col("title"))
    )
    with_financials = with_director.filter(M.has_budget() & (col("us_box_office") > 0))
    return connected_components(
        _link_by_title(with_title).union(_link_by_financials(with_financials))
    )


def _link_by_financials(films: DataFrame) -> DataFrame:
    """Link listings with matching financials to the first listing in their group, avoiding pairwise edges."""
    films = _drop_singletons(films, _FINANCIAL_MATCH_KEYS)
    return _link_to_first_listing(
        films, _listing_ranges(films, _FINANCIAL_MATCH_KEYS), _FINANCIAL_MATCH_KEYS
    )


def _link_by_title(films: DataFrame) -> DataFrame:
    """Link each listing to the first one in its run of consecutive years with the same director and title."""
    films = _drop_singletons(films, _TITLE_MATCH_KEYS)
    keys = [*_TITLE_MATCH_KEYS, "release_year"]
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    row_number = F.row_number().over(
        Window.partitionBy(*_TITLE_MATCH_KEYS).orderBy("release_year")
    )
    ranges = (
        _listing_ranges(films, keys)
        .withColumn("run", col("release_year").cast("long") - row_number)
        .withColumn(
            "first", F.min("first").over(Window.partitionBy(*_TITLE_MATCH_KEYS, "run"))
        )
    )
    return _link_to_first_listing(films, ranges, keys)


def _drop_singletons(films: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop films with unique keys, the common case. Finding them only requires shuffling the key hashes."""
    hashed = films.withColumn("key_hash", key_hash(keys))
    duplicate_hashes = LookupTable(
        hashed.groupBy("key_hash").count().filter("count > 1").drop("count"),
        ["key_hash"],
    )
    return materialize(
        duplicate_hashes.join(hashed, "semi").select(
            *dict.fromkeys([*keys, "release_year"]), "listing"
        )
    )


def _listing_ranges(films: DataFrame, keys: Sequence[str]) -> DataFrame:
    return films.groupBy(*keys).agg(
        F.min("listing").alias("first"), F.max("listing").alias("last")
    )


def _link_to_first_listing(
    films: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    first_listings = LookupTable(
        ranges.filter("first != last").select(*keys, "first"), keys
    )
    return first_listings.join(films, "inner").select("listing", "first")
