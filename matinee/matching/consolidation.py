"""Merge all listings of a film into one master record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    nanvl,
    nullifzero,
    struct,
    when,
)

from matinee.functions.cells import CELL, DETAIL_COLUMNS, cell_field, film_cells
from matinee.matching.identity import linked_listings
from matinee.operators.cleaning import with_decade
from matinee.operators.lookup import LookupTable
from matinee.schema import FILM_COLUMNS, FILM_KEY, MONEY_COLUMNS, SCORE_SCALES
from matinee.storage.scratch import materialize

MASTER_FILMS = "curated/master/peliculas"


def consolidate_films(films: DataFrame) -> DataFrame:
    """Return one row per cluster, with its earliest listing's title and year and a ``merged_rows`` count.

    Every other column takes the mode of its non-missing values, with ties broken by the greatest value.
    Null, NaN and monetary values of 0 count as missing. Films with a single row skip the mode aggregation.
    """
    films = materialize(films.select(*FILM_COLUMNS))
    resolved = (
        LookupTable(linked_listings(films).select("node.*", "root"), FILM_KEY)
        .join(films)
        .withColumns({name: coalesce(col("root")[name], name) for name in FILM_KEY})
        .withColumns({name: nullifzero(name) for name in MONEY_COLUMNS})
        .withColumns({name: nanvl(name, lit(None)) for name in SCORE_SCALES})
        .drop("root")
    )
    duplicate_keys = LookupTable(
        resolved.groupBy(*FILM_KEY)
        .agg(count("*").alias("merged_rows"))
        .filter("merged_rows > 1"),
        FILM_KEY,
    )
    merged = (
        duplicate_keys.join(resolved, "inner")
        .select(*FILM_KEY, "merged_rows", film_cells())
        .groupBy(*FILM_KEY, "merged_rows", *CELL)
        .agg(count_if(isnotnull("text") | isnotnull("number")).alias("votes"))
        .groupBy(*FILM_KEY, "merged_rows")
        .agg(*map(_most_frequent_value, DETAIL_COLUMNS))
    )
    master_records = merged.unionByName(
        duplicate_keys.join(resolved, "anti").withColumn("merged_rows", lit(1))
    )
    return with_decade(master_records.na.fill(0.0, MONEY_COLUMNS)).select(
        *FILM_COLUMNS, "release_decade", "merged_rows"
    )


def _most_frequent_value(name: str) -> Column:
    field = cell_field(name)
    return F.max(when(col("column_name") == name, struct("votes", field)))[field].alias(
        name
    )
