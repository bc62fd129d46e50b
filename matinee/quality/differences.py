"""Compare delivered movie records with the catalogue before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    col,
    collect_list,
    exists,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from matinee.functions.cells import CELL, DETAIL_COLUMNS, film_cells
from matinee.operators.key_filter import KeyBloomFilter
from matinee.operators.lookup import LookupTable
from matinee.plans.deliveries import clean_delivered_movies
from matinee.schema import FILM_COLUMNS, FILM_KEY
from matinee.storage.scratch import materialize

_MAX_ROW_COMPARISON_PEERS = 16


def diff_deliveries(files: DataFrame, lines: DataFrame, films: DataFrame) -> DataFrame:
    """Return each cleaned record's ``status`` (``no_year``, ``new``, ``changed``, ``same``) and ``changed_columns``.

    A column present in the record's file has changed if no stored film with the same title and year has
    the record's value. A Bloom filter drops films that were definitely not delivered before any shuffle.
    Keys with few stored films are compared against a collected array. Skewed keys use a cell-level
    lookup instead, so neither path needs a many-to-many join of records and films.
    """
    reader, cleaned = clean_delivered_movies(files, lines)
    records = materialize(
        cleaned.select(
            "file_id", *FILM_COLUMNS, monotonically_increasing_id().alias("record_id")
        )
    )
    candidates = materialize(
        KeyBloomFilter(records, FILM_KEY).possible(films).select(*FILM_COLUMNS)
    )
    skewed_keys = LookupTable(
        candidates.groupBy(*FILM_KEY)
        .count()
        .filter(col("count") > _MAX_ROW_COMPARISON_PEERS)
        .drop("count"),
        FILM_KEY,
    )

    row_diffs = _diff_by_row(
        skewed_keys.join(records, "anti"),
        skewed_keys.join(candidates, "anti"),
        reader.files,
    )
    cell_diffs = _diff_by_cell(
        skewed_keys.join(records, "semi"),
        skewed_keys.join(candidates, "semi"),
        reader.files,
    )
    is_changed = col("is_stored") & (size("changes") > 0)
    status = (
        when(isnull("release_year"), "no_year")
        .when(~col("is_stored"), "new")
        .when(is_changed, "changed")
        .otherwise("same")
    )
    changed_columns = when(is_changed, array_join(sort_array("changes"), ","))
    return row_diffs.unionByName(cell_diffs).select(
        "file_id",
        *FILM_KEY,
        status.alias("status"),
        changed_columns.alias("changed_columns")
    )


def _diff_by_row(
    records: DataFrame, candidates: DataFrame, files: LookupTable
) -> DataFrame:
    """Compute ``is_stored`` and ``changes`` for records whose key matches few or no stored films."""

    def name_if_changed(name: str) -> Column:
        has_match = exists("peers", lambda film: film[name].eqNullSafe(col(name)))
        return when(array_contains("column_names", name) & ~has_match, name)

    films_by_key = LookupTable(
        candidates.groupBy(*FILM_KEY).agg(
            collect_list(struct(*DETAIL_COLUMNS)).alias("peers")
        ),
        FILM_KEY,
    )
    changes = array_compact(array(*map(name_if_changed, DETAIL_COLUMNS)))
    return files.join(films_by_key.join(records.drop("record_id"))).select(
        "file_id",
        *FILM_KEY,
        isnotnull("peers").alias("is_stored"),
        changes.alias("changes")
    )


def _diff_by_cell(
    records: DataFrame, candidates: DataFrame, files: LookupTable
) -> DataFrame:
    """Compute ``is_stored`` and ``changes`` for skewed keys with an anti join against the distinct stored cells."""
    stored_cells = LookupTable(
        candidates.select(*FILM_KEY, film_cells()).distinct(), [*FILM_KEY, *CELL]
    )
    delivered_cells = (
        files.join(records)
        .select("record_id", "column_names", *FILM_KEY, film_cells())
        .filter(array_contains("column_names", col("column_name")))
        .drop("column_names")
    )
    changes = (
        stored_cells.join(delivered_cells, "anti", store_rows=True)
        .groupBy("record_id")
        .agg(collect_list("column_name").alias("changes"))
    )
    return records.join(changes, "record_id", "left").select(
        "file_id", *FILM_KEY, lit(True).alias("is_stored"), "changes"
    )
