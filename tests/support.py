"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from matinee.operators.cleaning import convert_movies, convert_ratings
from matinee.sources.feeds import FEED_SCHEMAS
from matinee.streaming.runner import session_settings

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_MOVIE = {"title": "Some Film", "genre": "Drama", "release_year": 2000}


def create_feed_table(name, rows):
    """Convert dicts to an Arrow table with the feed's schema. Missing fields are null; string columns are cast to str."""
    fields = [field.split() for field in FEED_SCHEMAS[name].split(", ")]

    def get_column_values(column, dtype):
        values = [row.get(column) for row in rows]
        return [
            str(value) if dtype == "string" and value is not None else value
            for value in values
        ]

    return pa.table(
        {
            column: pa.array(get_column_values(column, dtype), _ARROW_TYPES[dtype])
            for column, dtype in fields
        }
    )


def write_feed(folder, **tables):
    """Append one Parquet part file to each given feed table and return the folder path."""
    for name, rows in tables.items():
        table_path = Path(folder) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_feed_table(name, rows),
            table_path / f"part-{len(list(table_path.iterdir()))}.parquet",
        )
    return str(folder)


def create_feed_df(spark, name, rows):
    return spark.createDataFrame(create_feed_table(name, rows), FEED_SCHEMAS[name])


def make_movie_row(**cells):
    """Build a raw movie row from defaults that pass cleaning, with ``cells`` as overrides."""
    return {**_DEFAULT_MOVIE, **cells}


def create_films_df(spark, rows):
    return convert_movies(create_feed_df(spark, "movies", rows))


def create_ratings_df(spark, rows):
    return convert_ratings(create_feed_df(spark, "ratings", rows))


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return _table_to_tuples(df.toArrow())


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _table_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return (
        non_floats,
        [f"{value:.6e}" for value in floats],
        [f"{value:.11e}" for value in floats],
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual, expected, ordered=False):
    """Assert that two DataFrames or lists of tuples have the same rows, within floating-point tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql, folder):
    """Run a DuckDB query against the feed tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in FEED_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, folder, ordered=False):
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} is not {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} is not {expected.schema.types}"
    assert_rows(_table_to_tuples(actual), _table_to_tuples(expected), ordered)


def disable_broadcast_and_coalescing(spark):
    """Temporarily disable automatic broadcast joins and shuffle partition coalescing to mimic large-table plans."""
    return session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def track_written_row_counts(monkeypatch):
    """Patch ``DataFrameWriter.parquet`` and return a list that records the table's row count after each write."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(pq.read_table(path.removeprefix("file:")).num_rows)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts
