"""Tests for the shuffle volume and storage footprint of a lake build."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matinee.operators import cleaning, kpis
from matinee.plans.build import load_source
from matinee.plans.lake import MOVIES
from matinee.streaming.runner import session_settings
from tests.support import (
    assert_rows,
    create_films_df,
    make_movie_row,
    get_physical_plan,
)
from tests.test_build import read_landed_splits


def test_shuffles_only_duplicate_candidates(lake, tmp_path, monkeypatch):
    lines = [f"Film {n},Drama,," for n in [*range(2000), 7, 7, 8]] + [
        "Twin,War,Bo,",
        "Twin,War,,Bo",
    ]
    (tmp_path / "movies.csv").write_text(
        "\n".join(["Title,Genre,Director,Synopsis", *lines])
    )
    shuffled_row_counts = []
    original_count_copies = cleaning.count_copies
    monkeypatch.setattr(
        cleaning,
        "count_copies",
        lambda df: shuffled_row_counts.append(df.count()) or original_count_copies(df),
    )
    result = load_source(lake, MOVIES, str(tmp_path / "movies.csv"))
    assert (result.rows_read, result.rows_clean) == (2005, 2002)
    assert_rows(
        result.rows,
        [tuple(value or None for value in line.split(",")) for line in set(lines)],
    )
    assert 5 <= sum(shuffled_row_counts) < 100


@pytest.mark.parametrize("title", ["One Line", "Two\nLines"])
def test_landing_preserves_gzip_compression(lake, tmp_path, title):
    content = ("Title,Genre\n" + f'"{title}",Drama\n' * 500).encode()
    (tmp_path / "movies.csv.gz").write_bytes(gzip.compress(content))
    result = load_source(
        lake, MOVIES, str(tmp_path / "movies.csv.gz"), multiLine="\n" in title
    )
    assert b"".join(map(gzip.decompress, read_landed_splits(lake, MOVIES))) == content
    assert result.rows_read == 500
    assert_rows(result.rows, [(title, "Drama")])


def test_tables_default_to_zstd_unless_session_sets_codec(spark, lake):
    def write_and_get_codec():
        lake.write("numbers", spark.range(10, numPartitions=1))
        return (
            pq.read_metadata(next(Path(lake.path("numbers")).glob("part-*")))
            .row_group(0)
            .column(0)
            .compression
        )

    assert write_and_get_codec() == "ZSTD"
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        assert write_and_get_codec() == "GZIP"


@pytest.mark.parametrize(
    "report, derived",
    [(kpis.revenue_by_film, "roi#"), (kpis.opening_by_film, "_arranque#")],
)
def test_derived_columns_are_added_after_sort(spark, lake, report, derived):
    films_df = lake.write("films", create_films_df(spark, [make_movie_row()]))
    _, exchange, pre_shuffle_plan = get_physical_plan(report(films_df)).partition(
        "Exchange"
    )
    assert (
        exchange and "Filter (" in pre_shuffle_plan and derived not in pre_shuffle_plan
    )
