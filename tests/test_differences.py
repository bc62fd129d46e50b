"""Test diffing delivered records against films with zero, one or many catalog rows."""

from matinee.quality.differences import diff_deliveries
from tests.support import (
    disable_broadcast_and_coalescing,
    assert_rows,
    create_feed_df,
    create_films_df,
    make_movie_row,
    track_written_row_counts,
)


def test_materializes_unpivoted_values_only_for_films_with_many_listings(
    spark, monkeypatch
):
    films = [make_movie_row(title=f"Film {n}", imdb_rating=7) for n in range(1000)]
    films += [
        make_movie_row(title="Untitled", genre=f"Genre {n}", imdb_rating=n)
        for n in range(20)
    ]
    expected_by_line = {
        f"Film {n},2000,Drama,7.0": ("same", None) for n in range(100)
    } | {
        "Film 100,2000,War,": ("changed", "genre,imdb_rating"),
        "Film 100,2001,Drama,7": ("new", None),
        "Untitled,2000,Genre 3,19": ("same", None),
        "Untitled,2000,Genre 3,20": ("changed", "imdb_rating"),
    }
    header = "title,release_year,genre,imdb_rating"
    file = {
        "file_id": 1,
        "source_name": "movies",
        "file_name": "a.csv",
        "dialect": "backslash",
        "header_line": header,
    }
    lines = [
        {"line_id": n, "file_id": 1, "line_text": text}
        for n, text in enumerate(expected_by_line)
    ]
    landing_dfs = create_feed_df(spark, "landing_files", [file]), create_feed_df(
        spark, "landing_lines", lines
    )

    written_row_counts = track_written_row_counts(monkeypatch)
    with disable_broadcast_and_coalescing(spark):
        actual_df = diff_deliveries(*landing_dfs, create_films_df(spark, films)).select(
            "title", "status", "changed_columns"
        )
        assert_rows(
            actual_df,
            [
                (text.split(",")[0], *expected)
                for text, expected in expected_by_line.items()
            ],
        )
    assert sum(written_row_counts) < 6 * len(expected_by_line)
