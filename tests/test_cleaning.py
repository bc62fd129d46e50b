"""Test the cleaning rules on individual values."""

import math

import pytest

from matinee.operators import cleaning
from matinee.sources.feeds import read_feed
from matinee.streaming.runner import session_settings
from tests.support import assert_rows, create_feed_df, make_movie_row, collect_rows


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def clean_column_values(spark, column, raw_values):
    """Map each raw value to its cleaned value, omitting values whose rows are dropped."""
    raw_df = create_feed_df(
        spark,
        "movies",
        [
            make_movie_row(title=i, **{column: value})
            for i, value in enumerate(raw_values)
        ],
    )
    return {
        raw_values[int(title)]: value
        for title, value in collect_rows(
            cleaning.clean_movies(raw_df).select("title", column)
        )
    }


def test_header_normalization_changes_only_case_and_spaces(spark):
    raw_df = (
        spark.range(1)
        .selectExpr("1", "2", "3", "4")
        .toDF(" Release Date ", "ReleaseYear", "US  Gross", "No. `1`")
    )
    assert cleaning.normalize_headers(raw_df).columns == [
        "release_date",
        "releaseyear",
        "us__gross",
        "no._`1`",
    ]


def test_duplicate_normalized_headers_raise_error(spark):
    with pytest.raises(cleaning.HeaderError, match="more than once: title"):
        cleaning.normalize_headers(spark.sql("SELECT 1 AS Title, 2 AS `title `"))


def test_monetary_values_default_to_zero_unless_finite(spark, either_ansi_mode):
    valid = {
        " 12 ": 12.0,
        "1.50E+07": 15_000_000.0,
        "-3.5": -3.5,
        ".5": 0.5,
        "3000000000": 3e9,
    }
    invalid = [None, "", " ", "N/A", "NaN", "-", "$1,000", "1.5M", "Infinity", "-1e999"]
    assert clean_column_values(spark, "production_budget", [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid, 0.0),
    }


def test_scores_preserve_null_nan_and_out_of_range_values(spark, either_ansi_mode):
    actual = clean_column_values(
        spark, "imdb_rating", ["7.5", "75", "7,5", "7.5/10", None, "NaN"]
    )
    assert math.isnan(actual.pop("NaN"))
    assert actual == {"7.5": 7.5, "75": 75.0, "7,5": None, "7.5/10": None, None: None}


def test_truncates_years_and_drops_rows_with_invalid_years(spark, either_ansi_mode):
    valid_years = {
        "1999.7": 1999,
        " 2000 ": 2000,
        "-1.9": -1,
        "2e3": 2000,
        "2147483647": 2147483647,
    }
    assert (
        clean_column_values(
            spark,
            "release_year",
            [*valid_years, None, "unknown", "NaN", "1999-2000", "2147483648"],
        )
        == valid_years
    )


def test_decades_are_truncated_toward_zero(spark):
    years_df = spark.sql(
        "SELECT explode(array(1999, 2000, 99, 9, -1, -15)) AS release_year"
    )
    decades = dict(collect_rows(cleaning.with_decade(years_df)))
    assert decades == {
        1999: "1990s",
        2000: "2000s",
        99: "90s",
        9: "0s",
        -1: "0s",
        -15: "-10s",
    }


def test_only_null_and_empty_titles_count_as_missing(spark):
    raw_df = create_feed_df(
        spark,
        "movies",
        [make_movie_row(title=title) for title in (None, "", " ", " Padded ")]
        + [make_movie_row(genre="")],
    )
    assert_rows(cleaning.clean_movies(raw_df).select("title"), [(" ",), (" Padded ",)])


def test_deduplicates_before_casting(spark):
    raw_df = create_feed_df(
        spark,
        "movies",
        [
            make_movie_row(production_budget=budget)
            for budget in (None, "", "0", "0", "0.0")
        ],
    )
    assert (
        collect_rows(cleaning.clean_movies(raw_df).select("production_budget"))
        == [(0.0,)] * 3
    )
    assert collect_rows(cleaning.cleaning_audit(raw_df)) == [(5, 3, 3, 3)]


def test_skips_missing_columns_and_preserves_extra_columns(spark):
    raw_df = spark.sql(
        "SELECT 'Alpha' AS Title, 'Drama' AS Genre, explode(array('1', '2')) AS `Row No.`"
    )
    films_df = cleaning.clean_movies(raw_df)
    assert films_df.columns == ["title", "genre", "row_no."]
    assert_rows(films_df, [("Alpha", "Drama", "1"), ("Alpha", "Drama", "2")])
    assert cleaning.clean_ratings(raw_df).columns == films_df.columns


def test_ratings_allow_null_year(spark):
    rows = [
        ("A", "7.5", "1999"),
        ("A", "7.5", "1999"),
        ("B", "N/A", "unknown"),
        (None, "5.0", "2001"),
    ]
    raw_df = create_feed_df(
        spark, "ratings", [dict(zip(("title", "rating", "year"), row)) for row in rows]
    )
    assert_rows(
        cleaning.clean_ratings(raw_df),
        [("A", 7.5, 1999, None), ("B", None, None, None)],
    )


def test_cleaning_column_subset_matches_full_cleaning(spark, odd_folder):
    raw_df = read_feed(spark, odd_folder, "movies")
    columns = ["genre", "release_decade", "imdb_rating"]
    assert_rows(
        cleaning.clean_movie_columns(raw_df, columns),
        cleaning.clean_movies(raw_df).select(columns),
    )


def test_row_hash_is_sensitive_to_column_position(spark):
    pairs = [("ab", None), (None, "ab"), ("a", "b"), ("b", "a")]
    raw_df = create_feed_df(
        spark,
        "movies",
        [
            make_movie_row(director=director, release_date=date)
            for director, date in pairs * 2
        ],
    )
    assert cleaning.clean_movie_columns(raw_df, ["genre"]).count() == len(pairs)


def test_audit_handles_missing_year_column_and_ambiguous_concatenations(spark):
    rows = [("a,b", "c"), ("a", "b,c"), ("a", None), (None, "a"), ("a", "b,c")]
    rows += [
        pair
        for char in "\xfe\xff\ufffd"
        for pair in (("a", char), (f"a{char}b", "c"), ("a", f"b{char}c"))
    ]
    raw_df = spark.createDataFrame(rows, "Title string, Genre string")
    assert collect_rows(cleaning.cleaning_audit(raw_df)) == [(14, 13, 11, 11)]
