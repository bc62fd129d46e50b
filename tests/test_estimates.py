"""Test that sketches and samples stay within their error bounds and histogram-based sigma clipping is exact."""

import math
from collections import defaultdict

import numpy as np
import pytest

from matinee.analytics import clipping, estimates, queries
from matinee.definitions import load_definition
from matinee.quality.queries import frequent_credits_and_titles
from matinee.sources.feeds import read_feed
from tests.support import (
    disable_broadcast_and_coalescing,
    assert_rows,
    create_films_df,
    make_movie_row,
    get_physical_plan,
    run_sql,
)


@pytest.fixture(params=["odd_folder", "large_folder"])
def folder(request, spark):
    """Yield a feed directory to be read in multiple partitions, so that sketch merging is exercised."""
    with disable_broadcast_and_coalescing(spark):
        yield request.getfixturevalue(request.param)


def query_definition(sql_template, name, folder):
    """Run ``sql_template`` with the SQL definition ``name`` as a subquery and return the rows."""
    return run_sql(
        sql_template.format(f"({load_definition(name)})"), folder
    ).to_pylist()


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    genre_rows = query_definition(
        "SELECT genre, list(roi ORDER BY roi) AS returns FROM {} GROUP BY genre",
        "films_with_roi",
        folder,
    )
    roi_by_genre = {row["genre"]: np.array(row["returns"]) for row in genre_rows}
    quantiles_by_genre = defaultdict(list)
    for genre, percentile, film_count, quantile in sorted(
        queries.approx_roi_quantiles(spark, folder).collect()
    ):
        ranks = np.flatnonzero(roi_by_genre[genre] == quantile) + 1
        assert film_count == len(roi_by_genre[genre])
        assert (
            np.abs(ranks - film_count * percentile / 100).min()
            <= 0.001 * film_count + 1
        )
        quantiles_by_genre[genre].append(quantile)
    assert quantiles_by_genre.keys() == roi_by_genre.keys()
    assert all(
        len(quantiles) == 6 and quantiles == sorted(quantiles)
        for quantiles in quantiles_by_genre.values()
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql_template = (
        "SELECT genre, release_decade, count(*) AS films, count(DISTINCT title) AS titles, "
        "count(DISTINCT director) AS directors FROM {} GROUP BY ROLLUP (genre, release_decade)"
    )
    expected_rows = query_definition(sql_template, "clean_movies", folder)
    actual = {
        row[:2]: row for row in queries.approx_catalog_counts(spark, folder).collect()
    }
    assert len(actual) == len(expected_rows)
    for expected in expected_rows:
        row = actual[expected["genre"], expected["release_decade"]]
        assert row.peliculas == expected["films"]
        assert (row.titles, row.directors) == pytest.approx(
            (expected["titles"], expected["directors"]), rel=0.05, abs=2
        )


def test_reports_frequent_values_and_excludes_rare_values(spark, folder):
    sql_template = "SELECT name, cell, count(*) AS n FROM {} UNPIVOT (cell FOR name IN (director, title)) GROUP BY ALL"
    exact_counts = {
        (row["name"], row["cell"]): row["n"]
        for row in query_definition(sql_template, "movie_cells", folder)
    }
    total_rows = read_feed(spark, folder, "movies").count()
    estimated_counts = {
        row[:2]: row.estimated_rows
        for row in frequent_credits_and_titles(spark, folder).collect()
    }

    assert {
        value for value, count in exact_counts.items() if count > 0.002 * total_rows
    } <= estimated_counts.keys()
    for value, estimate in estimated_counts.items():
        assert (
            exact_counts[value]
            >= 0.001 * total_rows
            >= abs(estimate - exact_counts[value])
        )


def test_sampled_estimates_are_deterministic_and_within_error_bounds(spark, folder):
    raw_df = read_feed(spark, folder, "movies")
    estimates_df = estimates.sampled_season_estimate(raw_df)
    assert_rows(
        estimates_df,
        estimates.sampled_season_estimate(raw_df.union(raw_df).repartition(5)),
    )

    sql_template = (
        "SELECT temporada, count(*) AS films, sum(global_box_office) AS revenue, "
        "sum(global_box_office ** 2) AS squares FROM {} GROUP BY temporada HAVING films >= 150"
    )
    actual = {row.temporada: row for row in estimates_df.collect()}
    for expected in query_definition(sql_template, "films_with_season", folder):
        row = actual[expected["temporada"]]
        assert (
            row.peliculas
            == 10 * row.sampled_films
            == pytest.approx(expected["films"], abs=15 * expected["films"] ** 0.5)
        )
        assert row.revenue_total == pytest.approx(
            expected["revenue"], abs=15 * math.sqrt(expected["squares"])
        )


@pytest.mark.parametrize("bins_per_log_unit", [512, 1])
def test_histogram_clipping_matches_row_level_clipping(
    spark, monkeypatch, bins_per_log_unit
):
    monkeypatch.setattr(clipping, "BINS_PER_LOG_UNIT", bins_per_log_unit)
    rng = np.random.default_rng(2)
    revenues = {
        "heavy tail": rng.lognormal(0, 1.5, 20_000),
        "both tails": rng.standard_cauchy(3000),
        "narrow": 5 + rng.standard_t(3, 3000) * 1e-6,
        "all equal": np.full(50, 1.1),
        "one freak": np.append(np.full(50, 1.1), 1e9),
        "alone": np.array([3.0]),
    }
    expected = []
    for genre, values in revenues.items():
        inliers, iterations = values - 1, 0
        while (
            inliers.min() < inliers.max()
            and (
                is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        expected.append(
            (
                genre,
                len(values),
                len(inliers),
                iterations,
                inliers.mean(),
                inliers.min(),
                inliers.max(),
            )
        )

    rows = [
        make_movie_row(genre=genre, production_budget=1, global_box_office=x)
        for genre in revenues
        for x in revenues[genre]
    ]
    assert_rows(clipping.clipped_roi_by_genre(create_films_df(spark, rows)), expected)


def test_frequency_sketches_use_single_scan_and_two_stage_merge(spark, odd_folder):
    plan = get_physical_plan(frequent_credits_and_titles(spark, odd_folder))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Exchange") == 2
        and "hashpartitioning(_heat" in plan
    )
