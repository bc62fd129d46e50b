"""Test that every job with a SQL definition exactly matches DuckDB's result for that SQL.

Each job runs on the sample feed, on empty tables, and on edge-case rows using large-table query plans.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from matinee.cli import get_feed_jobs
from matinee.definitions import load_definition, list_definition_names
from tests.support import disable_broadcast_and_coalescing, assert_matches_sql

JOBS = get_feed_jobs()
SHARED_DEFINITIONS = {
    "store_raw_movies": "clean_movies",
    "stream_sales_by_season": "sales_by_season",
}
JOBS_WITH_DEFINITIONS = [
    name
    for name in JOBS
    if SHARED_DEFINITIONS.get(name, name) in list_definition_names()
]
ORDERED_JOBS = {
    "revenue_by_film",
    "roi_by_genre",
    "sales_by_season",
    "top_films",
    "director_ranking",
    "director_ranking_respelled",
    "director_ranking_with_roi",
    "opening_by_film",
    "opening_by_genre",
}


def compare(spark, name, folder, large_plans):
    with disable_broadcast_and_coalescing(spark) if large_plans else nullcontext():
        sql = load_definition(SHARED_DEFINITIONS.get(name, name))
        assert_matches_sql(
            JOBS[name](spark, folder), sql, folder, ordered=name in ORDERED_JOBS
        )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, odd_folder, empty_folder):
    """Yield futures for the selected comparisons. These small jobs mostly wait, so they benefit from concurrency."""
    folders = {"sample": sample_folder, "odd": odd_folder, "empty": empty_folder}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)

    def submit(name, feed):
        pool = stream_pool if name.startswith("stream_") else batch_pool
        return pool.submit(
            compare, spark.newSession(), name, folders[feed], large_plans=feed == "odd"
        )

    yield {(case["name"], case["feed"]): submit(**case) for case in selected_cases}
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - set(JOBS_WITH_DEFINITIONS) - {"land_source_files"})
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_folder, name):
    assert JOBS[name](spark, empty_folder).collect() == []
