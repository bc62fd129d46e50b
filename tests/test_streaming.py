"""Tests that final streaming results match batch results regardless of batch boundaries, arrival order or restarts."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest

from matinee.cli import get_feed_jobs
from matinee.sources.feeds import stream_feed
from matinee.streaming import kpis, queries
from matinee.streaming.runner import live_table, session_settings
from tests.support import create_feed_df, make_movie_row, collect_rows, write_feed

# (streaming job, incrementally loaded source table, name of the definition of its expected final result)
STREAMS = [
    (queries.stream_landed_ratings, "landing_files", "stream_landed_ratings"),
    (queries.stream_clean_updates, "movie_updates", "stream_clean_updates"),
    (queries.stream_sales_by_season, "movies", "sales_by_season"),
    (queries.stream_top_films, "movie_updates", "stream_top_films"),
    (queries.stream_director_ranking, "movie_updates", "stream_director_ranking"),
    (
        queries.stream_daily_update_quality,
        "movie_updates",
        "stream_daily_update_quality",
    ),
    (queries.stream_ratings_by_genre, "ratings", "stream_ratings_by_genre"),
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def delete_last_commit(root):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    (commits_dir,) = Path(root).glob("checkpoints/**/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_backlog_is_processed_in_micro_batches_and_correction_restores_top_film(
    spark, lake, tmp_path
):
    for update_id, (title, revenue) in enumerate(
        [("Steady", 10), ("Overstated", 90), ("Overstated", 9)]
    ):
        update = make_movie_row(
            update_id=update_id, title=title, global_box_office=revenue
        )
        folder = write_feed(tmp_path / "feed", movie_updates=[update])

    query = kpis.start_top_films(
        lake, stream_feed(spark, folder, "movie_updates", batch_bytes=1), n=1
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert collect_rows(live_table(lake, kpis.TOP_FILMS).read()) == [
        (1, 0, "Steady", "Drama", 2000, 10)
    ]


def test_director_is_removed_from_ranking_when_only_film_is_reassigned(
    spark, lake, tmp_path
):
    films = [
        make_movie_row(director="Ana", global_box_office=5),
        make_movie_row(title="Other", director="Cy", global_box_office=7),
    ]
    folder = write_feed(tmp_path / "feed", movies=films, movie_updates=[])
    ranking_before = collect_rows(
        queries.stream_director_ranking(spark, folder, lake.root).select(
            "director", "revenue_total"
        )
    )
    write_feed(
        folder,
        movie_updates=[make_movie_row(update_id=1, director="Bo", global_box_office=6)],
    )
    ranking_after = collect_rows(
        queries.stream_director_ranking(spark, folder, lake.root).select(
            "director", "revenue_total"
        )
    )
    assert dict(ranking_before) == {"Ana": 5, "Cy": 7} and dict(ranking_after) == {
        "Bo": 6,
        "Cy": 7,
    }


def test_arrival_delay_is_independent_of_session_time_zone(spark):
    # This export timestamp falls in New York's daylight saving time gap.
    update = make_movie_row(
        update_id=1,
        exported_at=datetime(2025, 3, 9, 2, 30),
        arrived_at=datetime(2025, 3, 10, 2, 31),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        quality_df = kpis.daily_update_quality(
            create_feed_df(spark, "movie_updates", [update])
        )
        assert collect_rows(quality_df) == [(date(2025, 3, 9), 1, 1, 0, 1, 86_460)]


def test_running_stream_updates_table_as_rows_arrive(spark, lake, tmp_path):
    folder = write_feed(
        tmp_path / "feed", movies=[make_movie_row(global_box_office=10)]
    )
    query = kpis.start_season_sales(
        lake, stream_feed(spark, folder, "movies"), every="100 milliseconds"
    )
    table = live_table(lake, kpis.SEASON_SALES)
    try:
        query.processAllAvailable()
        assert collect_rows(table.read()) == [("sin_fecha", 10, 10, 1)]
        write_feed(
            folder,
            movies=[
                make_movie_row(global_box_office=10),
                make_movie_row(global_box_office=30),
            ],
        )
        query.processAllAvailable()
        assert collect_rows(table.read()) == [("sin_fecha", 40, 20, 2)]
        assert any(
            "rocksdb" in metric_name
            for metric_name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_top_films_are_recomputed_when_corrections_exhaust_candidates(
    spark, lake, tmp_path
):
    batches = [
        {i: 100 - i for i in range(30)},
        {0: 1, 29: 99},
        dict.fromkeys([*range(12), 29], 2),
    ]
    top_titles = []
    for batch_id, revenues in enumerate(batches):
        rows = [
            make_movie_row(
                update_id=100 * batch_id + n, title=n, global_box_office=revenue
            )
            for n, revenue in revenues.items()
        ]
        folder = write_feed(tmp_path / "feed", movie_updates=rows)
        kpis.start_top_films(
            lake, stream_feed(spark, folder, "movie_updates"), n=1
        ).awaitTermination()
        top_titles.append(live_table(lake, kpis.TOP_FILMS).read().first().title)
    assert top_titles == ["0", "1", "12"]


def bytes_read(spark):
    """Return the total bytes this process has read through Hadoop filesystems."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@pytest.mark.parametrize(
    "stream",
    [
        queries.stream_top_films,
        queries.stream_director_ranking,
        queries.stream_ratings_by_genre,
    ],
)
def test_small_batch_avoids_full_history_scan(spark, lake, tmp_path, stream):
    rng = random.Random(1)
    titles = [rng.randbytes(100).hex() for _ in range(30_000)]
    films = [
        make_movie_row(
            title=title, director=title[::-1], global_box_office=n, update_id=n
        )
        for n, title in enumerate(titles)
    ]
    ratings = [{"title": title, "year": 2000, "rating": 5} for title in titles]
    folder = write_feed(
        tmp_path / "feed", movies=films, movie_updates=films[1:], ratings=ratings[1:]
    )
    stream(spark, folder, lake.root)
    history_bytes = sum(
        file.stat().st_size for file in Path(lake.path("state")).rglob("*.parquet")
    )
    checkpoint_bytes = sum(
        file.stat().st_size for file in Path(lake.path("checkpoints")).rglob("*")
    )

    write_feed(folder, movie_updates=films[:1], ratings=ratings[:1])
    bytes_before = bytes_read(spark)
    stream(spark, folder, lake.root)
    assert bytes_read(spark) - bytes_before < checkpoint_bytes + 0.7 * history_bytes


def test_deduplication_preserves_distinct_rows_on_hash_collision(spark, tmp_path):
    # These synthetic titles have the same XXH64 hash for every seed.
    titles = [
        "?#\\##8##" + "x" * 24 + "####A#c#" + "y" * 24,
        "#V#>K#[S" + "x" * 24 + "#####D#g" + "y" * 24,
    ]
    rows = [make_movie_row(update_id=i, title=title) for i, title in enumerate(titles)]
    folder = write_feed(tmp_path / "feed", movies=rows, movie_updates=rows)
    jobs = get_feed_jobs()
    assert jobs["cleaning_audit"](spark, folder).first().rows_clean == 2
    assert jobs["sales_by_season"](spark, folder).first().peliculas == 2
    assert queries.stream_sales_by_season(spark, folder).first().peliculas == 2
    assert queries.stream_clean_updates(spark, folder).count() == 2
