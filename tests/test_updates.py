"""Tests for upserting incremental exports into the stored catalogue."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from matinee.plans.lake import MOVIES, ROI_BY_GENRE
from matinee.storage.tables import write_table
from matinee.updates.backfill import backfill_roi_history
from matinee.updates.catalogue import Catalogue, clean_updates
from matinee.updates.history import film_version_history
from matinee.updates.movement import refresh_roi_by_genre
from tests.support import assert_rows, create_feed_df, create_films_df, make_movie_row


def create_updates_df(spark, *records):
    """Create a DataFrame of cleaned updates from ``(update_id, export_day, overrides)`` tuples."""
    rows = [
        {
            "update_id": update_id,
            "exported_at": export_day and datetime(2025, 1, export_day),
            **make_movie_row(**overrides),
        }
        for update_id, export_day, overrides in records
    ]
    return clean_updates(create_feed_df(spark, "movie_updates", rows))


def test_failed_merge_preserves_catalogue_and_can_be_retried(spark, lake):
    lake.write(
        MOVIES.table,
        create_films_df(
            spark,
            [
                make_movie_row(director="Ana"),
                make_movie_row(director="Bo"),
                make_movie_row(title="Other"),
            ],
        ),
    )
    catalogue = Catalogue(lake)
    updates_df = create_updates_df(spark, (1, 2, {}), (2, 1, {"director": "Older"}))
    with pytest.raises(Exception, match="is not true"):
        catalogue.merge(
            updates_df.repartition(1).filter(
                "assert_true(rand() + update_id < 0) IS NULL"
            )
        )
    assert_rows(
        catalogue.read().select("director", "update_id"),
        [("Ana", None), ("Bo", None), (None, None)],
    )

    catalogue.merge(updates_df)
    assert_rows(
        catalogue.read("director"),
        [("Some Film", 2000, None, 1), ("Other", 2000, None, None)],
    )


def test_roi_refresh_deletes_stale_genres(spark, lake):
    lake.write(
        MOVIES.table,
        create_films_df(
            spark,
            [
                make_movie_row(
                    genre="Dramma", production_budget=10, global_box_office=20
                )
            ],
        ),
    )
    updates_df = create_updates_df(
        spark, (1, 1, {"production_budget": 10, "global_box_office": 40})
    )

    for _ in ("first run", "retry"):
        changes_df = refresh_roi_by_genre(Catalogue(lake), updates_df)
        assert_rows(
            changes_df,
            [
                ("Drama", 3.0, 3.0, 1, 40.0, 0, None),
                ("Dramma", None, None, 0, None, 1, 1.0),
            ],
        )
    assert_rows(lake.read(ROI_BY_GENRE.table), [("Drama", 3.0, 3.0, 1, 40.0)])


def test_reverting_to_previous_values_creates_new_version(spark):
    records = [
        (1, 1, "10"),
        (2, 2, "10.0"),
        (3, 3, "99"),
        (4, 3, "30"),
        (5, None, "77"),
        (6, 4, "10"),
    ]
    updates_df = create_updates_df(
        spark,
        *(
            (update_id, day, {"global_box_office": revenue})
            for update_id, day, revenue in records
        )
    )
    history_df = film_version_history(updates_df)
    assert_rows(
        history_df.select(
            "update_id",
            "version_no",
            F.day("valid_from"),
            F.day("valid_to"),
            "revenue_change",
        ),
        [(1, 1, 1, 3, None), (4, 2, 3, 4, 20.0), (6, 3, 4, None, -20.0)],
    )


def test_merge_updates_raw_table_and_is_idempotent(spark, lake):
    lake.write(
        MOVIES.table,
        create_films_df(
            spark, [make_movie_row(director="Ana"), make_movie_row(title="Other")]
        ),
    )
    catalogue = Catalogue(lake)
    updates_df = create_updates_df(
        spark, (1, 2, {"director": "Bo"}), (2, 2, {"title": "New"})
    )
    catalogue.merge(updates_df)
    files_before = set(Path(lake.root).rglob("*.parquet"))
    catalogue.merge(updates_df)

    assert (
        set(Path(lake.root).rglob("*.parquet"))
        == files_before
        == set(Path(lake.path(MOVIES.table)).glob("*.parquet"))
    )
    stored_df = spark.read.parquet(lake.path(MOVIES.table)).select("title", "director")
    assert_rows(stored_df, [("Some Film", "Bo"), ("Other", None), ("New", None)])


def test_table_remains_readable_when_merge_fails_during_overwrite(
    spark, lake, monkeypatch
):
    def fail_during_write(df, path):
        write_table(df.filter("assert_true(title = '') IS NULL"), path)

    lake.write(MOVIES.table, create_films_df(spark, [make_movie_row(director="Ana")]))
    catalogue = Catalogue(lake)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr("matinee.plans.lake.write_table", fail_during_write)
        catalogue.merge(create_updates_df(spark, (1, 2, {"director": "Bo"})))
    assert_rows(lake.read(MOVIES.table).select("director"), [("Bo",)])

    catalogue.merge(create_updates_df(spark, (1, 2, {"director": "Bo"})))
    assert_rows(
        spark.read.parquet(lake.path(MOVIES.table)).select("director"), [("Bo",)]
    )


def test_backfill_overwrites_only_requested_days(spark, lake):
    def run_backfill(revenue, days=None):
        update_rows = [
            make_movie_row(update_id=day, title=day, arrived_at=datetime(2025, 1, day))
            for day in (1, 2)
        ]
        films_df = create_films_df(
            spark, [make_movie_row(production_budget=1, global_box_office=revenue)]
        )
        history_df = backfill_roi_history(
            lake, films_df, create_feed_df(spark, "movie_updates", update_rows), days
        )
        return history_df.select(F.day("snapshot_day"), "revenue_total")

    assert_rows(run_backfill(5), [(1, 5), (2, 5)])
    assert_rows(run_backfill(9, [date(2025, 1, 2)]), [(1, 5), (2, 9)])
