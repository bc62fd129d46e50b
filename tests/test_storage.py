"""Tests for scratch tables and snapshots."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from matinee.storage.filesystem import OwnedFolder, _get_filesystem_and_path
from matinee.storage.scratch import (
    iterate_until_converged,
    materialize,
    scratch_scope,
    shared_folder,
)
from matinee.storage.snapshots import KeyedTable, SnapshotTable
from tests.support import assert_rows


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_session_requires_checkpoint_dir():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))


def test_local_temp_dir_is_private_and_marked_delete_on_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.gettempdir", lambda: str(tmp_path))
    local_session = make_stub_session("local[2]", None)
    checkpoint_dirs = []
    (
        local_session._jvm,
        local_session._jsc,
        local_session.sparkContext.setCheckpointDir,
    ) = (spark._jvm, spark._jsc, checkpoint_dirs.append)
    shared_folder(local_session)

    (folder,) = tmp_path.iterdir()
    assert checkpoint_dirs == [str(folder)] and folder.stat().st_mode & 0o777 == 0o700
    filesystem, hadoop_path = _get_filesystem_and_path(spark, str(folder))
    assert filesystem.cancelDeleteOnExit(
        hadoop_path
    ) and not filesystem.cancelDeleteOnExit(hadoop_path.getParent())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(shared_folder(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    assert not table.exists()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        table.replace(
            spark.range(1, numPartitions=1).filter("assert_true(id < 0) IS NULL")
        )
    assert_rows(table.read(), [(0,), (1,)])

    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert_rows(table.read(), [(10,), (11,)])


def test_old_snapshots_are_pruned_across_restarts(spark, tmp_path):
    for batch_id in range(5):
        SnapshotTable(spark, str(tmp_path)).replace(spark.range(batch_id), batch_id)
    table = SnapshotTable(spark, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 3 and table.read().count() == 4
    assert table.has_batch(4) and not table.has_batch(5)


def test_keyed_table_atomically_replaces_only_specified_buckets(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["id"], "id bigint, value bigint")

    table = open_table()
    assert not table.exists() and table.read().count() == 0
    table.replace(spark.range(200).selectExpr("id", "id AS value"))
    (bucket,) = table.read().filter("id = 7").select(table.bucket()).first()
    files_before = set(table.read().inputFiles())
    bucket_df = table.read([bucket])
    with pytest.raises(Exception, match="is not true"):
        table.replace(
            bucket_df.filter("assert_true(id < 0) IS NULL"), [bucket], batch=0
        )
    assert open_table().read().count() == 200 and not open_table().has_batch(0)

    bucket_row_count = bucket_df.count()
    table.replace(
        bucket_df.filter("id = 7").selectExpr("id", "-1L AS value"), [bucket], batch=0
    )
    assert (
        open_table().has_batch(0)
        and len(files_before - set(open_table().read().inputFiles())) == 1
    )
    assert_rows(open_table().read([bucket]), [(7, -1)])
    table.replace(table.read([bucket]).filter("value > 0"), [bucket], batch=1)
    assert open_table().read().count() == 200 - bucket_row_count


def test_iterate_until_converged_retains_only_final_scratch_table(spark):
    def list_scratch_tables():
        return set(Path(urlparse(shared_folder(spark)).path).glob("matinee-scratch-*"))

    def halve(df):
        return (
            materialize(df.selectExpr("id div 2 AS id")) if df.first().id > 1 else None
        )

    tables_before = list_scratch_tables()
    assert_rows(iterate_until_converged(spark.range(8, 9), halve), [(1,)])
    assert len(list_scratch_tables() - tables_before) == 1
