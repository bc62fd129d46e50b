"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A job that reads the same rows several times writes them here once. Unlike cached blocks, the files
outlive any executor, and as Parquet they keep column pruning and true size statistics.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matinee.storage.filesystem import OwnedFolder

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one, which is deleted on exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_folder = OwnedFolder(
        spark, f"{tempfile.gettempdir()}/matinee-{uuid.uuid4().hex}", private=True
    )
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/matinee-{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a directory that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    folder = OwnedFolder(spark, new_scratch_path(spark, "scratch"))
    folder.remove_at_exit()
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def materialize(df: DataFrame, folder: OwnedFolder | None = None) -> DataFrame:
    """Write ``df`` to an empty scratch directory (a new one by default) and read it back."""
    spark = df.sparkSession
    path = (folder or scratch_folder(spark)).path
    df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, folder: OwnedFolder | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect table-level aggregate metrics in the same pass."""
    observation = Observation()
    stored_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items())),
        folder,
    )
    return stored_df, observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running jobs."""
    folders: list[OwnedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def iterate_until_converged(
    initial_df: DataFrame, step: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Apply ``step`` repeatedly until it returns ``None``, and return the last materialized DataFrame.

    An iteration's intermediate data is deleted as soon as its result is materialized, to keep disk usage bounded.
    """
    folder = scratch_folder(initial_df.sparkSession)
    df = materialize(initial_df, folder)
    while True:
        next_folder = scratch_folder(initial_df.sparkSession)
        with scratch_scope():
            next_df = step(df)
            if next_df is None:
                next_folder.remove()
                return df
            df = materialize(next_df, next_folder)
        folder.remove()
        folder = next_folder
