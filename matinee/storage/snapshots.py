"""Versioned tables that remain readable during full or per-bucket overwrites."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, get, lit, pmod, xxhash64

from matinee.storage.filesystem import list_child_names, create_marker
from matinee.storage.tables import write_parquet

_NUM_SLOTS = 3
_VERSION_MARKER_PREFIX = "_version_"
_BUCKETS_PER_PARTITION = 4
NO_BATCH = -1


class _Version(NamedTuple):
    number: int
    batch: int


class SnapshotTable:
    """A table stored in rotating Parquet directories. The highest version marker identifies the current snapshot.

    Each write overwrites the oldest directory, then commits by creating its marker. Partial writes
    are never visible, a new version can be derived from the current one, and storage stays bounded
    across restarts. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().number > 0

    def has_batch(self, batch: int) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        return self._current().batch >= batch

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        if not (version := self._current().number):
            raise FileNotFoundError(
                f"No complete version of {self.path} has been written yet."
            )
        return self.spark.read.parquet(self._folder(version))

    def replace(self, df: DataFrame, batch: int = NO_BATCH) -> None:
        """Write ``df`` and commit it as the next version."""
        version = self._current().number + 1
        write_parquet(df, self._folder(version), "overwrite")
        create_marker(
            self.spark,
            f"{self._folder(version)}/{_VERSION_MARKER_PREFIX}{version}_{batch}",
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot-{version % _NUM_SLOTS}"

    def _current(self) -> _Version:
        names = [
            name
            for slot in range(_NUM_SLOTS)
            for name in list_child_names(self.spark, self._folder(slot))
        ]
        markers = [
            name.removeprefix(_VERSION_MARKER_PREFIX).split("_")
            for name in names
            if name.startswith(_VERSION_MARKER_PREFIX)
        ]
        return max(
            (_Version(*map(int, fields)) for fields in markers),
            default=_Version(0, NO_BATCH),
        )


class KeyedTable:
    """A table hash-bucketed by key, so operations on a few keys read and write only the affected buckets.

    Each bucket alternates between two partition directories. A small snapshot table acts as the
    manifest of active partitions, so all buckets in a write commit atomically. The bucket count is
    derived from ``spark.sql.shuffle.partitions`` when the table is first written.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema: str
    ):
        self._spark = spark
        self._folder = f"{path}/rows"
        self._keys = keys
        self._schema = schema
        self._listing = SnapshotTable(spark, f"{path}/listing")
        # Bucket b alternates between partitions 2b and 2b + 1; None marks an empty bucket.
        self._parts: list[int | None]
        if self._listing.exists():
            self._parts = self._listing.read().first().parts
        else:
            self._parts = (
                [None]
                * _BUCKETS_PER_PARTITION
                * int(spark.conf.get("spark.sql.shuffle.partitions"))
            )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._listing.exists()

    def has_batch(self, batch: int) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        return self._listing.has_batch(batch)

    def bucket(self) -> Column:
        """Return an expression that hashes the key columns to a bucket ID."""
        return pmod(xxhash64(*self._keys), lit(len(self._parts))).cast("int")

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default)."""
        parts = (
            self._parts
            if buckets is None
            else [self._parts[bucket] for bucket in buckets]
        )
        paths = [f"{self._folder}/part={part}" for part in parts if part is not None]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(
        self, df: DataFrame, buckets: Iterable[int] | None = None, batch: int = NO_BATCH
    ) -> None:
        """Overwrite the given buckets (all by default) with ``df``, whose rows must hash to those buckets."""
        staging_parts = [
            2 * bucket if part is None else part ^ 1
            for bucket, part in enumerate(self._parts)
        ]
        observation = Observation()
        (
            df.withColumn(
                "part",
                get(
                    expr(f"array({', '.join(map(str, staging_parts))})"), self.bucket()
                ),
            )
            .hint("rebalance", "part")
            .observe(observation, collect_set("part").alias("parts"))
            .write.partitionBy("part")
            .save(
                self._folder,
                "parquet",
                mode="overwrite",
                partitionOverwriteMode="dynamic",
            )
        )
        parts = list(self._parts)
        written_parts = set(observation.get["parts"])
        for bucket in range(len(parts)) if buckets is None else buckets:
            parts[bucket] = (
                staging_parts[bucket]
                if staging_parts[bucket] in written_parts
                else None
            )
        manifest = pa.table({"parts": pa.array([parts], pa.list_(pa.int32()))})
        self._listing.replace(self._spark.createDataFrame(manifest), batch)
        self._parts = parts
