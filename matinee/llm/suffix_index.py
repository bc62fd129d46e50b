"""An incremental index of sparse suffix arrays, maintained with the logarithmic method (Bentley and Saxe, 1980).

For each window of ``min_length`` bytes, the index stores one suffix, its *anchor*, selected from the
window's content alone (a minimizer; Grabowski and Raniszewski, 2015). Identical windows therefore have
anchors with the same prefix, while only about one byte in 35 needs an entry.

A suffix array is a table of anchors, sorted within hash buckets by their first ``depth`` bytes.
Each new batch gets its own array, which is sort-merge joined with each level, bucket by bucket and
without a shuffle, and then becomes a level. Levels with the same number of batches are merged, so
``n`` batches occupy about log2(n) levels and each entry is rewritten about log2(n) times.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from matinee.llm.arrays import (
    sliding_uint64_view,
    first_occurrences,
    flatten_bytes,
    concat_ranges,
    run_starts,
    substrings,
)
from matinee.llm.storage import read_sorted, low_disk_usage, write_sorted
from matinee.storage.filesystem import OwnedFolder, list_child_names, is_write_complete
from matinee.storage.tables import write_parquet

# A pointer references a document's anchors from position ``anchor`` to ``anchor + reach``.
_POINTER_COLUMNS = ["doc_id", "anchor", "reach"]
_MATCH_SCHEMA = "doc_id bigint, anchor int, reach int"
_LEVEL_SCHEMA = f"prefix binary, {_MATCH_SCHEMA}, leads boolean"
_FOLDER_PATTERN = re.compile(
    r"(level|matches)-(\d+)-(\d+)-(length-\d+-buckets-\d+)-\w+"
)

_POSITION_BITS = 20
_WINDOWS_PER_BATCH = 1 << 15
_ANCHORS_PER_BATCH = 1 << 18


class Anchors(NamedTuple):
    """Anchors at ``position`` in text ``row``, each covering ``windows`` consecutive windows starting at ``first``."""

    row: np.ndarray
    position: np.ndarray
    first: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class SuffixSampler:
    """Minimizer-based suffix sampler that guarantees every match of ``min_length`` bytes is detected."""

    min_length: int

    def __post_init__(self) -> None:
        if not 8 <= self.min_length <= 100_000:
            raise ValueError("min_length must be from 8 to 100,000 bytes.")

    @property
    def depth(self) -> int:
        """Length in bytes of the prefix used as the suffix sort key."""
        return min(32, max(8, self.min_length // 2))

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Anchors]:
        """Yield the anchors of concatenated texts in batches of bounded size."""
        buffer, num_anchors = [], 0
        batch_starts = range(0, len(data) - self.min_length + 1, _WINDOWS_PER_BATCH)
        for start in batch_starts:
            buffer.append(self._runs(data, offsets, start))
            num_anchors += buffer[-1].shape[1]
            if num_anchors >= _ANCHORS_PER_BATCH or (
                num_anchors and start == batch_starts[-1]
            ):
                positions, first_windows, window_counts = np.hstack(buffer)
                rows = np.searchsorted(offsets, first_windows, side="right") - 1
                yield Anchors(
                    rows,
                    positions - offsets[rows],
                    first_windows - offsets[rows],
                    window_counts,
                )
                buffer, num_anchors = [], 0

    def _runs(self, data: np.ndarray, offsets: np.ndarray, start: int) -> np.ndarray:
        """Run-length encode the anchors of one batch of windows.

        A window's anchor is the leftmost minimum-hash position among those with at least ``depth`` bytes left in it.
        """
        num_windows = min(_WINDOWS_PER_BATCH, len(data) - self.min_length + 1 - start)
        num_candidates = self.min_length - self.depth + 1
        hashes = sliding_uint64_view(data)[
            start : start + num_windows + num_candidates - 1
        ] * np.uint64(0x9E3779B97F4A7C15)
        hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        span = 1
        while step := min(span, num_candidates - span):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        anchors = (hashes & (1 << _POSITION_BITS) - 1).astype(np.int32)

        text_ends = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [start + 1, start + num_windows + self.min_length]
                    )
                )
            ]
            - start
        )
        invalid_starts = np.clip(text_ends - self.min_length + 1, 0, num_windows)
        anchors[
            concat_ranges(
                invalid_starts, np.minimum(text_ends, num_windows) - invalid_starts
            )
        ] = -1
        run_offsets = np.flatnonzero(run_starts(anchors))
        runs = np.stack(
            [
                anchors[run_offsets].astype(np.int64) + start,
                run_offsets + start,
                np.diff(run_offsets, append=num_windows),
            ]
        )
        return runs[:, anchors[run_offsets] >= 0]


class _Level(NamedTuple):
    """One suffix per distinct prefix for a range of batches. ``folder`` is set only if this run wrote the level."""

    batches: range
    suffixes: DataFrame
    folder: OwnedFolder | None


class SuffixIndex:
    """A suffix index stored under ``root``, which may contain batches from earlier runs.

    A batch is committed once its matches are written, so an interrupted ``add`` can be retried.
    Levels superseded by a merge are deleted if this instance wrote them; those from earlier runs are only skipped.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int, min_length: int = 100
    ):
        self._sampling = SuffixSampler(min_length)
        self._spark = spark
        self._root = root
        self._buckets = buckets
        self._settings = f"length-{min_length}-buckets-{buckets}"
        self._match_paths = [path for _, path in self._stored("matches")]
        self._levels: list[_Level] = []
        committed_ids = {path.rsplit("-", 1)[1] for path in self._match_paths}
        for batches, path in sorted(
            self._stored("level"), key=lambda level: (level[0].start, -level[0].stop)
        ):
            if batches.start == sum(self.level_sizes) and (
                len(batches) > 1 or path.rsplit("-", 1)[1] in committed_ids
            ):
                suffixes = read_sorted(
                    spark, path, _LEVEL_SCHEMA, "prefix", buckets
                ).filter("leads")
                self._levels.append(_Level(batches, suffixes, None))

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first. Merges are deferred until the next batch is added."""
        return [len(level.batches) for level in self._levels]

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents (a new bigint ``doc_id`` and binary ``content``) and record their matches."""
        batches = range(len(self._match_paths), len(self._match_paths) + 1)
        attempt_id = uuid.uuid4().hex
        with low_disk_usage(self._spark):
            self._merge_equal_levels()
            folder = OwnedFolder(self._spark, self._path("level", batches, attempt_id))
            suffix_array = write_sorted(
                self._suffix_array(docs), folder.path, "prefix", self._buckets
            )
            suffixes = suffix_array.filter("leads")
            match_dfs = [suffix_array.filter("matched").select(*_POINTER_COLUMNS)]
            match_dfs += [
                _join_on_prefix(suffixes, level.suffixes) for level in self._levels
            ]
            path = self._path("matches", batches, attempt_id)
            write_parquet(reduce(DataFrame.union, match_dfs), path, "error")
        self._match_paths.append(path)
        self._levels.append(_Level(batches, suffixes, folder))

    def matches(self) -> DataFrame:
        """Return the ranges of ``anchors`` sharing a prefix with another anchor, per ``doc_id``. Ranges may repeat."""
        if self._match_paths:
            pointers = self._spark.read.schema(_MATCH_SCHEMA).parquet(
                *self._match_paths
            )
        else:
            pointers = self._spark.createDataFrame([], _MATCH_SCHEMA)
        by_document = pointers.repartition(self._buckets, "doc_id").groupBy("doc_id")
        return by_document.agg(collect_list(struct("anchor", "reach")).alias("anchors"))

    def _suffix_array(self, docs: DataFrame) -> DataFrame:
        """Build a batch's suffix array. ``matched`` flags duplicate prefixes and ``leads`` the first row per prefix."""
        suffixes = docs.select("doc_id", "content").mapInArrow(
            partial(_sample_suffixes, sampling=self._sampling),
            f"{_LEVEL_SCHEMA}, matched boolean",
        )
        # Key duplicates found during sampling by their own pointer, so a frequent prefix does not skew a bucket.
        pointer_key = concat(
            lit(b"\xff"), concat_ws(":", *_POINTER_COLUMNS).cast("binary")
        )
        prefix_window = Window.partitionBy("prefix").orderBy(desc("leads"))
        has_prev, has_next = (
            offset_fn("leads").over(prefix_window).isNotNull()
            for offset_fn in (lag, lead)
        )
        return (
            suffixes.withColumn("prefix", coalesce("prefix", pointer_key))
            .repartition(self._buckets, "prefix")
            .withColumns(
                {
                    "matched": col("matched") | has_prev | has_next,
                    "leads": col("leads") & ~has_prev,
                }
            )
        )

    def _merge_equal_levels(self) -> None:
        while len(self._levels) > 1 and self.level_sizes[-1] == self.level_sizes[-2]:
            older, newer = self._levels[-2:]
            joined = older.suffixes.alias("old").join(
                newer.suffixes.alias("new").hint("merge"), "prefix", "full"
            )
            merged = joined.select(
                "prefix",
                *(
                    coalesce(f"old.{name}", f"new.{name}").alias(name)
                    for name in [*_POINTER_COLUMNS, "leads"]
                ),
            )
            batches = range(older.batches.start, newer.batches.stop)
            folder = OwnedFolder(
                self._spark, self._path("level", batches, uuid.uuid4().hex)
            )
            self._levels[-2:] = [
                _Level(
                    batches,
                    write_sorted(merged, folder.path, "prefix", self._buckets),
                    folder,
                )
            ]
            for level in (older, newer):
                if level.folder:
                    level.folder.remove()

    def _path(self, kind: str, batches: range, attempt_id: str) -> str:
        return f"{self._root}/{kind}-{batches.start}-{batches.stop}-{self._settings}-{attempt_id}"

    def _stored(self, kind: str) -> Iterator[tuple[range, str]]:
        for match in filter(
            None,
            map(_FOLDER_PATTERN.fullmatch, list_child_names(self._spark, self._root)),
        ):
            if match[4] != self._settings:
                raise ValueError(
                    f"The index in {self._root} was built with {match[4]}, not {self._settings}."
                )
            if match[1] == kind and is_write_complete(
                self._spark, f"{self._root}/{match[0]}"
            ):
                yield range(int(match[2]), int(match[3])), f"{self._root}/{match[0]}"


def _join_on_prefix(new_suffixes: DataFrame, old_suffixes: DataFrame) -> DataFrame:
    """Join two suffix arrays on prefix and return the pointers from both sides. Prefixes are unique on each side."""
    joined = new_suffixes.alias("new").join(
        old_suffixes.alias("old").hint("merge"), "prefix"
    )
    pointers = [
        struct(*(f"{side}.{name}" for name in _POINTER_COLUMNS))
        for side in ("new", "old")
    ]
    return joined.select(inline(array(*pointers)))


def _sample_suffixes(
    batches: Iterable[pa.RecordBatch], sampling: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    """Emit a row for each prefix's first occurrence in an anchor batch, and a null-prefix row per run of duplicates."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["content"])
        for anchors in sampling.anchors(data, offsets):
            prefixes = substrings(
                data, offsets[anchors.row] + anchors.position, sampling.depth
            )
            is_first, occurrences = first_occurrences(prefixes)
            is_run_start = is_first | run_starts(anchors.row, is_first)
            positions = anchors.position.astype(np.int32)
            yield pa.record_batch(
                {
                    "prefix": pc.if_else(is_first, prefixes, None).filter(is_run_start),
                    "doc_id": batch["doc_id"].take(anchors.row[is_run_start]),
                    "anchor": positions[is_run_start],
                    "reach": positions[np.roll(is_run_start, -1)]
                    - positions[is_run_start],
                    "leads": is_first[is_run_start],
                    "matched": occurrences[is_run_start] > 1,
                }
            )
