"""Exact substring deduplication: remove long repeated passages, keeping the first occurrence (Lee et al., 2022).

The suffix index finds anchors that share a prefix with another anchor. Only their windows can be
duplicates, so only their *segments*, the bytes covered by an anchor's consecutive windows, are shuffled
and compared byte for byte. Hashes select anchors and partition rows; they never decide a match.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    make_valid_utf8,
    percentile_approx,
    sequence,
    struct,
    substring,
    xxhash64,
)

from matinee.llm.arrays import (
    to_binary_array,
    sliding_uint64_view,
    first_occurrences,
    flatten_bytes,
    to_list_array,
    segment_ids,
    concat_ranges,
    run_starts,
    iter_bounded_slices,
    substrings,
    align_batches_to_groups,
)
from matinee.llm.storage import low_disk_usage, write_sorted
from matinee.llm.suffix_index import SuffixSampler, SuffixIndex
from matinee.llm.text import rebatch_by_bytes
from matinee.operators.skew import hot_keys, key_hash, shuffle_partitions
from matinee.storage.scratch import materialize, scratch_folder, scratch_scope

_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_BYTES_PER_BATCH = 1 << 20
_WINDOW_BYTES_PER_BATCH = 16 << 20


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 100, batches: int = 4
) -> DataFrame:
    """Remove from ``docs`` (``doc_id``, ``text``) every ``min_length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same text. Substrings may
    overlap, never cross documents, and are matched against the original input. Documents are indexed in
    ``batches`` id ranges, which affects execution but not the result.

    Returns ``doc_id``, the text's UTF-8 length ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end``), the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD for any split
    character. Null text is treated as empty. Rows with a null id are dropped, and rows that share an id
    are deduplicated, keeping the text that sorts last in byte order.
    """
    spark = docs.sparkSession
    n_buckets = shuffle_partitions(docs)
    contents = (
        docs.filter(col("doc_id").isNotNull())
        .select(
            col("doc_id").cast("bigint"),
            coalesce("text", lit("")).cast("binary").alias("content"),
        )
        .groupBy("doc_id")
        .agg(F.max("content").alias("content"))
    )
    with low_disk_usage(spark):
        corpus = write_sorted(contents, scratch_folder(spark).path, "doc_id", n_buckets)
        spans_folder = scratch_folder(spark)
        with scratch_scope():
            repeated_spans = find_repeated_spans(
                corpus, _index_and_match(corpus, min_length, batches), min_length
            )
            spans = write_sorted(repeated_spans, spans_folder.path, "doc_id", n_buckets)
    cleaned = corpus.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove_spans, _CLEANED_SCHEMA
    )
    return cleaned.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def find_repeated_spans(
    corpus: DataFrame, matches: DataFrame, min_length: int
) -> DataFrame:
    """Return ``doc_id`` and the possibly overlapping ``spans`` to remove, given the ``matches`` of a ``SuffixIndex``.

    ``corpus`` (``doc_id``, ``content``) must hold every indexed document. Batches may have been indexed in any order.
    """
    segments = materialize(
        corpus.join(matches.hint("shuffle_hash"), "doc_id").mapInArrow(
            partial(_extract_matched_segments, sampling=SuffixSampler(min_length)),
            f"{_SPAN_SCHEMA}, route bigint, content binary",
        )
    )
    shuffled_duplicates = (
        _split_hot_keys(segments.filter(col("route").isNotNull()), min_length)
        .repartition("route")
        .sortWithinPartitions("route", "doc_id", "start")
        .mapInArrow(
            partial(_find_duplicate_windows, min_length=min_length), _SPAN_SCHEMA
        )
    )
    local_duplicates = segments.filter(col("route").isNull()).select(
        "doc_id", "start", "end"
    )
    spans = collect_list(struct("start", "end")).alias("spans")
    return (
        shuffled_duplicates.union(local_duplicates)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(spans)
    )


def _index_and_match(corpus: DataFrame, min_length: int, batches: int) -> DataFrame:
    """Build a temporary index and persist its matches. The index is deleted to free disk before segments are written."""
    spark = corpus.sparkSession
    n_buckets = shuffle_partitions(corpus)
    matches_folder = scratch_folder(spark)
    with scratch_scope():
        index = SuffixIndex(spark, scratch_folder(spark).path, n_buckets, min_length)
        for batch in _split_by_id_range(corpus, batches):
            index.add(batch)
        return write_sorted(index.matches(), matches_folder.path, "doc_id", n_buckets)


def _split_by_id_range(corpus: DataFrame, n_ranges: int) -> Iterator[DataFrame]:
    quantiles = [
        percentile_approx("doc_id", i / n_ranges, 1000) for i in range(1, n_ranges)
    ]
    remaining_df = corpus
    for upper_bound in sorted(
        set(corpus.agg(*quantiles, F.max("doc_id")).first()) - {None}
    ):
        yield remaining_df.filter(col("doc_id") <= upper_bound)
        remaining_df = corpus.filter(col("doc_id") > upper_bound)


def _split_hot_keys(segments: DataFrame, min_length: int) -> DataFrame:
    """Explode segments with a hot ``route`` key into individual windows, each keyed by a hash of its own bytes.

    This avoids skew from short, common lines, where one anchor appears in many different contexts.
    """
    is_hot = key_hash(["route"]).isin(hot_hashes := list(hot_keys(segments, ["route"])))
    unsplit_df = segments.select("doc_id", "start", "content", "route")
    if not hot_hashes:
        return unsplit_df
    windows = (
        unsplit_df.filter(is_hot)
        .withColumn("skip", explode(sequence(lit(0), F.length("content") - min_length)))
        .select(
            "doc_id",
            expr("start + skip"),
            substring("content", col("skip") + 1, min_length).alias("bytes"),
        )
    )
    return unsplit_df.filter(~is_hot).union(
        windows.withColumn("route", xxhash64("bytes"))
    )


def _extract_matched_segments(
    batches: Iterable[pa.RecordBatch], sampling: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    """Yield matched segments with their shuffle key, ``route``.

    Duplicates within a batch are resolved map-side and get a null ``route``.
    """
    for batch in batches:
        batch = batch.sort_by("doc_id")
        data, offsets = flatten_bytes(batch["content"])
        match_mask = np.zeros(len(data), bool)
        range_starts, range_extents = (
            column.to_numpy() for column in batch["anchors"].flatten().flatten()
        )
        range_starts = range_starts + offsets[batch["anchors"].value_parent_indices()]
        for chunk in iter_bounded_slices(range_extents + 1, _BYTES_PER_BATCH):
            match_mask[concat_ranges(range_starts[chunk], range_extents[chunk] + 1)] = (
                True
            )
        for anchors in sampling.anchors(data, offsets):
            is_matched = match_mask[offsets[anchors.row] + anchors.position]
            if not is_matched.any():
                continue
            rows, positions, starts, window_counts = (
                column[is_matched] for column in anchors
            )
            doc_ids, lengths = (
                batch["doc_id"].to_numpy()[rows],
                window_counts + sampling.min_length - 1,
            )
            contents = pa.concat_arrays(
                [
                    to_binary_array(
                        data[
                            concat_ranges(
                                offsets[rows[chunk]] + starts[chunk], lengths[chunk]
                            )
                        ],
                        lengths[chunk],
                    )
                    for chunk in iter_bounded_slices(lengths, _BYTES_PER_BATCH)
                ]
            )
            shuffle_keys = _hash_sampled_bytes(
                data, offsets[rows] + positions, sampling.depth
            )
            is_first, _ = first_occurrences(contents)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "end": starts + lengths,
                    "route": shuffle_keys,
                    "content": contents,
                }
            ).filter(is_first)
            local_duplicates = _merge_spans(
                doc_ids[~is_first], starts[~is_first], lengths[~is_first]
            )
            local_duplicates = local_duplicates.append_column(
                "route", pa.nulls(len(local_duplicates), pa.int64())
            )
            yield local_duplicates.append_column(
                "content", pa.nulls(len(local_duplicates), pa.binary())
            )


def _find_duplicate_windows(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows, excluding first occurrences.

    Identical windows must share a ``route`` and arrive in corpus order.
    """
    for batch in align_batches_to_groups(batches, ["route"]):
        doc_ids = batch["doc_id"].to_numpy()
        starts = batch["start"].to_numpy()
        data, offsets = flatten_bytes(batch["content"])
        lengths = np.diff(offsets)
        is_first, _ = first_occurrences(batch["content"])
        yield _build_span_batch(
            doc_ids[~is_first], starts[~is_first], (starts + lengths)[~is_first]
        )

        group_ids = np.cumsum(run_starts(batch["route"].to_numpy()))
        has_multiple_segments = np.bincount(group_ids, is_first)[group_ids] > 1
        window_counts = np.where(
            is_first & has_multiple_segments, lengths - min_length + 1, 0
        )
        rows = segment_ids(window_counts)
        window_starts = concat_ranges(offsets[:-1], window_counts)
        is_duplicate = np.zeros(len(window_starts), bool)
        n_passes = len(window_starts) * min_length // _WINDOW_BYTES_PER_BATCH + 1
        pass_ids = (
            _hash_sampled_bytes(data, window_starts, min_length) >> 32
        ) % n_passes
        for pass_id in range(n_passes):
            indices = np.flatnonzero(pass_ids == pass_id)
            is_duplicate[indices] = ~first_occurrences(
                substrings(data, window_starts[indices], min_length)
            )[0]

        rows = rows[is_duplicate]
        window_starts = window_starts[is_duplicate]
        merged = _merge_spans(
            rows, starts[rows] + window_starts - offsets[rows], min_length
        )
        yield merged.set_column(0, "doc_id", batch["doc_id"].take(merged["doc_id"]))


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "content"):
        data, offsets = flatten_bytes(batch["content"])
        rows = segment_ids(batch["spans"].value_lengths().fill_null(0).to_numpy())
        starts, ends = (
            column.to_numpy() for column in batch["spans"].flatten().flatten()
        )
        order = np.lexsort((starts, rows))
        merged = _merge_spans(rows[order], starts[order], (ends - starts)[order])
        rows, starts, ends = (column.to_numpy() for column in merged.columns)

        boundaries = np.column_stack([starts, ends]) + offsets[rows, None]
        run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        removed_bytes = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, np.bincount(rows, minlength=len(batch))),
                "kept": to_binary_array(
                    data[keep_mask], np.diff(offsets) - removed_bytes
                ),
            }
        )


def _hash_sampled_bytes(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the first, middle and last eight bytes of each substring."""
    words = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (0, (length - 8) // 2, length - 8):
        hashes = (hashes ^ hashes >> 29 ^ words[starts + offset]) * np.uint64(
            0xBF58476D1CE4E5B9
        )
    return hashes.view(np.int64)


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans. The input must be grouped by document and sorted by start within each."""
    doc_offsets = np.cumsum(run_starts(doc_ids)) << 32
    max_ends = np.maximum.accumulate(doc_offsets + starts + lengths)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (doc_offsets + starts)[1:] > max_ends[:-1]
    return _build_span_batch(
        doc_ids[is_span_start],
        starts[is_span_start],
        (max_ends - doc_offsets)[np.roll(is_span_start, -1)],
    )


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": doc_ids, "start": starts, "end": ends})
