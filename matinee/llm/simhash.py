"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint blocks, so
only those that share a block are compared. Oversized buckets are split recursively by applying the
same principle to the remaining bits. This preserves every pair within the distance threshold and
keeps bucket sizes bounded, regardless of the size of the corpus or of a near-duplicate cluster.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from matinee.llm.arrays import run_starts, align_batches_to_groups
from matinee.llm.text import apply_text_udf
from matinee.operators.components import connected_components
from matinee.operators.lookup import LookupTable
from matinee.storage.scratch import materialize, materialize_and_measure

_BITS = 64
_BUCKET_KEYS = ["mask", "bits"]
_EDGE_SCHEMA = "one bigint, other bigint"
_SHINGLES_PER_BATCH = 65_535
_EDGES_PER_TASK = 1_000_000


def fingerprint(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute a text's 64-bit SimHash as a bigint: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each
    time. A text with fewer than ``shingle_words`` words is one shingle, and null or blank text returns 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(data, shingle_words, seed)
            for data in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return apply_text_udf(compute_fingerprints, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Compute the ``fingerprint`` and ``component_id`` of each document (``doc_id``, ``text``).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labelled with its smallest id. ``max_bucket_size`` only affects performance.
    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the smallest fingerprint.
    """
    fingerprints = materialize(
        docs.filter(col("doc_id").isNotNull())
        .select(
            col("doc_id").cast("bigint"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance, max_bucket_size)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 2048
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with one ``fingerprint`` row per ``doc_id``."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(
        _build_similarity_edges(nodes, max_distance, max_bucket_size)
    )
    labels = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return LookupTable(labels, ["fingerprint"]).join(fingerprints)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group of near duplicates, choosing the smallest id and preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    rows = docs.select("doc_id", struct("*").alias("row"))
    canonical_rows = rows.join(
        groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    return (
        canonical_rows.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    bit_scores = np.zeros(_BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        set_bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_scores += 2 * set_bit_counts.astype(np.int64) - len(hash_batch)
    return int.from_bytes(np.packbits(bit_scores > 0).tobytes(), "little", signed=True)


def _build_similarity_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build spanning forests of the similarity graph, preserving connectivity without emitting every matching pair."""
    verified_edges = (
        _buckets(nodes, max_distance, max_bucket_size)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(partial(_verify_buckets, max_distance=max_distance), _EDGE_SCHEMA)
    )
    edges, metrics = materialize_and_measure(verified_edges, links=count("*"))
    # Merging the per-bucket forests within each partition saves most connected-components iterations.
    return edges.coalesce(
        max(1, math.ceil(metrics["links"] / _EDGES_PER_TASK))
    ).mapInArrow(_merge_forests, _EDGE_SCHEMA)


def _buckets(nodes: DataFrame, max_distance: int, max_bucket_size: int) -> DataFrame:
    """Replicate nodes into size-bounded buckets so that every pair within ``max_distance`` shares a bucket."""
    pending, masks, finalized_dfs = (
        nodes.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        map_entries = ", ".join(
            f"{mask}L, array({_extended_masks_sql(mask, max_distance + 1)})"
            for mask in masks
        )
        bucketed = pending.withColumn(
            "mask", explode(expr(f"map({map_entries})[mask]"))
        )
        bucketed = bucketed.withColumn("bits", expr("fingerprint & mask"))
        can_split = bit_count("mask") < _BITS - max_distance
        oversized = (
            bucketed.groupBy(*_BUCKET_KEYS)
            .count()
            .filter((col("count") > max_bucket_size) & can_split)
        )
        oversized_lookup = LookupTable(
            oversized.select(*_BUCKET_KEYS), _BUCKET_KEYS, masks=collect_set("mask")
        )
        masks = oversized_lookup.metrics["masks"]
        finalized_dfs.append(
            oversized_lookup.join(bucketed, "anti") if masks else bucketed
        )
        if masks:
            pending = materialize(
                oversized_lookup.join(bucketed, "semi").drop("bits").distinct()
            )
    return reduce(DataFrame.unionByName, finalized_dfs)


def _extended_masks_sql(mask: int, num_blocks: int) -> str:
    """Return SQL literals for the masks that each extend ``mask`` with one block of its unset bits."""
    unset_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    extended_masks = [
        mask | sum(1 << int(bit) for bit in block)
        for block in np.array_split(unset_bits, num_blocks)
    ]
    return ", ".join(f"{(value + 2**63) % 2**64 - 2**63}L" for value in extended_masks)


def _verify_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket by increasing row offset, vectorized across buckets, and yield forest edges."""
    for batch in align_batches_to_groups(batches, _BUCKET_KEYS):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        bucket_ids = np.append(
            np.cumsum(run_starts(*(batch[key].to_numpy() for key in _BUCKET_KEYS))), 0
        )
        rows = np.arange(len(batch))
        roots = np.arange(len(batch))
        offset = 1
        while len(rows := rows[bucket_ids[rows] == bucket_ids[rows + offset]]):
            matched_rows = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
                <= max_distance
            ]
            roots = _union_components(roots, matched_rows, matched_rows + offset)
            offset += 1
        yield _build_forest_edges(batch["node"].to_numpy(), roots)


def _merge_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        return _build_forest_edges(
            nodes, _union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        )

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["one"], batch["other"]]))
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_TASK:
            yield merge_edges(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield merge_edges(buffer)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find over the edges: attach larger roots to smaller ones, then apply path compression."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_forest_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )
