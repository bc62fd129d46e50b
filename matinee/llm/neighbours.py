"""Approximate nearest neighbours by cosine similarity: a forest generates candidates, which are reranked exactly.

The forest is built from a sample, and every row is assigned to one leaf per tree. A query probes
leaves from the forest's priority queue and is shuffled to them. The probe count is tuned by running
a brute-force search on a sample of the queries and finding how many probes reach the target recall.
Clustered vectors need few probes, while unstructured ones need many.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from matinee.llm.arrays import (
    to_list_array,
    concat_ranges,
    run_starts,
    align_batches_to_groups,
)
from matinee.llm.forest import Forest
from matinee.llm.learning import bounded_sample
from matinee.llm.storage import low_disk_usage
from matinee.llm.vectors import pack_vectors, scaled_vectors, unit_vectors
from matinee.operators.skew import shuffle_partitions
from matinee.storage.scratch import (
    materialize,
    materialize_and_measure,
    scratch_folder,
    scratch_scope,
)

_SCORED_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_TILE_KEYS = ["leaf", "row_lane", "query_lane"]
_SAMPLED_PER_LEAF = 8
_PAIRS_PER_BATCH = 1 << 20
_VALUES_PER_BATCH = 1 << 21
# Well above the floating-point difference between a matrix product and a plain sum.
_ROUNDING_TOLERANCE = 1e-10


class _ScoredPairs(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """A forest, the materialized ``rows`` (``vec_id``, binary ``embedding``, ``leaves``), and row counts per leaf."""

    forest: Forest
    rows: DataFrame
    leaf_sizes: np.ndarray
    k: int


def nearest_neighbours(
    queries: DataFrame, vectors_df: DataFrame, k: int = 5, target_recall: float = 0.97
) -> DataFrame:
    """Index ``vectors_df`` and search it for ``queries``; see ``build_index`` and ``search``."""
    return search(build_index(vectors_df, k), queries, target_recall)


def build_index(
    vectors_df: DataFrame,
    k: int,
    num_trees: int = 8,
    leaf_size: int = 256,
    sample_rows: int = 32_768,
) -> VectorIndex:
    """Index rows of ``vec_id`` and ``embedding`` for top-``k`` search, training on at most ``sample_rows`` rows.

    Rows are dropped if their id is null, or their vector is null, zero, not of the most common
    dimension, or contains a null or non-finite value. Duplicate ids keep the vector whose bytes sort
    first. Identical vectors keep only their ``k + 1`` smallest ids, as no other could win a tie-break.
    """
    folder = scratch_folder(vectors_df.sparkSession)
    with scratch_scope(), low_disk_usage(vectors_df.sparkSession):
        dimensions_mode = mode("dimensions", deterministic=True)
        packed_df, metrics = materialize_and_measure(
            pack_vectors(vectors_df), dimensions=dimensions_mode
        )
        dimensions = metrics["dimensions"] or 1
        rank = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
        candidates_df = (
            _deduplicate_vectors(packed_df, dimensions)
            .withColumn("place", rank)
            .filter(col("place") <= k + 1)
        )
        stored_df, metrics = materialize_and_measure(
            candidates_df.drop("place"), size=count("*")
        )

        sample = unit_vectors(
            bounded_sample(stored_df, sample_rows, "vec_id").toArrow()["embedding"],
            dimensions,
        )
        num_leaves = min(metrics["size"] / leaf_size, len(sample) / _SAMPLED_PER_LEAF)
        forest = Forest.grow(
            sample, num_trees, math.ceil(math.log2(max(num_leaves, 1)))
        )

        @arrow_udf("array<int>")
        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                forest.leaves(unit_vectors(vectors, dimensions)).ravel(),
                np.full(len(vectors), num_trees),
            )

        indexed_df = materialize(
            stored_df.withColumn("leaves", assign_leaves("embedding")), folder
        )
    return VectorIndex(forest, indexed_df, _count_rows_per_leaf(indexed_df, forest), k)


def search(
    index: VectorIndex,
    queries: DataFrame,
    target_recall: float = 0.97,
    tuning_queries: int = 256,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return neighbours of queries (``vec_id``, ``embedding``) as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is double-precision cosine similarity, ties go to the smaller id, and a row with the query's
    own id is excluded. Each query gets ``k`` rows if that many exist. Invalid queries, as defined in
    ``build_index``, get none. A leaf with more than ``tile_rows`` rows or queries is split into tiles.
    """
    forest = index.forest
    leaf_sizes = index.leaf_sizes
    k = index.k
    dimensions = forest.normals.shape[2]
    queries = materialize(_deduplicate_vectors(pack_vectors(queries), dimensions))
    num_probes = _tune_probe_count(
        index,
        bounded_sample(queries, tuning_queries, "vec_id").toArrow(),
        target_recall,
    )

    @arrow_udf("array<int>")
    def select_leaves(vectors: pa.Array) -> pa.Array:
        # Each row appears once per tree, so this many entries guarantee k distinct rows besides the query's own.
        min_rows = (k + 1) * forest.trees
        searches = map(forest.search, unit_vectors(vectors, dimensions))
        return pa.array(
            [
                _select_probe_leaves(leaves, num_probes, leaf_sizes, min_rows)
                for leaves in searches
            ],
            pa.list_(pa.int32()),
        )

    # These stages are CPU-heavy per byte, so set the partition count explicitly to prevent size-based coalescing.
    num_partitions = shuffle_partitions(queries)
    probes_df = materialize(
        queries.repartition(num_partitions, "vec_id").withColumn(
            "leaves", select_leaves("embedding")
        )
    )
    # One row per leaf, so this table is bounded by the size of the forest.
    salt_counts_df = queries.sparkSession.createDataFrame(
        pa.table(
            {
                "leaf": np.arange(len(leaf_sizes), dtype=np.int32),
                "row_lanes": -(-leaf_sizes // tile_rows),
                "query_lanes": -(-_count_rows_per_leaf(probes_df, forest) // tile_rows),
            }
        )
    ).filter("row_lanes > 0 AND query_lanes > 0")
    scored_df = (
        _assign_tiles(probes_df, salt_counts_df, "query", "row")
        .union(_assign_tiles(index.rows, salt_counts_df, "row", "query"))
        .repartition(num_partitions, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "asks")
        .mapInArrow(
            partial(_rerank_tiles, dimensions=dimensions, k=k), _SCORED_PAIR_SCHEMA
        )
    )
    return _rank_top_k(scored_df, k)


def _deduplicate_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    return (
        df.filter(col("dimensions") == dimensions)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _count_rows_per_leaf(df: DataFrame, forest: Forest) -> np.ndarray:
    counts = (
        df.select(explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    sizes = np.zeros(forest.trees * forest.width, np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _tune_probe_count(
    index: VectorIndex, sample: pa.Table, target_recall: float
) -> int:
    """Return the number of leaves the sampled queries must probe to reach the target recall."""
    forest = index.forest
    dimensions = index.forest.normals.shape[2]
    exact_search = partial(
        _brute_force_search, queries=sample, dimensions=dimensions, k=index.k
    )
    ground_truth_df = _rank_top_k(
        index.rows.select("vec_id", "embedding").mapInArrow(
            exact_search, _SCORED_PAIR_SCHEMA
        ),
        index.k,
    )
    neighbour_leaves: dict[int, list[set[int]]] = {}
    for query_id, leaves in (
        index.rows.join(broadcast(ground_truth_df), "vec_id")
        .select("query_id", "leaves")
        .collect()
    ):
        neighbour_leaves.setdefault(query_id, []).append(set(leaves))

    probe_counts = []
    for query_id, query in zip(
        sample["vec_id"].to_pylist(), unit_vectors(sample["embedding"], dimensions)
    ):
        missing = neighbour_leaves.get(query_id, [])
        for num_probes, leaf in enumerate(forest.search(query), start=1):
            probe_counts += [num_probes for leaves in missing if leaf in leaves]
            missing = [leaves for leaves in missing if leaf not in leaves]
            if not missing:
                break
    return max(
        forest.trees,
        int(np.quantile(probe_counts or [0], target_recall, method="higher")),
    )


def _brute_force_search(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    return _accumulate_top_k(
        (
            pairs
            for batch in batches
            for pairs in _score_top_candidates(queries, batch, dimensions, k)
        ),
        k,
    )


def _rerank_tiles(
    batches: Iterable[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Score each tile's queries against its indexed rows, which must be sorted before the queries."""

    def iter_candidates() -> Iterator[_ScoredPairs]:
        for batch in align_batches_to_groups(batches, _TILE_KEYS):
            starts = np.flatnonzero(
                run_starts(*(batch[key].to_numpy() for key in _TILE_KEYS))
            )
            for start, stop in pairwise([*starts, len(batch)]):
                query_start = start + batch["asks"][start:stop].false_count
                yield from _score_top_candidates(
                    batch[query_start:stop], batch[start:query_start], dimensions, k
                )

    return _accumulate_top_k(iter_candidates(), k)


def _accumulate_top_k(
    candidates: Iterable[_ScoredPairs], k: int
) -> Iterator[pa.RecordBatch]:
    """Keep each query's top ``k`` across a task's tiles, so that task output does not grow with the probe count."""
    buffer, size = [], 0
    for pairs in candidates:
        buffer.append(pairs)
        size += len(pairs.score)
        if size > _PAIRS_PER_BATCH:
            buffer = [_merge_top_k(buffer, k)]
            if (size := len(buffer[0].score)) > _PAIRS_PER_BATCH // 2:
                yield pa.record_batch(buffer.pop()._asdict())
                size = 0
    if buffer:
        yield pa.record_batch(_merge_top_k(buffer, k)._asdict())


def _merge_top_k(candidates: list[_ScoredPairs], k: int) -> _ScoredPairs:
    query_ids, row_ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((row_ids, -scores, query_ids))
    order = order[run_starts(query_ids[order], row_ids[order])]
    _, counts = np.unique(query_ids[order], return_counts=True)
    top_k = order[concat_ranges(np.zeros_like(counts), counts) < k]
    return _ScoredPairs(query_ids[top_k], row_ids[top_k], scores[top_k])


def _select_probe_leaves(
    leaves: Iterator[int], num_probes: int, leaf_sizes: np.ndarray, min_rows: int
) -> list[int]:
    """Select the first ``num_probes`` leaves, adding more until they contain at least ``min_rows`` rows."""
    selected, row_count = [], 0
    for leaf in leaves:
        selected.append(leaf)
        row_count += leaf_sizes[leaf]
        if len(selected) >= num_probes and row_count >= min_rows:
            break
    return selected


def _assign_tiles(
    df: DataFrame, salt_counts_df: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Per leaf, hash each vector to one salt bucket of ``side`` and replicate it to every ``other_side`` bucket."""
    return (
        df.select("vec_id", "embedding", explode("leaves").alias("leaf"))
        .join(broadcast(salt_counts_df), "leaf")
        .withColumn(f"{side}_lane", pmod(xxhash64("vec_id"), col(f"{side}_lanes")))
        .withColumn(
            f"{other_side}_lane",
            explode(sequence(lit(0), col(f"{other_side}_lanes") - 1)),
        )
        .select(*_TILE_KEYS, lit(side == "query").alias("asks"), "vec_id", "embedding")
    )


def _score_top_candidates(
    queries: pa.Table | pa.RecordBatch, rows: pa.RecordBatch, dimensions: int, k: int
) -> Iterator[_ScoredPairs]:
    """Yield each query's top ``k`` rows, including ties, selected by a matrix product and then rescored per pair.

    Rescoring gives a pair exactly the same score in every tile, and equal vectors equal scores, as tie-breaking requires.
    """
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_vecs, row_vecs = (
        scaled_vectors(side["embedding"], dimensions) for side in (queries, rows)
    )
    query_norms, row_norms = (
        np.sqrt((side * side).sum(axis=1)) for side in (query_vecs, row_vecs)
    )
    num_blocks = math.ceil(len(query_vecs) * len(row_vecs) / _PAIRS_PER_BATCH)
    for block in (
        np.array_split(np.arange(len(query_vecs)), num_blocks) if num_blocks else []
    ):
        approx_scores = (
            query_vecs[block] @ row_vecs.T / np.outer(query_norms[block], row_norms)
        )
        approx_scores[query_ids[block, None] == row_ids] = -np.inf
        kth = max(len(row_vecs) - k, 0)
        query_idx, row_idx = np.nonzero(
            approx_scores
            > np.partition(approx_scores, kth, axis=1)[:, kth, None]
            - _ROUNDING_TOLERANCE
        )
        query_idx = block[query_idx]
        chunks = np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * dimensions // _VALUES_PER_BATCH + 1,
        )
        dot_products = np.concatenate(
            [
                (query_vecs[query_idx[chunk]] * row_vecs[row_idx[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        yield _ScoredPairs(
            query_ids[query_idx],
            row_ids[row_idx],
            dot_products / (query_norms[query_idx] * row_norms[row_idx]),
        )


def _rank_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct rows per query. Spark applies the limit in each task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        scored_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )
