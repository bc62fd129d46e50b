"""Tests for nearest-neighbour search with a random-projection forest, compared against brute-force search."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from matinee.definitions import load_definition
from matinee.llm.forest import Forest
from matinee.llm.neighbours import (
    _tune_probe_count,
    build_index,
    nearest_neighbours,
    search,
)
from matinee.llm.queries import similar_embeddings
from matinee.llm.vectors import pack_vectors
from tests.llm.support import make_df


def make_vectors_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def test_forest_search_yields_query_leaves_first_then_all_others():
    sample = np.random.default_rng(0).standard_normal((500, 8))
    forest = Forest.grow(sample[1:], trees=3, depth=4)
    leaf_order = list(forest.search(sample[0]))
    assert sorted(leaf_order[:3]) == forest.leaves(sample[:1])[0].tolist()
    assert sorted(leaf_order) == list(range(3 * 16))
    assert np.bincount(forest.leaves(sample).ravel()).max() <= 34


def test_clustered_vectors_need_few_probes_and_recall_holds_for_untuned_queries(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((60, 16))[
        rng.integers(60, size=6000)
    ] + 0.3 * rng.standard_normal((6000, 16))
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    index = build_index(vectors_df, k=5, leaf_size=100, sample_rows=1000)
    actual = search(index, queries_df, tuning_queries=60, tile_rows=80).collect()

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = unit_vectors[::10] @ unit_vectors.T
    expected = {
        (10 * i, vec_id)
        for i, ranked_ids in enumerate(np.argsort(-similarities))
        for vec_id in ranked_ids[1:6]
    }
    assert len(actual) == len(expected) and index.leaf_sizes.sum() == 8 * 6000
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert all(
        abs(row.score - similarities[row.query_id // 10, row.vec_id]) < 1e-12
        for row in actual
    )
    assert (
        _tune_probe_count(index, pack_vectors(queries_df).limit(60).toArrow(), 0.97)
        < len(index.leaf_sizes) / 20
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    duplicates = [(n, [3.0, 4.0]) for n in range(100, 400)]
    invalid = [
        None,
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [],
        [3.0, 4.0, 5.0],
    ]
    rows = [
        *duplicates,
        *enumerate(invalid),
        (None, [3.0, 4.0]),
        (50, [1e300, 0.0]),
        (60, [1e-300, 0.0]),
        duplicates[0],
    ]
    vectors_df = make_vectors_df(spark, rows)
    actual = nearest_neighbours(
        vectors_df.filter("vec_id IN (0, 1, 2, 3, 4, 5, 6, 50, 101, 399)"),
        vectors_df,
        k=3,
    ).collect()
    assert sorted(map(tuple, actual)) == [
        *[
            (50, 1, 60, 1.0),
            (50, 2, 100, pytest.approx(0.6)),
            (50, 3, 101, pytest.approx(0.6)),
        ],
        *[(101, 1, 100, 1.0), (101, 2, 102, 1.0), (101, 3, 103, 1.0)],
        *[(399, 1, 100, 1.0), (399, 2, 101, 1.0), (399, 3, 102, 1.0)],
    ]


def test_float32_vectors_pack_losslessly_and_support_float64_queries(spark):
    points = np.float32([[0.1, 0.7], [3e38, -1e38], [1e-40, 0.0]])
    rows = [*enumerate(points.tolist()), (3, [None, 1.0]), (4, [-0.0, 0.0]), (5, [])]
    float32_df = make_df(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    assert sorted(pack_vectors(float32_df).collect()) == [
        (n, 2, point.tobytes()) for n, point in enumerate(points)
    ]
    actual = sorted(
        nearest_neighbours(
            make_vectors_df(spark, [(9, [0.6, 0.8])]), float32_df
        ).collect()
    )
    similarities = points @ [0.6, 0.8] / np.linalg.norm(points.astype(float), axis=1)
    assert [row[2:] for row in actual] == [
        (n, pytest.approx(similarities[n], abs=1e-15)) for n in (0, 2, 1)
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [1.0]), (2, [-2.0])], [(1, 1, 2, -1.0), (2, 1, 1, -1.0)])],
)
def test_handles_fewer_than_k_vectors(spark, rows, expected):
    vectors_df = make_vectors_df(spark, rows)
    assert (
        sorted(map(tuple, nearest_neighbours(vectors_df, vectors_df).collect()))
        == expected
    )


def test_recall_on_large_corpus(spark, large_folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{large_folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        exact_neighbours = conn.sql(
            load_definition("exact_nearest_neighbours")
        ).fetchall()
    expected = {
        (query_id, vec_id): score for query_id, _, vec_id, score in exact_neighbours
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in similar_embeddings(spark, large_folder).collect()
    }
    matched_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.9 * len(expected)
    assert all(abs(actual[pair] - expected[pair]) < 1e-12 for pair in matched_pairs)
