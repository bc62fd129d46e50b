"""Tests for SimHash fingerprints and grouping, using a reference implementation and an all-pairs comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from matinee.llm.queries import near_duplicates
from matinee.llm.simhash import (
    _buckets,
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import (
    make_documents_df,
    make_df,
    in_small_pieces,
    generate_text,
    stored,
    values,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def make_clustered_fingerprints():
    """Generate a dense cluster of fingerprints, a long chain of neighbors, exact duplicates and random outliers."""
    rng = random.Random(0)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [flip_bits(2**64 - 1, rng.randint(1, 5)) for _ in range(500)] + [
        12345
    ] * 300
    for _ in range(150):
        fingerprints.append(flip_bits(fingerprints[-1], rng.choice([3] * 9 + [4])))
    fingerprints += [rng.getrandbits(64) for _ in range(100)]
    rng.shuffle(fingerprints)
    return fingerprints


def create_fingerprint_df(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return make_df(
        spark, enumerate(signed), doc_id=pa.int64(), fingerprint=pa.int64()
    ).select("doc_id", "fingerprint")


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one TWO",
        "É é\xa0x\x1cy\x0bz w",
        "a b c d",
        "a a a a a b",
        generate_text(0, 70_000),
    ]
    assert [
        value % 2**64 for value in values(spark, texts, fingerprint("text"))
    ] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(("distance", "max_bucket"), [(3, 2048), (3, 100), (1, 2048)])
def test_groups_match_all_pairs_reference(spark, distance, max_bucket):
    fingerprints = make_clustered_fingerprints()
    with in_small_pieces(spark):
        groups = sorted(
            group_fingerprints(
                create_fingerprint_df(spark, fingerprints), distance, max_bucket
            ).collect()
        )
    assert [row.component_id for row in groups] == reference_connected_components(
        fingerprints, distance
    )


def test_buckets_do_not_exceed_max_size(spark):
    nodes_df = create_fingerprint_df(
        spark, list(set(make_clustered_fingerprints()))
    ).withColumnRenamed("doc_id", "node")
    assert (
        max(
            row["count"]
            for row in _buckets(nodes_df, 3, 100)
            .groupBy("mask", "bits")
            .count()
            .collect()
        )
        <= 100
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (9, text + " more"),
        (4, generate_text(2)),
        (4, generate_text(2)),
        (7, None),
        (8, " "),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, generate_text(3))])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == [
        rows[1],
        rows[3],
        rows[5],
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_near_duplicates_report_matches_reference_on_small_corpus(spark, small_folder):
    docs = sorted(
        (doc["doc_id"], plain_fingerprint(doc["text"]))
        for doc in stored(small_folder, "documents")
    )
    components = reference_connected_components([value for _, value in docs], 3)
    expected = [
        (doc_id, f"{value:016x}", docs[root_index][0])
        for (doc_id, value), root_index in zip(docs, components)
    ]
    assert (
        sorted(map(tuple, near_duplicates(spark, small_folder).collect())) == expected
    )
