"""Tests for benchmark decontamination, using injected copies and a reference edit distance implementation."""

import random
import re

import numpy as np
import pyarrow as pa

from matinee.llm.cgk import EditHasher, substring_distance
from matinee.llm.decontamination import BenchmarkIndex, drop_contaminated, find_leaks
from matinee.llm.queries import benchmark_leaks
from tests.llm.support import make_documents_df, make_df, generate_text, stored


def items(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def item(seed, num_words):
    return generate_text(f"item {seed}", num_words).lower().replace(".", "")


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for pos in sorted(rng.sample(range(len(text)), num_edits), reverse=True):
        chars[pos] = rng.choice(
            ["q", "q" + text[pos], "" if text[pos - 1 : pos + 2] != " a " else "q"]
        )
    return "".join(chars)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_bit_vector_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(500):
        pattern, text = (
            "".join(rng.choices("abé", k=rng.randrange(90))) for _ in range(2)
        )
        assert substring_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


def test_embedding_maps_single_deletion_to_small_hamming_distance():
    text = item(0, 60)
    strings = [text[:200], text[:20] + text[21:201], item(1, 60)[:200]]
    symbols = np.frombuffer("".join(strings).encode(), np.uint8)
    embeddings = EditHasher(100, 200, seed=0).embed(
        symbols, np.array([0, 200, 400]), 200
    )
    edited_dist, unrelated_dist = (
        np.median((embeddings[:, :, 0] != embeddings[:, :, i]).mean(axis=0))
        for i in (1, 2)
    )
    assert edited_dist < 0.05 and unrelated_dist > 0.8


def test_meets_target_recall_at_max_edit_distance():
    rng = random.Random(0)
    texts = [item(n, 12 + n) for n in range(60)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(60), "text": texts}), 0.05, 0.95, 32
    )
    near_duplicates = [
        apply_random_edits(texts[n % 60], len(texts[n % 60]) // 20, rng)
        for n in range(240)
    ]
    over_threshold = [apply_random_edits(text, len(text) // 6, rng) for text in texts]
    docs = [
        f"{generate_text(n, 40)} {snippet} {generate_text(n + 500, 40)}"
        for n, snippet in enumerate(near_duplicates + over_threshold + [""] * 100)
    ]
    leaks = [
        (doc_idx, index.ids[item_idx], edits)
        for doc_idx, item_idx, edits in index.leaks(pa.array(docs))
    ]
    assert index.recall >= 0.95 and len(leaks) >= 0.95 * len(near_duplicates)
    assert all(
        doc_idx < 240 and item_id == doc_idx % 60 for doc_idx, item_id, _ in leaks
    )
    for doc_idx, item_id, edits in leaks[:15]:
        assert edits == reference_edit_distance(
            texts[item_id], docs[doc_idx].lower().replace(".", "")
        )


def test_handles_edge_cases_with_sharded_benchmark_index(spark):
    typical_item = item(1, 30)
    long_item = item(2, 600)
    cjk_item = "".join(chr(0x4E00 + 37 * n) for n in range(60))
    benchmark = [
        (1, typical_item),
        (1, typical_item),
        (2, long_item),
        (3, cjk_item),
        (4, None),
        (5, ""),
        (6, "the"),
        (None, item(3, 30)),
    ]
    rows = [
        (1, typical_item),
        (2, generate_text(2) + " " + ",\n".join(typical_item.upper().split()) + "!"),
        (3, f"{generate_text(3, 200_000)} glued{typical_item}glued"),
        (
            4,
            generate_text(4)
            + " "
            + apply_random_edits(long_item, 20, random.Random(0)),
        ),
        (5, long_item[: len(long_item) // 2]),
        (6, f"前言{cjk_item}后记"),
        (7, typical_item[:90]),
        (8, typical_item[90:]),
        (9, None),
        (10, ""),
        (None, item(3, 30)),
    ]
    leaks = find_leaks(
        make_documents_df(spark, [*rows, rows[0]]),
        items(spark, benchmark),
        index_characters=1500,
    ).collect()
    actual = sorted(
        ((row.doc_id, row.item_id, row.edits > 0) for row in leaks), key=str
    )
    stopword_doc_ids = [
        doc_id
        for doc_id, text in [*rows, rows[0]]
        if re.search(r"(?i)\bthe\b", text or "")
    ]
    expected = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (3, 1, 0),
        (4, 2, 1),
        (6, 3, 0),
        (None, None, 0),
    ]
    assert actual == sorted(
        expected + [(doc_id, 6, 0) for doc_id in stopword_doc_ids], key=str
    )

    docs_df = make_documents_df(spark, rows)
    clean_df = drop_contaminated(
        docs_df, items(spark, [entry for entry in benchmark if entry != (6, "the")])
    )
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [5, 7, 8, 9, 10]
    clean_df = drop_contaminated(docs_df, items(spark, benchmark))
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        {5, 7, 8, 9, 10} - set(stopword_doc_ids)
    )


def test_detects_short_items_and_copies_with_deleted_words_by_default(spark):
    typical_item = item(1, 30)
    benchmark = [(1, typical_item), (2, "Who wrote Koriba?"), (3, "谁写的"), (4, "?!")]
    rows = [
        (
            1,
            f"{generate_text(1)} {typical_item[:80]}{typical_item[80 + len(typical_item) // 12 :]} {generate_text(2)}",
        ),
        (2, "Who wrote Koriba?"),
        (3, f"{generate_text(3)} WHO wrote, koriba! {generate_text(4)}"),
        (4, "who wrote koribata, and bawho wrote koriba"),
        (5, "前言谁写的后记"),
        (6, "who wrote kor"),
        (7, "iba"),
    ]
    leaks = find_leaks(
        make_documents_df(spark, rows), items(spark, benchmark)
    ).collect()
    assert sorted(map(tuple, leaks)) == [
        (1, 1, len(typical_item) // 12),
        (2, 2, 0),
        (3, 2, 0),
        (5, 3, 0),
    ]


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), items(spark, [(1, item(1, 30))])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, [(1, generate_text(1)), (2, None)]),
            items(spark, []),
        ).collect()
        == []
    )


def test_leak_report_matches_reference_on_sample_corpus(spark, sample_folder):
    benchmark = {
        entry["item_id"]: entry["text"].upper()
        for entry in stored(sample_folder, "benchmark")
    }
    expected = {
        doc["doc_id"]: ",".join(
            str(item_id)
            for item_id, text in benchmark.items()
            if text in doc["text"].upper()
        )
        for doc in stored(sample_folder, "documents")
    }
    report = benchmark_leaks(spark, sample_folder).collect()
    assert {row.doc_id: row["items"] for row in report} == expected and any(
        expected.values()
    )
    assert all(row.contaminated == (row.n_items > 0) for row in report)


def test_bounded_distance_is_exact_within_bound_and_exits_early():
    rng = random.Random(2)
    for _ in range(500):
        pattern, text = (
            "".join(rng.choices("abé", k=rng.randrange(1, size))) for size in (20, 40)
        )
        max_edits = rng.randrange(8)
        assert substring_distance(pattern, text, max_edits) == min(
            reference_edit_distance(pattern, text), max_edits + 1
        )

    remaining_chars = iter("b" * 120)

    class TrackedString(str):
        def __iter__(self):
            return remaining_chars

    assert substring_distance("a" * 100, TrackedString("b" * 120), 10) == 11
    assert len(list(remaining_chars)) > 80


def test_embedding_matches_reference_walk_including_past_end_of_input():
    symbols = np.random.default_rng(3).integers(256, size=90).astype(np.uint8)
    starts = np.array([0, 7, 85])
    hasher = EditHasher(3, 40, seed=0)
    embeddings = hasher.embed(symbols, starts, 40)
    for repetition, window in np.ndindex(embeddings.shape[1:]):
        pos = int(starts[window])
        for symbol, (factor, shift) in zip(
            embeddings[:, repetition, window],
            hasher._coins[:, :, repetition, 0].tolist(),
        ):
            assert symbol == symbols[min(pos, len(symbols) - 1)]
            pos += (int(symbol) * factor + shift) >> 15 & 1
