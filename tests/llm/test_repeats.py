"""Tests for repeated span removal and the suffix index, using a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from matinee.llm import repeats
from matinee.llm.queries import repeated_passages
from matinee.llm.repeats import remove_repeated_spans, find_repeated_spans
from matinee.llm.suffix_index import SuffixIndex, _join_on_prefix
from tests.llm.support import make_documents_df, in_small_pieces, generate_text, stored
from tests.support import get_physical_plan


def remove_repeats_brute_force(rows, length):
    """Map each document ID to its removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [run.span() for run in re.finditer(b"\1+", removed)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
    return result


def run_repeat_removal(spark, rows, **options):
    result = remove_repeated_spans(make_documents_df(spark, rows), **options).collect()
    assert len(result) == len({row.doc_id for row in result})
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    }


def make_overlapping_texts(count):
    """Generate (doc_id, text) rows with shared substrings of varying length, multi-byte characters and periodic runs."""
    rng, texts = random.Random(0), ["é€" * 40]
    for n in range(count):
        parts = []
        for _ in range(rng.randrange(5)):
            source = rng.choice(texts)
            parts += [
                source[rng.randrange(len(source) + 1) :][: rng.randrange(90)],
                generate_text(rng.random(), n % 7) + "ñ",
            ]
        texts.append("".join(parts))
    return list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


@pytest.mark.parametrize(("length", "batches"), [(9, 1), (40, 5)])
def test_repeat_removal_matches_brute_force(spark, length, batches):
    rows = make_overlapping_texts(150)
    with in_small_pieces(spark):
        assert run_repeat_removal(
            spark, rows, min_length=length, batches=batches
        ) == remove_repeats_brute_force(rows, length)


def test_handles_boundary_lengths_and_edge_case_rows(spark):
    text = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    rows = [
        (1, text),
        (2, f"#{text[:99]}#"),
        (3, f"%{text[5:105]}%"),
        (4, text[150:210]),
        (5, text[210:270]),
    ]
    rows += [
        (6, "a" * 300_000),
        (7, None),
        (8, ""),
        (9, long_text + long_text[1000:2000]),
        (10, long_text),
        (11, "z"),
    ]
    actual = run_repeat_removal(
        spark, [*rows, rows[0], (11, "b"), (None, text)], batches=2
    )
    assert actual == remove_repeats_brute_force(rows, 100)
    assert [actual[n][0] for n in (1, 2, 3, 4, 5, 6)] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [(1, 300_000)],
    ]


def test_handles_hot_keys_from_shared_boilerplate(spark, monkeypatch):
    detected_keys = []
    original_hot_keys = repeats.hot_keys
    monkeypatch.setattr(
        repeats,
        "hot_keys",
        lambda *args: detected_keys.extend(keys := original_hot_keys(*args)) or keys,
    )
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{rng.randrange(3000):04} all rights are reserved {rng.randrange(3000):04}",
        )
        for n in range(6000)
    ]
    assert run_repeat_removal(
        spark, rows, min_length=30, batches=1
    ) == remove_repeats_brute_force(rows, 30)
    assert detected_keys


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(spark, []) == {}


def test_index_levels_merge_geometrically_and_persist_across_runs(spark, tmp_path):
    rows = list(enumerate(text for _, text in make_overlapping_texts(59)))
    corpus_df = make_documents_df(spark, rows).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    sizes = []
    for run in ([5, 4, 0], [1, 3, 2]):
        index = SuffixIndex(spark, str(tmp_path), buckets=2, min_length=40)
        for batch in run:
            index.add(
                corpus_df.filter(col("doc_id").between(10 * batch, 10 * batch + 9))
            )
            sizes.append(index.level_sizes)
    assert sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1]]

    def get_covered_offsets(spans_by_id):
        return {
            (doc_id, offset)
            for doc_id, spans in spans_by_id
            for span in spans
            for offset in range(*span)
        }

    expected = (
        (doc_id, spans)
        for doc_id, (spans, _) in remove_repeats_brute_force(rows, 40).items()
    )
    assert get_covered_offsets(
        find_repeated_spans(corpus_df, index.matches(), 40).collect()
    ) == get_covered_offsets(expected)
    plan = get_physical_plan(
        _join_on_prefix(index._levels[0].suffixes, index._levels[1].suffixes)
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, str(tmp_path), buckets=3, min_length=40)


def test_repeated_passages_report_matches_brute_force_on_small_corpus(
    spark, small_folder
):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(small_folder, "documents")]
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert sorted(map(tuple, repeated_passages(spark, small_folder).collect())) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in remove_repeats_brute_force(
            rows, 100
        ).items()
    ]
