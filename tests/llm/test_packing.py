"""Tests for sequence packing in Hilbert curve order, including an exact round trip of token ids."""

import os
import random
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matinee.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from matinee.llm.queries import packed_pieces
from matinee.llm.tokens import Encoder
from tests.llm.support import make_documents_df, in_small_pieces, generate_text, stored


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sort_and_check_contiguous(pieces, sequence_length):
    """Return pieces sorted by sequence and offset, asserting that they are contiguous and fit their sequences."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, is_wordwise):
    fragments = [*"aZÉéßÿÀİΣ.,'!<|>-_09 \n\t\x0b\x1c\xa0\u0301\u2028中🙂\0"]
    fragments += ["'s", "'LL", "The ", "<|endoftext|>", "ENDOFTEXT"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    blocks = encoder.encode(pa.array(texts))
    encoded = [
        part.tolist()
        for _, ids, lengths in blocks
        for part in np.split(ids, lengths.cumsum()[:-1])
    ]
    assert encoder.is_wordwise == is_wordwise
    assert encoded == expected_ids(texts, name)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packs_every_token_exactly_once(spark):
    rows = [(n, generate_text(n, n)) for n in range(40)] + [
        (n, "one and the same") for n in range(40, 90)
    ]
    rows += [
        (90, None),
        (91, ""),
        (None, "no id"),
        rows[5],
        (5, "same id"),
        (92, generate_text(0, 30_000)),
    ]
    with in_small_pieces(spark):
        pieces = pack_documents(
            make_documents_df(spark, rows),
            tokenizer_file(),
            end_id=70_000,
            sequence_length=100,
        )
        sorted_pieces = sort_and_check_contiguous(pieces.collect(), 100)
        sequences = sorted(
            assemble_sequences(pieces, pad_id=9, sequence_length=100).collect()
        )
    restored = []
    for piece in sorted_pieces:
        if piece.start == 0:
            restored.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (restored[-1][0], len(restored[-1][1]))
        restored[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected = [
        (doc_id, *ids, 70_000)
        for (doc_id, _), ids in zip(rows, expected_ids(text for _, text in rows))
    ]
    assert Counter((doc_id, *ids) for doc_id, ids in restored) == Counter(expected)

    tokens = [token for _, ids in restored for token in ids]
    assembled = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    ).tolist()
    assert (len(tokens) % 100).bit_count() > 1 and assembled == tokens + [9] * (
        -len(tokens) % 100
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces = pack_documents(
        make_documents_df(spark, [(1, "a b c")]), tokenizer_file(), end_id=2
    )
    assert len(assemble_sequences(pieces, pad_id=0).first().ids) == 4 * 4


def test_packing_groups_documents_by_topic(spark):
    topics = [generate_text(-topic, 30).split() for topic in range(1, 9)]
    rows = [
        (n, " ".join(random.Random(n).choices(topics[n % 8], k=150)))
        for n in range(400)
    ]
    pieces = sort_and_check_contiguous(
        pack_documents(
            make_documents_df(spark, rows), tokenizer_file(), end_id=2
        ).collect(),
        4096,
    )
    topic_ids = np.array([piece.doc_id % 8 for piece in pieces if piece.start == 0])
    assert (topic_ids[1:] == topic_ids[:-1]).mean() > 0.8


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_file(), end_id=2
        ).collect()
        == []
    )


def test_packing_report_matches_reference_on_small_corpus(spark, small_folder):
    docs = stored(small_folder, "documents")
    ids_by_doc = {
        doc["doc_id"]: [*token_ids, 2]
        for doc, token_ids in zip(docs, expected_ids(doc["text"] for doc in docs))
    }
    pieces = sort_and_check_contiguous(
        packed_pieces(spark, small_folder).collect(), 4096
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
