"""Pack documents into training sequences in space-filling curve order, so that adjacent documents are similar.

Each document's hashed token counts are projected to a few dimensions and mapped to a Hilbert curve
index. The documents are range-partitioned and sorted by that key, concatenated, and split at
sequence boundaries. Only the final sequence can be partially filled.
"""

from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    when,
    xxhash64,
)

from matinee.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from matinee.llm.learning import sigmoid
from matinee.llm.storage import low_disk_usage
from matinee.llm.text import sanitise_text, rebatch_by_bytes
from matinee.llm.tokens import Encoder
from matinee.operators.ordering import with_running_totals
from matinee.storage.scratch import materialize

_HASH_BITS = 14
_DIMENSIONS = 4
_BITS_PER_DIMENSION = 10
_TIE_BITS = 63 - _DIMENSIONS * _BITS_PER_DIMENSION
# Larger batches encode more efficiently because more of their words repeat.
_TEXT_BYTES_PER_BATCH = 40 << 20
_ENCODED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
_PIECE_SCHEMA = (
    "doc_id bigint, curve_key bigint, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Split documents (``doc_id``, ``text``) into pieces that fill sequences of ``sequence_length`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A piece
    holds ``length`` tokens from position ``start``, as little-endian 32-bit ``ids``, and is placed at
    ``offset`` in sequence ``sequence_id``. ``curve_key`` is the document's Hilbert curve index.

    Null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and null ids.
    Duplicates share a curve key and end up adjacent, ordered by a hash of ``doc_id``, so deduplicate first.
    The tokenizer file is only read on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = np.dtype(
        "<u2" if max(Encoder(definition).highest_id, end_id) < 2**16 else "<u4"
    )
    encoded_df = docs.select(
        col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    ).mapInArrow(
        partial(
            _encode_documents, definition=definition, end_id=end_id, id_type=id_type
        ),
        _ENCODED_SCHEMA,
    )
    with low_disk_usage(docs.sparkSession):
        stored_df = materialize(encoded_df.withColumn("place", _unique_sort_key()))
    return (
        with_running_totals(stored_df, [], "place", ["doc_tokens"])
        .select("doc_id", "curve_key", "doc_tokens", "doc_tokens_before", "ids")
        .mapInArrow(
            partial(_cut, sequence_length=sequence_length, id_type=id_type),
            _PIECE_SCHEMA,
        )
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``ids`` and the pieces' start ``offsets``.

    A short sequence is padded to ``sequence_length``, unless its own length is a power of two.
    """
    num_tokens = F.sum("length")
    padded_length = when(bit_count(num_tokens) == 1, num_tokens).otherwise(
        sequence_length
    )
    token_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return pieces_df.groupBy("sequence_id").agg(
        rpad(
            token_ids,
            (4 * padded_length).cast("int"),
            lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
        sort_array(collect_list("offset")).alias("offsets"),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each grid cell (one per row), with ``bits`` bits per axis (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each output bit is the parity of the input bits so far.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _unique_sort_key() -> Column:
    """Combine the curve key, a ``doc_id`` hash (so range partitioning can split hot keys) and a unique row id."""
    salted_key = shiftleft("curve_key", _TIE_BITS) + pmod(
        xxhash64("doc_id"), lit(1 << _TIE_BITS)
    )
    return (
        salted_key.cast("decimal(19, 0)") * lit(Decimal(2**63))
        + monotonically_increasing_id()
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    encoder = None
    projection = np.random.default_rng(0).standard_normal(
        (_DIMENSIONS, 1 << _HASH_BITS)
    )
    for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        encoder = encoder or Encoder(definition)
        for row_slice, token_ids, lengths in encoder.encode(batch["text"]):
            ids_with_eos = np.insert(
                token_ids, lengths_to_offsets(lengths)[1:], end_id
            ).astype(id_type)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "curve_key": _compute_curve_keys(token_ids, lengths, projection),
                    "doc_tokens": lengths.astype(np.int64) + 1,
                    "ids": to_binary_array(ids_with_eos, lengths + 1),
                }
            )


def _compute_curve_keys(
    token_ids: np.ndarray, lengths: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Compute each document's Hilbert key from a unit vector: the square roots of its relative bucket frequencies."""
    buckets = token_ids * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS
    entries, counts = np.unique(
        segment_ids(lengths) << _HASH_BITS | buckets, return_counts=True
    )
    doc_indices, buckets = entries >> _HASH_BITS, entries & (1 << _HASH_BITS) - 1
    weights = np.sqrt(counts / lengths[doc_indices])
    buckets_per_doc = np.bincount(doc_indices, minlength=len(lengths))
    points = np.column_stack(
        [segment_sums(axis[buckets] * weights, buckets_per_doc) for axis in projection]
    )
    # Coordinates are roughly standard normal. This sigmoid approximates their CDF, spreading them evenly over the grid.
    cells = sigmoid(1.7 * points) * ((1 << _BITS_PER_DIMENSION) - 1)
    return hilbert_keys(np.rint(cells), _BITS_PER_DIMENSION)


def _cut(
    batches: Iterable[pa.RecordBatch], sequence_length: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "ids"):
        doc_starts = batch["doc_tokens_before"].to_numpy()
        doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
        piece_counts = (
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        doc_indices, sequence_ids = segment_ids(piece_counts), concat_ranges(
            doc_starts // sequence_length, piece_counts
        )
        piece_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices)
                    for name in ("doc_id", "curve_key", "doc_tokens")
                },
                "start": piece_starts - doc_starts[doc_indices],
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "ids": to_binary_array(
                    flatten_bytes(batch["ids"])[0].view(id_type).astype("<u4"), lengths
                ),
            }
        )
