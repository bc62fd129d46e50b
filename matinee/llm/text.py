"""Text processing with Arrow and NumPy, in bounded blocks so that task memory is independent of partition size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from matinee.llm.arrays import (
    flatten_bytes,
    segment_ids,
    segment_sums,
    iter_bounded_slices,
)

BLOCK_BYTES = 4 << 20


def sanitise_text(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF to size-bounded blocks of whole texts. Nulls are treated as empty."""

    @arrow_udf(return_type)
    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        byte_lengths = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [
                func(texts[block])
                for block in iter_bounded_slices(byte_lengths, BLOCK_BYTES)
            ]
        )

    return apply_in_blocks(sanitise_text(text))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds about ``target_bytes`` bytes in each."""
    for batch in batches:
        for block in iter_bounded_slices(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[block]


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, collapse each run of non-alphanumeric characters to one space, and trim."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN]{2,}|[^\pL\pM\pN ]", " "
    )
    return pc.ascii_trim_whitespace(normalised)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the number of code points in each text."""
    data, _ = flatten_bytes(texts)
    return (
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded, so that each distinct word is processed only once.

    ``vocabulary`` holds the distinct words, ``codes`` the vocabulary index of every word in every text,
    and ``counts`` the number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.counts: np.ndarray = word_lists.value_lengths().fill_null(0).to_numpy()

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, given in vocabulary order, over the words of each text."""
        return segment_sums(word_values.take(self.codes, axis=0), self.counts)

    def distinct(
        self, vocab_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word code) pairs as two arrays, optionally filtered by ``vocab_mask``."""
        pairs = segment_ids(self.counts) << 32 | self.codes
        pairs = np.sort(pairs if vocab_mask is None else pairs[vocab_mask[self.codes]])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF
