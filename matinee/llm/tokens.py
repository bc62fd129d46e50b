"""Batch encoding of texts to token ids, using a tokenizer definition from the ``tokenizers`` library."""

import json
import string
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matinee.llm.arrays import lengths_to_offsets, concat_ranges, iter_bounded_slices
from matinee.llm.text import TokenizedTexts

# Normalizer and pre-tokenizer config of a tokenizer that lowercases words and drops the whitespace between them.
_WORD_LEVEL_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Letters that this config only lowercases, and punctuation that it splits off from a word.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("<", "")
_IDS_PER_BATCH = 1 << 19
_WORDS_PER_BATCH = 4096


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    If the tokenizer config guarantees that a word's ids are independent of its context, each
    distinct word is encoded only once, which is about ten times as fast.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.is_wordwise = all(
            config[step] == value
            for step, value in _WORD_LEVEL_TOKENIZER_CONFIG.items()
        ) and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> Iterable[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode texts in batches, yielding each batch's slice, concatenated token ids and token count per text."""
        if not self.is_wordwise:
            for batch_slice in iter_bounded_slices(
                pc.binary_length(texts).to_numpy(), _IDS_PER_BATCH
            ):
                yield batch_slice, *_flatten_lists(
                    [self._ids(text) for text in texts[batch_slice].to_pylist()]
                )
            return
        words = TokenizedTexts(texts)
        word_ids, word_lengths = self._encode_words(words.vocabulary)
        word_offsets = lengths_to_offsets(word_lengths)
        text_offsets = lengths_to_offsets(words.counts)
        lengths = words.sums(word_lengths).astype(np.int64)
        for batch_slice in iter_bounded_slices(lengths, _IDS_PER_BATCH):
            codes = words.codes[
                text_offsets[batch_slice.start] : text_offsets[batch_slice.stop]
            ]
            yield batch_slice, word_ids[
                concat_ranges(word_offsets[codes], word_lengths[codes])
            ], lengths[batch_slice]

    def _encode_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the vocabulary, tokenizing the shared stem of ``Word``, ``word`` and ``word,`` only once."""
        stems = pc.utf8_rtrim(vocabulary, _PUNCTUATION)
        split_words = pc.binary_join_element_wise(
            pc.utf8_lower(stems),
            pc.utf8_ltrim(vocabulary, _LETTERS),
            pa.scalar(" ", vocabulary.type),
        )
        parts = TokenizedTexts(
            pc.if_else(_has_only_letters(stems), split_words, vocabulary)
        )
        encoded = [
            self._encode_parts(parts.vocabulary[start : start + _WORDS_PER_BATCH])
            for start in range(0, len(parts.vocabulary) + 1, _WORDS_PER_BATCH)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded))
        return ids[
            concat_ranges(
                lengths_to_offsets(lengths)[parts.codes], lengths[parts.codes]
            )
        ], parts.sums(lengths).astype(np.int32)

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word parts. Letter-only parts are already lowercased, so they bypass the normalizer."""
        tokenize = self._tokenizer.model.tokenize
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str

        def encode_word(word: str) -> list[int]:
            return [
                token.id
                for token in tokenize(
                    word if word.isascii() else pre_tokenize(word)[0][0]
                )
            ]

        flagged_parts = zip(
            parts.to_pylist(), _has_only_letters(parts).to_numpy(zero_copy_only=False)
        )
        return _flatten_lists(
            [
                encode_word(part) if is_word else self._ids(part)
                for part, is_word in flagged_parts
            ]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _has_only_letters(words: pa.Array) -> pa.Array:
    return pc.equal(pc.utf8_ltrim(words, _LETTERS), "")


def _flatten_lists(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(
        map(len, lists), np.int32
    )
