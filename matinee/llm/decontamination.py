"""Detect benchmark contamination in a corpus, including near-duplicates of benchmark items.

Documents and items are lowercased, and punctuation and whitespace are collapsed to single spaces.

1. Items are bucketed by length. A window of each length starts at every word of every document.
2. Each item is split into more n-grams than the allowed edits could alter. A window with too few
   aligned n-gram matches nearby cannot be close to any item, and is skipped. This step is only a
   prefilter and generates no candidate pairs.
3. The remaining windows are CGK-embedded and hashed by bit sampling, like the items. The number of
   repetitions is the smallest that reaches the target recall on items with simulated edits.
4. On a hash collision, the whole item is verified at that window using exact edit distance.

Items too short to distinguish fuzzy matches from chance are matched exactly, on word boundaries.
The benchmark index is sent to the executors, so document text is never shuffled.
"""

import logging
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from matinee.llm.cgk import MAX_REPETITIONS, EditHasher, substring_distance
from matinee.llm.grams import MAX_GRAM_LENGTH, NgramIndex
from matinee.llm.text import (
    code_points,
    normalise_texts,
    sanitise_text,
    rebatch_by_bytes,
)
from matinee.operators.lookup import LookupTable
from matinee.storage.scratch import materialize

_LEAK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "edits": pa.int32()}
)
# CGK walks rarely stay synchronized over long strings, so longer items are split into equal passages up to this length.
_MAX_WINDOW_LENGTH = 512
_SIZE_RATIO = 1.2
# At least this many n-grams of a passage stay intact under the allowed edits. Fewer would often align by chance.
_EXTRA_PIECES = 4
_WALKS_PER_BATCH = 1 << 14
_TRIALS = 512
_TEXT_BYTES_PER_BATCH = 1 << 20
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.1,
    target_recall: float = 0.95,
    min_item_length: int = 32,
    index_characters: int = 1_000_000,
) -> DataFrame:
    """Match documents (``doc_id``, ``text``) to the benchmark items (``item_id``, ``text``) that they contain.

    Returns ``doc_id``, ``item_id`` and ``edits``, the edit distance between the item and a substring of the
    document, which is at most ``max_edit_share`` of the item's length. Exact copies are always found, and
    recall at the maximum edit distance is about ``target_recall``. The benchmark is indexed in shards of
    about ``index_characters`` characters, and each shard requires one pass over the documents.

    Items shorter than ``min_item_length`` must match exactly and on word boundaries, so an item that is
    just a common word matches wherever that word occurs. Documents and items that are null or contain
    no words never match. Items are deduplicated, each document row is reported separately, and null
    IDs are preserved.
    """
    items_df = benchmark.select(
        col("item_id").cast("bigint"), sanitise_text("text").alias("text")
    ).distinct()
    texts_df = docs.select(
        col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    )
    num_shards = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 1) / index_characters
    )
    leak_dfs = []
    for shard in range(num_shards):
        shard_items = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        index = BenchmarkIndex(
            shard_items, max_edit_share, target_recall, min_item_length
        )
        leak_dfs.append(
            materialize(
                texts_df.mapInArrow(
                    partial(_find_leaks_in_batches, index=index),
                    from_arrow_schema(_LEAK_SCHEMA),
                )
            )
        )
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: float
) -> DataFrame:
    """Drop rows whose ``doc_id`` is contaminated, keeping all columns. ``kwargs`` are passed to ``find_leaks``."""
    contaminated_ids = LookupTable(
        find_leaks(docs, benchmark, **kwargs).select("doc_id").distinct(), ["doc_id"]
    )
    return contaminated_ids.join(
        docs.select("doc_id", struct("*").alias("row")), "anti"
    ).select("row.*")


@dataclass
class _PassageLengthBucket:
    """Passages of similar length, hashed over their first ``length`` symbols.

    ``keys`` holds the sorted hashes, and ``holders`` the passage index for each hash.
    """

    passages: np.ndarray
    length: int
    keys: np.ndarray | None = None
    holders: np.ndarray | None = None


class BenchmarkIndex:
    """An LSH index over a bounded table of items. ``recall`` is the fraction of simulated copies that it finds."""

    def __init__(
        self,
        items: pa.Table,
        max_edit_share: float,
        target_recall: float,
        min_item_length: int,
    ):
        if not 0 <= max_edit_share <= 0.15 or min_item_length < 16:
            raise ValueError(
                "max_edit_share must be from 0 to 0.15, and min_item_length at least 16."
            )
        items = items.sort_by([("text", "ascending"), ("item_id", "ascending")])
        texts = normalise_texts(items["text"].combine_chunks())
        is_nonempty = code_points(texts)[1] > 0
        self.ids = items["item_id"].filter(is_nonempty).to_pylist()
        self.texts = texts.filter(is_nonempty).to_pylist()
        self._share = max_edit_share

        self._symbols, item_starts = _symbols(texts.filter(is_nonempty))
        lengths = np.diff(item_starts)
        is_short = lengths < min_item_length
        widths = np.minimum(2 ** np.log2(lengths).astype(int), MAX_GRAM_LENGTH)
        by_width = {
            width: np.flatnonzero(is_short & (widths == width))
            for width in set(widths[is_short].tolist())
        }
        self._openings = [
            (NgramIndex(self._symbols, item_starts[indices], width), indices)
            for width, indices in by_width.items()
        ]

        self._items, self._skips, self._lengths = _split_into_passages(
            np.where(is_short, 0, lengths)
        )
        self._starts = item_starts[self._items] + self._skips
        widths = np.minimum(
            self._lengths // (self._allowed_edits(self._lengths) + _EXTRA_PIECES),
            MAX_GRAM_LENGTH,
        )
        self._pieces = [
            self._cut(np.flatnonzero(widths == width), width)
            for width in set(widths.tolist())
        ]
        bucket_ids = (np.log(self._lengths) / math.log(_SIZE_RATIO)).astype(int)
        self._sizes = [
            self._size(np.flatnonzero(bucket_ids == bucket_id))
            for bucket_id in np.unique(bucket_ids)
        ]

        repetitions, self.recall = self._repetitions_for(target_recall)
        self.hasher = EditHasher(repetitions, _MAX_WINDOW_LENGTH, seed=0)
        for bucket in self._sizes:
            keys = _hash_windows(
                self.hasher, self._symbols, self._starts[bucket.passages], bucket.length
            ).ravel()
            order = np.argsort(keys)
            bucket.keys, bucket.holders = (
                keys[order],
                np.tile(bucket.passages, repetitions)[order],
            )

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for each item found in a text."""
        texts = normalise_texts(texts)
        symbols, offsets = _symbols(texts)
        yield from (
            (row, item, 0)
            for row, item in sorted(self._short_items(texts, symbols, offsets))
        )
        candidates = defaultdict(set)
        for window_starts, passages in self._collisions(
            symbols, *self._windows(symbols, offsets)
        ):
            rows = np.searchsorted(offsets, window_starts, side="right") - 1
            match_starts = window_starts - offsets[rows] - self._skips[passages]
            for row, item, match_start in zip(
                rows.tolist(), self._items[passages].tolist(), match_starts.tolist()
            ):
                candidates[row, item].add(match_start)
        text_row, text = None, ""
        for (row, item), match_starts in sorted(candidates.items()):
            if row != text_row:
                text_row, text = row, texts[row].as_py()
            item_text = self.texts[item]
            max_edits = self._allowed_edits(len(item_text))
            spans = _merge_candidate_spans(
                sorted(match_starts),
                len(item_text),
                slack=2 * max_edits + MAX_GRAM_LENGTH,
            )
            edits = min(
                substring_distance(item_text, text[start:end], max_edits)
                for start, end in spans
            )
            if edits <= max_edits:
                yield row, item, edits

    def _allowed_edits(self, length: np.ndarray | int) -> np.ndarray:
        return np.int64(self._share * length + 1e-9)

    def _size(self, passages: np.ndarray) -> _PassageLengthBucket:
        return _PassageLengthBucket(passages, int(self._lengths[passages].min()))

    def _cut(
        self, passages: np.ndarray, width: int
    ) -> tuple[NgramIndex, np.ndarray, np.ndarray, np.ndarray]:
        """Split passages into non-overlapping n-grams and index them.

        Returns the index and, for each n-gram, its passage, its offset in that passage, and the minimum
        number of the passage's n-grams that stay intact in a near-duplicate.
        """
        counts = self._lengths[passages] // width
        passage_ids = passages[segment_ids(counts)]
        ngram_offsets = concat_ranges(np.zeros_like(counts), counts) * width
        min_intact = np.repeat(
            counts - self._allowed_edits(self._lengths[passages]), counts
        )
        return (
            NgramIndex(self._symbols, self._starts[passage_ids] + ngram_offsets, width),
            passage_ids,
            ngram_offsets,
            min_intact,
        )

    def _repetitions_for(self, target_recall: float) -> tuple[int, float]:
        """Return the fewest repetitions that reach the target on the longest (hardest) passages, and their recall."""
        if not self._sizes:
            return 1, 1.0
        rng = np.random.default_rng(1)
        hasher = EditHasher(MAX_REPETITIONS, _MAX_WINDOW_LENGTH, seed=0)
        length = self._sizes[-1].length
        sampled_passages = rng.choice(self._sizes[-1].passages, _TRIALS)
        originals, inverse = np.unique(sampled_passages, return_inverse=True)
        copies = [self._edited_copy(passage, rng) for passage in sampled_passages]
        copy_keys = _hash_windows(
            hasher,
            np.concatenate(copies),
            lengths_to_offsets(list(map(len, copies)))[:-1],
            length,
        )
        is_collision = (
            copy_keys
            == _hash_windows(hasher, self._symbols, self._starts[originals], length)[
                :, inverse
            ]
        )
        recalls = np.logical_or.accumulate(is_collision).mean(axis=1)
        repetitions = int(
            np.clip(np.searchsorted(recalls, target_recall) + 1, 8, MAX_REPETITIONS)
        )
        if recalls[-1] < target_recall:
            logging.getLogger(__name__).warning(
                "The longest items reach a recall of only %.2f.", recalls[-1]
            )
        return repetitions, float(recalls[repetitions - 1])

    def _edited_copy(self, passage: int, rng: np.random.Generator) -> np.ndarray:
        copy = self._symbols[self._starts[passage] :][: self._lengths[passage]].tolist()
        edits = self._allowed_edits(len(copy))
        positions = np.sort(rng.choice(len(copy), edits, replace=False))[::-1]
        for position, edit_type, symbol in zip(
            positions, rng.integers(3, size=edits), rng.choice(self._symbols, edits)
        ):
            copy[position : position + 1] = ([], [symbol], [symbol, copy[position]])[
                edit_type
            ]
        return np.array(copy, np.uint8)

    def _short_items(
        self, texts: pa.Array, symbols: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return (text index, item index) pairs for short items that match exactly, on word boundaries."""
        matches = set()
        strings = texts.to_pylist() if self._openings else []
        for prefix_index, items in self._openings:
            for positions, ngram_ids in prefix_index.hits(symbols):
                rows = np.searchsorted(offsets, positions, side="right") - 1
                for row, item, start in zip(
                    rows.tolist(),
                    items[ngram_ids].tolist(),
                    (positions - offsets[rows]).tolist(),
                ):
                    text, item_text = strings[row], self.texts[item]
                    if (
                        text.startswith(item_text, start)
                        and _is_word_boundary(text, start)
                        and _is_word_boundary(text, start + len(item_text))
                    ):
                        matches.add((row, item))
        return matches

    def _windows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of windows that pass the prefilter, and the largest length bucket each may match."""
        is_start = np.append(True, symbols == ord(" "))
        is_start[offsets] = True
        max_lengths = np.zeros(len(symbols), np.int64)
        for ngram_index, passage_ids, ngram_offsets, min_intact in self._pieces:
            for positions, ngram_ids in ngram_index.hits(
                symbols, overlap=2 * _MAX_WINDOW_LENGTH
            ):
                # The intact n-grams of a near-duplicate imply start offsets that differ by at most its edit count.
                starts = np.maximum(positions - ngram_offsets[ngram_ids], 0)
                keys = passage_ids[ngram_ids] << 32 | starts
                order = np.argsort(keys)
                keys = keys[order]
                starts = starts[order]
                ngram_ids = ngram_ids[order]
                lengths = self._lengths[passage_ids[ngram_ids]]
                last_idx = np.arange(len(keys)) + min_intact[ngram_ids] - 1
                max_edits = self._allowed_edits(lengths)
                aligned = np.flatnonzero(
                    (last_idx < len(keys))
                    & (keys.take(last_idx, mode="clip") - keys <= max_edits)
                )
                # Not every script separates words with spaces, so also start windows at these implied offsets.
                is_start[
                    starts[concat_ranges(aligned, min_intact[ngram_ids[aligned]])]
                ] = True
                span_lengths = 2 * max_edits[aligned] + 1
                nearby = np.clip(
                    concat_ranges(starts[aligned] - max_edits[aligned], span_lengths),
                    0,
                    len(symbols) - 1,
                )
                np.maximum.at(
                    max_lengths, nearby, np.repeat(lengths[aligned], span_lengths)
                )
        starts = np.flatnonzero(is_start[:-1] & (max_lengths > 0))
        starts = starts[np.argsort(max_lengths[starts], kind="stable")]
        return (
            starts,
            np.searchsorted(
                [bucket.length for bucket in self._sizes],
                max_lengths[starts],
                side="right",
            )
            - 1,
        )

    def _collisions(
        self, symbols: np.ndarray, starts: np.ndarray, max_buckets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window starts and the passages that share a hash with them. All length buckets reuse one embedding."""
        batch_size = _WALKS_PER_BATCH // self.hasher.repetitions
        for i in range(0, len(starts), batch_size):
            batch_starts = starts[i : i + batch_size]
            buckets = self._sizes[: max_buckets[i : i + batch_size].max() + 1]
            embeddings = self.hasher.embed(symbols, batch_starts, buckets[-1].length)
            for bucket in buckets:
                keys = self.hasher.keys(embeddings, bucket.length).ravel()
                lower_bounds = np.searchsorted(bucket.keys, keys)
                hits = np.flatnonzero(
                    bucket.keys.take(lower_bounds, mode="clip") == keys
                )
                counts = (
                    np.searchsorted(bucket.keys, keys[hits], side="right")
                    - lower_bounds[hits]
                )
                yield np.repeat(
                    batch_starts[hits % len(batch_starts)], counts
                ), bucket.holders[concat_ranges(lower_bounds[hits], counts)]


def _find_leaks_in_batches(
    batches: Iterable[pa.RecordBatch], index: BenchmarkIndex
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        leaks = [
            {
                "doc_id": batch["doc_id"][row].as_py(),
                "item_id": index.ids[item],
                "edits": edits,
            }
            for row, item, edits in index.leaks(batch["text"])
        ]
        yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)


def _is_word_boundary(text: str, position: int) -> bool:
    """Return whether ``position`` is a word boundary. In scripts written without spaces, every position is."""
    return position in (0, len(text)) or any(
        char == " " or unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)
        for char in text[position - 1 : position + 1]
    )


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the low byte of each code point, and the text offsets. Byte collisions only add extra candidates."""
    points, lengths = code_points(texts)
    return points.astype(np.uint8), lengths_to_offsets(lengths)


def _split_into_passages(
    item_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items evenly into passages that fit a window. Return each one's item index, offset in it and length."""
    counts = -(-item_lengths // _MAX_WINDOW_LENGTH)
    items = np.repeat(np.arange(len(counts)), counts)
    ordinals = concat_ranges(np.zeros_like(counts), counts)
    starts, ends = (
        item_lengths[items] * boundary // counts[items]
        for boundary in (ordinals, ordinals + 1)
    )
    return items, starts, ends - starts


def _hash_windows(
    hasher: EditHasher, symbols: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    batches = np.array_split(
        starts, -(-len(starts) * hasher.repetitions // _WALKS_PER_BATCH)
    )
    return np.hstack(
        [
            hasher.keys(hasher.embed(symbols, batch_starts, length), length)
            for batch_starts in batches
        ]
    )


def _merge_candidate_spans(
    starts: list[int], length: int, slack: int
) -> list[list[int]]:
    """Build a span padded by ``slack`` for each of the sorted candidate starts, merging spans that overlap."""
    spans: list[list[int]] = []
    for start in starts:
        if not spans or start - slack > spans[-1][1]:
            spans.append([max(start - slack, 0), 0])
        spans[-1][1] = start + length + slack
    return spans
