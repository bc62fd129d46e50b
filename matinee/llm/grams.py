"""Multi-pattern search for short n-grams in concatenated texts encoded as byte symbols."""

from collections.abc import Iterator

import numpy as np

from matinee.llm.arrays import sliding_uint64_view, concat_ranges, iter_bounded_slices

MAX_GRAM_LENGTH = 16
_HITS_PER_BATCH = 1 << 20


class NgramIndex:
    """A hash index of the fixed-width n-grams at ``starts``. Hash collisions can cause rare false positives."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, width: int):
        hashes = _hashes(symbols, width)[starts]
        self._width = width
        self._numbers = np.argsort(hashes)
        self._hashes = hashes[self._numbers]
        self._shift = 64 - (64 * len(starts) + 1).bit_length()

    def hits(
        self, symbols: np.ndarray, overlap: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of hit positions and n-gram ids. Hits at most ``overlap`` apart share at least one batch."""
        prefilter = np.zeros(1 << 64 - self._shift, bool)
        prefilter[self._hashes >> self._shift] = True
        hashes = _hashes(symbols, self._width)
        positions = np.flatnonzero(
            prefilter.take((hashes >> self._shift).view(np.int64))
        )
        lower_bounds = np.searchsorted(self._hashes, hashes[positions])
        counts = (
            np.searchsorted(self._hashes, hashes[positions], side="right")
            - lower_bounds
        )
        for batch in iter_bounded_slices(counts, _HITS_PER_BATCH):
            batch = slice(
                batch.start,
                np.searchsorted(
                    positions, positions[batch.stop - 1] + overlap, side="right"
                ),
            )
            yield np.repeat(positions[batch], counts[batch]), self._numbers[
                concat_ranges(lower_bounds[batch], counts[batch])
            ]


def _hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each position."""
    words = sliding_uint64_view(np.append(symbols, np.zeros(MAX_GRAM_LENGTH, np.uint8)))
    hashes = words[: len(symbols)] * np.uint64(
        (0x9E3779B97F4A7C15 << 8 * max(8 - width, 0)) % 2**64
    )
    if width > 8:
        hashes += words[width - 8 :][: len(symbols)] * np.uint64(0xBF58476D1CE4E5B9)
    return hashes
