"""Locality-sensitive hashing (LSH) for edit distance, and an exact distance function to verify candidates.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step
emits the current symbol and uses a random bit, determined by the step and the symbol, to decide
whether to advance. Walks over two similar strings resynchronize soon after each edit, so their
outputs have a small Hamming distance, and sampling a few output positions gives a hash on which
they are likely to collide (Zhang and Zhang, 2017).
"""

import math

import numpy as np

MAX_REPETITIONS = 256
_SAMPLED_POSITIONS = 6


def estimate_walk_steps(length: int) -> int:
    """Estimate the number of steps for a walk to cover most of ``length`` symbols while rarely passing the end."""
    return max(1, round(2 * length - 2 * math.sqrt(2 * length)))


class EditHasher:
    """Hashes windows of up to ``max_length`` symbols with independent repetitions of a CGK walk and position sampling.

    For a given seed, increasing ``repetitions`` adds hash functions without changing the existing ones.
    """

    def __init__(self, repetitions: int, max_length: int, seed: int):
        self.repetitions = repetitions
        rng = np.random.default_rng(seed)
        self._places = rng.random((_SAMPLED_POSITIONS, MAX_REPETITIONS))[
            :, :repetitions
        ]
        coefficients = rng.integers(
            0,
            1 << 16,
            (estimate_walk_steps(max_length), 2, MAX_REPETITIONS, 1),
            np.uint16,
        )
        self._coins = coefficients[:, :, :repetitions]

    def embed(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the CGK embeddings of the byte windows at ``starts``, with shape (steps, repetitions, windows)."""
        num_steps = estimate_walk_steps(length)
        # Copy the windows into contiguous memory for cache locality. The loop avoids mixed-dtype arithmetic.
        windows = symbols.take(
            starts[:, None] + np.arange(num_steps), mode="clip"
        ).ravel()
        positions = np.tile(np.arange(len(starts)) * num_steps, (self.repetitions, 1))
        embeddings = np.empty((num_steps, *positions.shape), np.uint8)
        random_bits = np.empty(positions.shape, np.uint16)
        increments = np.empty_like(positions)
        for step_output, (multiplier, addend) in zip(embeddings, self._coins):
            random_bits[:] = windows.take(positions, out=step_output, mode="wrap")
            random_bits *= multiplier
            random_bits += addend
            random_bits >>= 15
            increments[:] = random_bits
            positions += increments
        return embeddings

    def keys(self, embeddings: np.ndarray, length: int) -> np.ndarray:
        """Hash the first ``length`` symbols of each embedded window. The result has shape (repetitions, windows)."""
        repetition_ids = np.arange(self.repetitions)
        keys = repetition_ids[:, None]
        for sampled_steps in (self._places * estimate_walk_steps(length)).astype(int):
            keys = keys << 8 | embeddings[sampled_steps, repetition_ids]
        return keys


def substring_distance(pattern: str, text: str, max_distance: int | None = None) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    One column of the dynamic programming table is stored as bit vectors of its +1 and -1 deltas (Myers, 1999).
    A distance above ``max_distance`` is reported as ``max_distance + 1``. The search stops early once too
    little text remains to improve the result.
    """
    if pattern in text:
        return 0
    symbol_masks: dict[str, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # vp/vn and hp/hn are the positive/negative vertical and horizontal deltas; d0 marks zero diagonal deltas.
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance if max_distance is None else min(distance, int(max_distance) + 1)
    for remaining, symbol in zip(range(len(text), 0, -1), text):
        if distance - remaining >= best:
            break
        match_mask = symbol_masks.get(symbol, 0)
        d0 = ((match_mask & vp) + vp) ^ vp | match_mask | vn
        hp, hn = vn | full_mask ^ (d0 | vp), vp & d0
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            best = min(best, distance)
        hp <<= 1
        vp = (hn << 1 | full_mask ^ (d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return best
