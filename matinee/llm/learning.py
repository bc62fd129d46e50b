"""Shared training utilities: bounded-size sampling and gradient descent."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 52


def uniform_hash(key: str, seed: int = 0) -> Column:
    """Hash the key to a uniform value in [0, 1). It is deterministic, so a retried task samples the same rows."""
    return pmod(xxhash64(key, lit(seed)), lit(_HASH_RANGE)) / _HASH_RANGE


def oversampling_fraction(size: int, total: int) -> float:
    """Return a sampling fraction very likely to yield at least ``size`` of ``total`` rows, with little excess."""
    return (size + 6 * math.sqrt(size) + 20) / max(total, 1)


def bounded_sample(df: DataFrame, size: int, key: str, seed: int = 0) -> DataFrame:
    """Deterministically sample at most ``size`` rows, filtering first so that only about that many are shuffled."""
    oversampled_df = df.filter(
        uniform_hash(key, seed) < oversampling_fraction(size, df.count())
    )
    return oversampled_df.orderBy(uniform_hash(key, seed), key).limit(size)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
    highest: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Minimise within bounds using Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = initial_weights.astype(float)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-10)
        )
        weights = np.clip(weights - rate * (1 - step / steps) * update, lowest, highest)
    return weights
