"""Single-pass means and covariances of many columns: the sufficient statistics for a linear model."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Added to every variance so that the covariance matrix stays invertible with constant or collinear columns.
_VARIANCE_FLOOR = 1e-4
_TOLERANCE = 1e-3
_LARGE_SAMPLE_ROWS = 5_000


@dataclass(frozen=True)
class Moments:
    """Column means and population covariance matrix; all zeros for empty input."""

    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of non-null columns. Cross products are summed per partition, then aggregated by Spark."""
    size = len(columns) + 1

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = np.stack(
                [np.ones(len(batch)), *(column.to_numpy() for column in batch.columns)]
            )
            total += values @ values.T
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    products = _sum_partition_arrays(df, columns, sum_cross_products, (size, size))
    products /= max(products[0, 0], 1)
    mean = products[0, 1:]
    return Moments(mean, products[1:, 1:] - np.outer(mean, mean))


def estimate_moments_with_nulls(
    df: DataFrame, columns: Sequence[str]
) -> tuple[Moments, int]:
    """Return the maximum likelihood moments of a small number of nullable columns, and the row count.

    A single pass sums the cross products for each missingness pattern. These are sufficient statistics
    for expectation maximisation (EM), so its iterations need no further pass over the data.
    """
    size = len(columns) + 1

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 ** (size - 1), size, size))
        for batch in batches:
            values = np.column_stack(
                [np.ones(len(batch)), *(np.asarray(column) for column in batch.columns)]
            )
            patterns = ~np.isnan(values[:, 1:]) @ 2 ** np.arange(size - 1)
            for pattern in np.unique(patterns):
                pattern_rows = np.nan_to_num(values[patterns == pattern])
                total[pattern] += pattern_rows.T @ pattern_rows
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "total": total[total != 0]}
        )

    products = _sum_partition_arrays(
        df, columns, sum_cross_products, (2 ** (size - 1), size, size)
    )
    return _fit_maximum_likelihood(products), round(products[:, 0, 0].sum())


def padded_inverses(covariance: np.ndarray) -> np.ndarray:
    """Return the zero-padded inverse covariance of every subset of observed columns, indexed by bitmask."""
    identity = np.eye(len(covariance))
    is_observed = (
        np.arange(2 ** len(covariance))[:, None] >> np.arange(len(covariance)) & 1
    )
    pair_mask = is_observed[:, :, None] * is_observed[:, None, :]
    return pair_mask * np.linalg.inv(
        np.where(pair_mask, covariance + _VARIANCE_FLOOR * identity, identity)
    )


def _sum_partition_arrays(
    df: DataFrame,
    columns: Sequence[str],
    partition_func: Callable,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the arrays that ``partition_func`` produces for each partition."""
    numeric_df = df.selectExpr(*(f"CAST({name} AS double)" for name in columns))
    partial_sums = numeric_df.mapInArrow(partition_func, "cell bigint, total double")
    sums = np.zeros(shape)
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        sums.flat[flat_index] = total
    return sums


def _fit_maximum_likelihood(products: np.ndarray) -> Moments:
    """Fit the moments by maximum likelihood, weighting all rows equally."""
    # EM converges slowly for rarely observed columns, so warm-start from a fit that downweights common patterns.
    warm_start = _run_expectation_maximization(
        products / np.maximum(products[:, :1, :1] / _LARGE_SAMPLE_ROWS, 1)
    )
    return (
        _run_expectation_maximization(products, warm_start)
        if products[:, 0, 0].max() > _LARGE_SAMPLE_ROWS
        else warm_start
    )


def _run_expectation_maximization(
    products: np.ndarray, warm_start: Moments | None = None
) -> Moments:
    """Regress each pattern's missing columns on its observed ones and re-estimate the moments until convergence."""
    size = products.shape[1] - 1
    counts = products[:, 0, 0]
    is_observed = np.arange(len(products))[:, None] >> np.arange(size) & 1
    observed_counts = np.maximum(counts @ is_observed, 1)
    total_products = products.sum(axis=0)
    mean = total_products[0, 1:] / observed_counts
    variance = np.maximum(
        np.diag(total_products)[1:] / observed_counts - mean**2, _VARIANCE_FLOOR
    )
    covariance = np.diag(variance)
    scale = np.sqrt(variance)
    if warm_start:
        mean = warm_start.mean
        covariance = warm_start.covariance
    while counts.any():
        slopes = np.where(
            is_observed[:, :, None],
            np.eye(size),
            covariance @ padded_inverses(covariance),
        )
        coefs = np.concatenate([-(slopes @ mean)[:, :, None], slopes], axis=2)
        residual_cov = (
            (np.eye(size) - slopes)
            @ covariance
            @ (np.eye(size) - slopes).transpose(0, 2, 1)
        )
        mean_delta = (coefs @ products)[:, :, 0].sum(axis=0) / counts.sum()
        scatter_matrix = (
            coefs @ products @ coefs.transpose(0, 2, 1)
            + counts[:, None, None] * residual_cov
        ).sum(axis=0)
        # One pseudo-observation with uncorrelated columns regularises pairs that are never observed together.
        updated_cov = (
            scatter_matrix
            - counts.sum() * np.outer(mean_delta, mean_delta)
            + np.diag(variance)
        ) / (counts.sum() + 1)
        # Rarely observed columns get small updates, so divide each column's change by its observed fraction.
        change = (
            np.abs(np.vstack([mean_delta, (updated_cov - covariance) / scale[:, None]]))
            / scale
            * counts.sum()
            / observed_counts
        )
        mean, covariance = mean + mean_delta, updated_cov
        if not change.max() > _TOLERANCE:
            break
    return Moments(mean, covariance)
