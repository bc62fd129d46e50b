"""Mean ROI per genre after sigma clipping.

Clipping takes dozens of iterations on heavy-tailed data, so it runs on a per-genre histogram
instead of individual films. Each bin stores its count, mean, variance and range, so results are
exact as long as no clipping threshold falls inside a bin. Bins that straddle a threshold are refined
by another scan, until none remain. This takes a few scans, regardless of the number of iterations.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, var_pop, width_bucket

from matinee.operators.lookup import LookupTable
from matinee.operators.measures import with_roi
from matinee.operators.medians import log_bucket
from matinee.storage.scratch import materialize, materialize_and_measure

BINS_PER_LOG_UNIT = 512
_BINS_PER_REFINEMENT = 1024


def clipped_roi_by_genre(films: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Summarize ROI per genre, iteratively dropping values over ``deviations`` standard deviations from the mean."""
    if deviations < 1:
        raise ValueError("Clipping at less than one deviation could remove every film.")
    roi = col("roi")
    roi_df = materialize(
        with_roi(films).select(
            "genre", "roi", log_bucket(roi, BINS_PER_LOG_UNIT).alias("bucket")
        )
    )
    bins = _build_histogram(roi_df)
    clipped_schema = f"{bins.schema.toDDL().replace(' NOT NULL', '')}, kept boolean, split boolean, rounds int"
    while True:
        clipped, metrics = materialize_and_measure(
            bins.groupBy("genre").applyInPandas(
                _make_sigma_clipper(deviations), clipped_schema
            ),
            to_split=count_if("split"),
        )
        if not metrics["to_split"]:
            break
        ranges = clipped.where("split").selectExpr(
            "genre", "bucket", "smallest AS low", "largest AS high"
        )
        in_range_df = (
            LookupTable(ranges, ["genre", "bucket"])
            .join(roi_df, "inner")
            .where("roi BETWEEN low AND high")
        )
        refined = _build_histogram(
            in_range_df,
            col("low"),
            width_bucket(roi, "low", "high", _BINS_PER_REFINEMENT),
        )
        bins = clipped.where("NOT split").select(refined.columns).union(refined)

    return clipped.groupBy("genre").agg(
        F.sum("films").alias("peliculas"),
        F.expr("sum(films) FILTER (WHERE kept)").alias("kept"),
        F.max("rounds").alias("rounds"),
        F.expr(
            "sum(films * mean) FILTER (WHERE kept) / sum(films) FILTER (WHERE kept)"
        ).alias("roi_promedio"),
        F.expr("min(smallest) FILTER (WHERE kept)").alias("roi_min"),
        F.expr("max(largest) FILTER (WHERE kept)").alias("roi_max"),
    )


def _build_histogram(roi_df: DataFrame, *extra_keys: Column) -> DataFrame:
    aggregates = {
        "films": count("*"),
        "mean": avg("roi"),
        "variance": var_pop("roi"),
        "smallest": F.min("roi"),
        "largest": F.max("roi"),
    }
    bins = roi_df.groupBy("genre", "bucket", *extra_keys)
    return bins.agg(*(expr.alias(name) for name, expr in aggregates.items())).select(
        "genre", "bucket", *aggregates
    )


def _make_sigma_clipper(deviations: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that sigma-clips one genre's bins and flags which to keep and which to split."""

    def clip_bins(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("smallest")
        counts, variance, bin_min, bin_max = (
            bins[["films", "variance", "smallest", "largest"]].to_numpy().T
        )
        bin_mean = bins["mean"].to_numpy().clip(bin_min, bin_max)
        keep_mask = np.full(len(bins), True)
        straddles_threshold = np.full(len(bins), False)
        iterations = 0
        while bin_min[keep_mask][0] < bin_max[keep_mask][-1]:
            mean = np.average(bin_mean[keep_mask], weights=counts[keep_mask])
            sum_of_squares = counts[keep_mask] @ (
                variance[keep_mask] + (bin_mean[keep_mask] - mean) ** 2
            )
            max_offset = deviations * np.sqrt(
                sum_of_squares / (counts[keep_mask].sum() - 1)
            )
            offsets = np.stack([bin_min, bin_mean, bin_max]) - mean
            min_side, mean_side, max_side = np.where(
                np.abs(offsets) > max_offset, np.sign(offsets), 0
            )
            straddles_threshold |= keep_mask & (min_side != max_side)
            if not mean_side[keep_mask].any():
                break
            keep_mask &= mean_side == 0
            iterations += 1
        # Later thresholds shift slightly once earlier ones are exact, so nearby bins are split too.
        near_threshold = np.convolve(straddles_threshold, np.ones(5))[2:-2] > 0
        return bins.assign(
            kept=keep_mask,
            split=near_threshold & (bin_min < bin_max),
            rounds=iterations,
        )

    return clip_bins
