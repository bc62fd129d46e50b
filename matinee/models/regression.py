"""Ridge regression shared by all per-film predictions.

Box-office figures are approximately log-normal, so their logarithms are modelled linearly. A single
pass yields both the coefficients and the residual standard deviation. Genre and director can have too
many values for one-hot encoding, so they use smoothed target encoding, with 0 for unseen categories.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from matinee.functions import measures as M
from matinee.models.moments import compute_moments
from matinee.operators.lookup import LookupTable
from matinee.storage.scratch import materialize_and_measure

_GROUP_COLUMNS = ("genre", "director")
_NUM_FOLDS = 5
# Smoothing for group effects, as a number of pseudo-observations at the global mean.
_PRIOR_WEIGHT = 5
# L2 regularization strength, as a number of pseudo-observations pulling each coefficient towards 0.
_RIDGE_PENALTY = 1.0
# With this slope the logistic function approximates the normal CDF to within 0.01.
_LOGISTIC_SLOPE = 1.702
_MIN_VARIANCE = 1e-8


@dataclass(frozen=True)
class FitResult:
    """Predictions (``estimate``) for non-training films and the standard deviation of the training residuals."""

    predictions: DataFrame
    deviation: float

    def chance_of_reaching(self, threshold: float) -> Column:
        """Return the probability that a film's true value is at least ``threshold``."""
        return 1 / (
            1 + exp(_LOGISTIC_SLOPE * (threshold - col("estimate")) / self.deviation)
        )


def fit_and_predict(
    films: DataFrame,
    *,
    target: Column,
    is_training: Column,
    features: Mapping[str, Column],
    keep: Sequence[str],
    group_signals: Sequence[Column] = (),
) -> FitResult:
    """Fit ``target`` on the training films and predict it for the remaining films.

    Besides ``features``, which may be null, the model uses the release month and the effects of
    genre and director on the target and on any ``group_signals``. Predictions are clamped to the
    training range, and are 0 if the training set is empty.
    """
    # Mask the target and signals outside the training set to prevent leakage.
    named_signals = {
        "target": target,
        **{f"signal_{i}": signal for i, signal in enumerate(group_signals)},
    }
    signals = {name: when(is_training, value) for name, value in named_signals.items()}
    fold = when(
        is_training, pmod(xxhash64("release_date", *features), _NUM_FOLDS)
    ).otherwise(_NUM_FOLDS)
    is_training_fold = col("fold") < _NUM_FOLDS
    derived_cols = {**signals, "month": M.release_month(), "fold": fold.cast("int")}
    features_df, stats = materialize_and_measure(
        films.withColumns(dict(features))
        .withColumns(derived_cols)
        .select(*dict.fromkeys([*keep, *_GROUP_COLUMNS]), *features, *derived_cols),
        films=count("target"),
        lowest=F.min("target"),
        highest=F.max("target"),
        **{
            name: zeroifnull(avg(when(is_training_fold, col(name))))
            for name in (*features, *signals)
        },
    )
    if not stats["films"]:
        return FitResult(
            features_df.select(*keep, lit(0.0).alias("estimate")), deviation=1.0
        )

    centered_df = features_df.withColumns(
        {name: col(name) - stats[name] for name in (*features, *signals)}
    )
    train_df, scoring_df = centered_df.filter(is_training_fold), centered_df.filter(
        ~is_training_fold
    )
    train_df = train_df.select(
        *_GROUP_COLUMNS, *features, *derived_cols, col("target").alias("label")
    )
    for group_col in _GROUP_COLUMNS:
        effects = _compute_group_effects(train_df, group_col, list(signals))
        train_df, scoring_df = (
            _with_group_effects(df, effects, list(signals))
            for df in (train_df, scoring_df)
        )

    feature_exprs = [
        *(f"coalesce({name}, 0)" for name in features),
        *(f"int({name} IS NULL)" for name in features),
        *(f"int(month <=> {month})" for month in range(1, 13)),
        *(
            f"{group_col}_{signal}"
            for group_col in _GROUP_COLUMNS
            for signal in signals
        ),
    ]
    prediction, residual_std = _fit_ridge(
        train_df, feature_exprs, _RIDGE_PENALTY / stats["films"]
    )
    prediction = least(
        greatest(prediction + stats["target"], lit(stats["lowest"])),
        lit(stats["highest"]),
    )
    return FitResult(
        scoring_df.select(*keep, prediction.alias("estimate")), residual_std
    )


def _compute_group_effects(
    train_df: DataFrame, group_col: str, signals: Sequence[str]
) -> LookupTable:
    """Compute an array of smoothed means per group and signal: one excluding each fold, then one over all folds."""

    def out_of_fold_mean(signal: str, fold: int) -> Column:
        fold_filter = f"FILTER (WHERE fold != {fold})"
        return expr(
            f"sum({signal}) {fold_filter} / (count({signal}) {fold_filter} + {_PRIOR_WEIGHT})"
        )

    means = [
        array(
            *(out_of_fold_mean(signal, fold) for fold in range(_NUM_FOLDS + 1))
        ).alias(f"{group_col}_{signal}")
        for signal in signals
    ]
    return LookupTable(train_df.groupBy(group_col).agg(*means), [group_col])


def _with_group_effects(
    df: DataFrame, effects: LookupTable, signals: Sequence[str]
) -> DataFrame:
    """Add a group effect column per signal and subtract it from the signal, leaving the residual for the next group.

    Training rows use out-of-fold effects to prevent target leakage.
    """
    effect_cols = {signal: f"{effects.keys[0]}_{signal}" for signal in signals}
    return (
        effects.join(df)
        .withColumns(
            {name: zeroifnull(get(name, "fold")) for name in effect_cols.values()}
        )
        .withColumns(
            {signal: col(signal) - col(name) for signal, name in effect_cols.items()}
        )
    )


def _fit_ridge(
    train_df: DataFrame, feature_exprs: Sequence[str], penalty: float
) -> tuple[Column, float]:
    """Regress ``label`` on SQL expressions; return the prediction expression and residual standard deviation."""
    moments = compute_moments(train_df, [*feature_exprs, "label"])
    feature_cov = moments.covariance[:-1, :-1]
    target_cov = moments.covariance[:-1, -1]
    regularization = np.diag(penalty * feature_cov.diagonal() + _MIN_VARIANCE)
    weights = np.linalg.solve(feature_cov + regularization, target_cov)

    residual_weights = np.append(-weights, 1.0)
    terms = [
        f"{weight!r}D * {term}" for weight, term in zip(weights.tolist(), feature_exprs)
    ]
    prediction = expr(" + ".join(terms)) + float(residual_weights @ moments.mean)
    return prediction, math.sqrt(
        max(residual_weights @ moments.covariance @ residual_weights, _MIN_VARIANCE)
    )
