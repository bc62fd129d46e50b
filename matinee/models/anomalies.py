"""Multivariate anomaly detection on the numeric features of films.

The log-transformed money columns and the review scores are modelled as one multivariate normal.
It is fitted on all observed values, then refitted without outliers so that they cannot mask each
other. A film's anomaly score is derived from its Mahalanobis distance over its observed features;
missing features do not contribute.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, struct

from matinee.models.moments import Moments, estimate_moments_with_nulls, padded_inverses
from matinee.schema import MONEY_COLUMNS, NAME_COLUMNS, SCORE_SCALES
from matinee.storage.scratch import materialize

# SQL expression for each model feature; evaluates to null if the value is missing.
_FEATURE_EXPRESSIONS = {
    **{name: f"ln({name})" for name in MONEY_COLUMNS},
    **{name: f"nanvl({name}, NULL)" for name in SCORE_SCALES},
}
# Films scoring above this threshold are excluded from the next fit.
_OUTLIER_THRESHOLD = 3.5
# Stop refitting once an iteration shrinks the training set by no more than this fraction.
_CONVERGENCE_FRACTION = 0.005


def unusual_film_scores(films: DataFrame) -> DataFrame:
    """Return every film with its features, anomaly score (``oddness``) and most anomalous feature (``suspect_column``).

    The score is comparable to a z-score regardless of the number of observed features: typical films
    score below 3. A film with no observed features scores 0.
    """
    df = materialize(films.select(*NAME_COLUMNS, *_FEATURE_EXPRESSIONS))
    feature_exprs = list(_FEATURE_EXPRESSIONS.values())
    model, previous_count = estimate_moments_with_nulls(df, feature_exprs)
    while True:
        model, inlier_count = estimate_moments_with_nulls(
            df.where(_score_anomalies(model)["oddness"] <= _OUTLIER_THRESHOLD),
            feature_exprs,
        )
        if inlier_count >= (1 - _CONVERGENCE_FRACTION) * previous_count:
            return df.withColumn("verdict", _score_anomalies(model)).select(
                *df.columns, "verdict.*"
            )
        previous_count = inlier_count


def _score_anomalies(model: Moments) -> Column:
    """Return a struct of ``oddness`` and ``suspect_column``. Uses NumPy because each film needs a matrix product."""
    mean = model.mean
    precisions = padded_inverses(model.covariance)
    feature_names = np.array(list(_FEATURE_EXPRESSIONS))

    @pandas_udf("oddness double, suspect_column string")
    def score_batch(features: pd.DataFrame) -> pd.DataFrame:
        centred = features.to_numpy(dtype=float) - mean
        is_observed = ~np.isnan(centred)
        centred[~is_observed] = 0
        precision = precisions[is_observed @ 2 ** np.arange(len(feature_names))]
        precision_weighted = np.einsum("nij,nj->ni", precision, centred)
        # Absolute z-score of each feature, conditional on the film's other features.
        conditional_z = np.abs(precision_weighted) / np.sqrt(
            np.where(is_observed, np.einsum("nii->ni", precision), 1)
        )
        top_feature = feature_names[
            np.where(is_observed, conditional_z, -1).argmax(axis=1)
        ]

        # The Wilson-Hilferty transformation converts a chi-squared statistic to an approximate z-score.
        dof = np.maximum(is_observed.sum(axis=1), 1)
        variance = 2 / (9 * dof)
        score = (
            np.cbrt((centred * precision_weighted).sum(axis=1) / dof) - 1 + variance
        ) / np.sqrt(variance)
        has_features = is_observed.any(axis=1)
        return pd.DataFrame(
            {
                "oddness": np.where(has_features, score, 0.0),
                "suspect_column": np.where(has_features, top_feature, None),
            }
        )

    return score_batch(
        struct(
            *(F.expr(expr).alias(name) for name, expr in _FEATURE_EXPRESSIONS.items())
        )
    )
