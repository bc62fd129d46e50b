"""K-means segmentation of films by budget, return and opening ratio."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    when,
    zeroifnull,
)

from matinee.functions import measures as M
from matinee.storage.scratch import materialize_and_measure

Point = Sequence[float]

_FEATURE_COLUMNS = ("budget_z", "return_z", "opening_z")
# Training converges once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02
_MAX_ITERATIONS = 1000


def film_segments(films: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Return three z-scores and a ``segment`` per film with complete financials; segment 1 has the lowest budgets."""
    log_features = (
        log("production_budget"),
        log(col("global_box_office") / col("production_budget")),
        log(M.opening_ratio()),
    )
    complete_df = films.filter(M.has_budget() & M.has_revenue() & M.has_opening())
    features_df, stats = materialize_and_measure(
        complete_df.select(
            "title",
            "genre",
            "release_year",
            *(expr.alias(name) for name, expr in zip(_FEATURE_COLUMNS, log_features)),
        ),
        films=count("*"),
        **{f"{name}_mean": avg(name) for name in _FEATURE_COLUMNS},
        **{
            f"{name}_spread": when(F.min(name) < F.max(name), stddev_pop(name))
            for name in _FEATURE_COLUMNS
        },
    )
    if not stats["films"]:
        return features_df.withColumn("segment", lit(1))

    features_df = features_df.withColumns(
        {
            name: zeroifnull(
                (col(name) - stats[f"{name}_mean"]) / lit(stats[f"{name}_spread"])
            )
            for name in _FEATURE_COLUMNS
        }
    )
    vectors_df = VectorAssembler(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features"
    ).transform(features_df)
    model = KMeans(k=k, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS).fit(
        vectors_df
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The segments' centres were still moving after {_MAX_ITERATIONS} passes."
        )
    centroids = _fill_and_sort_centroids(
        features_df, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return features_df.withColumn("segment", _nearest_centroid(centroids)["number"] + 1)


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index, ``number``."""

    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_FEATURE_COLUMNS, centroid)
        )

    candidates = [
        f"struct({squared_distance_sql(centroid)} AS distance, {i} AS number)"
        for i, centroid in enumerate(centroids)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _fill_and_sort_centroids(
    features_df: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed empty clusters and sort the centroids by their cluster's mean budget z-score.

    With many duplicate points, k-means can produce fewer than ``k`` non-empty clusters. The point farthest
    from its centroid then becomes a new centroid, until there are ``k`` or no distinct point remains.
    """
    while True:
        segments = (
            features_df.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.number")
            .agg(
                avg("budget_z").alias("budget"),
                F.max("nearest.distance").alias("reach"),
            )
            .collect()
        )
        centroids = [
            centroids[segment.number]
            for segment in sorted(segments, key=lambda segment: segment.budget)
        ]
        if len(centroids) == k or not any(segment.reach for segment in segments):
            return centroids
        centroids.append(
            list(
                features_df.orderBy(
                    _nearest_centroid(centroids).desc(), *_FEATURE_COLUMNS
                )
                .select(*_FEATURE_COLUMNS)
                .first()
            )
        )
