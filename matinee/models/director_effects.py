"""Estimate each director's effect on revenue, controlling for genre and decade.

Log revenue is modelled as a fixed effect (``level``) for the film's market, its genre and decade, plus
a ridge-penalised director effect. Given the levels, each director effect is a shrunken mean, so only the
levels are solved for, by the conjugate gradient method. Each iteration is one pass over the credits,
which are pre-aggregated to one row per director and market so that prolific directors do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, first, lit, log, zeroifnull

from matinee.functions import measures as M
from matinee.operators.lookup import LookupTable
from matinee.storage.scratch import materialize_and_measure

_MARKET_KEYS = ["genre", "release_decade"]


def adjusted_director_effects(
    films: DataFrame, penalty: float = 5.0, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate each director's revenue multiplier relative to their markets, within ``tolerance`` of the optimum."""
    if penalty <= 0 or tolerance <= 0:
        raise ValueError(
            "The penalty and the tolerance must be above 0, or the solver cannot settle."
        )
    credits, metrics = materialize_and_measure(
        films.filter(M.counts_for_director())
        .groupBy("director", *_MARKET_KEYS)
        .agg(
            count("*").alias("films"),
            avg(log("global_box_office")).alias("log_revenue"),
        )
        .withColumn(
            "shrunk_films",
            F.sum("films").over(Window.partitionBy("director")) + penalty,
        ),
        centre=zeroifnull(avg("log_revenue")),
    )
    credits = credits.withColumn("log_revenue", col("log_revenue") - metrics["centre"])
    # Partition by director and cache so that iterations do not reshuffle the credits; lost blocks are reread from storage.
    by_director = (
        credits.repartition(len(credits.inputFiles()), "director")
        .sortWithinPartitions("director")
        .cache()
    )
    try:
        levels = _solve_market_levels(by_director, penalty, tolerance)
    finally:
        by_director.unpersist()
    return (
        levels.join(credits)
        .groupBy("director")
        .agg(
            F.sum("films").alias("peliculas"),
            expr("exp(sum(films * (log_revenue - level) / shrunk_films))").alias(
                "revenue_factor"
            ),
        )
    )


def _residual_after_director_effect(column: str) -> Column:
    """Return ``column`` minus the shrunken director effect, weighted by the credit's film count."""
    director_effect = F.sum(col("films") * col(column)).over(
        Window.partitionBy("director")
    ) / col("shrunk_films")
    return col("films") * (col(column) - director_effect)


def _solve_market_levels(
    credits: DataFrame, penalty: float, tolerance: float
) -> LookupTable:
    """Solve for each market's ``level`` with the Jacobi-preconditioned conjugate gradient method.

    The system is diagonally dominant by ``margin`` in each row, so the largest ``|residual| / margin``
    bounds the error of every level and every director effect.
    """
    initial_state = (
        credits.withColumn("residual", _residual_after_director_effect("log_revenue"))
        .groupBy(*_MARKET_KEYS)
        .agg(
            F.sum("residual").alias("residual"),
            expr("sum(films * (1 - films / shrunk_films))").alias("diagonal"),
            (penalty * expr("sum(films / shrunk_films)")).alias("margin"),
        )
    )
    state = LookupTable(
        initial_state.withColumns(
            dict.fromkeys(["level", "direction", "response"], lit(0.0))
        ),
        _MARKET_KEYS,
    )
    state_aggs = [
        first(name).alias(name)
        for name in ("level", "residual", "direction", "diagonal", "margin")
    ]
    alpha = beta = 0.0
    while True:
        updated = (
            state.join(credits)
            .withColumn("level", col("level") + alpha * col("direction"))
            .withColumn("residual", col("residual") - alpha * col("response"))
            .withColumn(
                "direction", col("residual") / col("diagonal") + beta * col("direction")
            )
            .withColumn("response", _residual_after_director_effect("direction"))
        )
        previous_state = state
        # These metrics give the next step size (alpha) and direction coefficient (beta) without another pass.
        state = LookupTable(
            updated.groupBy(*_MARKET_KEYS).agg(
                *state_aggs, F.sum("response").alias("response")
            ),
            _MARKET_KEYS,
            error=expr("zeroifnull(max(abs(residual) / margin))"),
            residual=expr("sum(residual * residual / diagonal)"),
            curvature=expr("sum(direction * response)"),
            response=expr("sum(response * response / diagonal)"),
        )
        previous_state.release()
        metrics = state.metrics
        if metrics["error"] <= tolerance:
            return state
        alpha = metrics["residual"] / metrics["curvature"]
        beta = alpha**2 * metrics["response"] / metrics["residual"] - 1
