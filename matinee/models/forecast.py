"""Top-down forecast of revenue per genre and season.

An individual series is too noisy to fit a trend, so the total market is extrapolated and then
allocated to each series by its long-run share.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    zeroifnull,
)

from matinee.analytics.seasons import filter_known_revenue_and_season
from matinee.storage.scratch import materialize

_SERIES_KEYS = ["genre", "temporada"]
# Yearly exponential decay of the weights used for a series' market share and for the market trend.
_SHARE_DECAY = 0.97
_TREND_DECAY = 0.85
# Growth is damped by this factor for each year of the forecast horizon.
_DAMPING = 0.95
# Prior standard deviation of the long-run yearly growth rate; less precise slope estimates are shrunk toward 0.
_GROWTH_PRIOR_STDDEV = 0.05
# Prior standard deviation of the market's residuals around its trend; matters most when the history is short.
_RESIDUAL_PRIOR_STDDEV = 0.2


def forecast_season_revenue(
    films: DataFrame, first_year: int = 2020, years: int = 5
) -> DataFrame:
    """Return forecast and actual revenue per genre, season and year from ``first_year`` on, fitted on earlier years."""
    year = col("release_year")
    revenue = col("global_box_office")
    yearly = materialize(
        filter_known_revenue_and_season(films)
        .groupBy(*_SERIES_KEYS, "release_year")
        .agg(
            F.sum(revenue).alias("revenue_total"),
            F.sum(revenue * revenue).alias("squares"),
        )
    )
    training = yearly.filter(year < first_year)
    market_totals = dict(training.groupBy(year).sum("revenue_total").collect())
    market_factors = map_from_arrays(
        lit(list(range(first_year, first_year + years))),
        lit(_forecast_market_factors(market_totals or {0: 1}, first_year, years)),
    )

    weight = F.pow(_SHARE_DECAY, max(market_totals, default=0) - year.cast("long"))
    history = training.groupBy(*_SERIES_KEYS).agg(
        F.sum(weight * col("revenue_total")).alias("past"),
        F.sum(weight * col("squares")).alias("past_squares"),
    )
    # A series with few films earns less than its mean in most years, so the median is a better point forecast.
    # For a log-normal total, the median is the mean divided by sqrt(1 + relative variance).
    mean = col("past") * col("outlook")
    relative_variance = try_divide("past_squares", col("past") * mean)
    return (
        history.select("*", explode(market_factors).alias("release_year", "outlook"))
        .join(yearly, [*_SERIES_KEYS, "release_year"], "left")
        .select(
            *_SERIES_KEYS,
            "release_year",
            zeroifnull("revenue_total").alias("revenue_total"),
            zeroifnull(mean / sqrt(1 + relative_variance)).alias("revenue_forecast"),
        )
    )


def _forecast_market_factors(
    market_totals: Mapping[int, float], first_year: int, years: int
) -> list[float]:
    """Forecast yearly market revenue as a fraction of the weighted historical total, using a damped exponential trend."""
    year_offsets = np.array(list(market_totals)) - max(market_totals)
    totals = np.array(list(market_totals.values()))
    log_totals = np.log(totals / (totals @ _SHARE_DECAY**-year_offsets))
    weights = _TREND_DECAY**-year_offsets

    (ss_xx, ss_xy), (_, ss_yy) = weights.sum() * np.cov(
        year_offsets, log_totals, aweights=weights, ddof=0
    )
    prior_variance = _RESIDUAL_PRIOR_STDDEV**2
    ss_residual = ss_yy - ss_xy**2 / (ss_xx + prior_variance)
    slope = ss_xy / (
        ss_xx + (ss_residual + prior_variance) / weights.sum() / _GROWTH_PRIOR_STDDEV**2
    )
    level = np.exp(
        np.average(log_totals - slope * year_offsets, weights=weights)
        + ss_residual / weights.sum() / 2
    )
    horizons = np.arange(years) + first_year - max(market_totals)
    return (
        level * np.exp(slope * _DAMPING * (1 - _DAMPING**horizons) / (1 - _DAMPING))
    ).tolist()
