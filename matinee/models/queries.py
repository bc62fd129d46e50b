"""Entry points that train and apply the models on a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from matinee.models import anomalies, director_effects, forecast, predictions, segments
from matinee.models.predictions import PRE_RELEASE_COLUMNS
from matinee.schema import (
    CREDIT_COLUMNS,
    NAME_COLUMNS,
    NUMERIC_COLUMNS,
    OPENING_COLUMNS,
    RETURN_COLUMNS,
)
from matinee.sources.feeds import read_films


def predict_us_box_office(spark: SparkSession, folder: str) -> DataFrame:
    """Predict final US revenue from opening day sales."""
    films = read_films(spark, folder, "title", *PRE_RELEASE_COLUMNS, *OPENING_COLUMNS)
    return predictions.predict_us_box_office(films)


def predict_opening_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the opening class from pre-release features."""
    films = read_films(spark, folder, "title", *PRE_RELEASE_COLUMNS, *OPENING_COLUMNS)
    return predictions.predict_opening_class(films)


def predict_break_even(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the break-even probability from pre-release features."""
    films = read_films(
        spark, folder, "title", *PRE_RELEASE_COLUMNS, "global_box_office"
    )
    return predictions.predict_break_even(films)


def impute_missing_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the budgets that cleaning set to zero."""
    films = read_films(spark, folder, "title", *PRE_RELEASE_COLUMNS, *NUMERIC_COLUMNS)
    return predictions.impute_missing_budgets(films)


def film_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster films into six commercial segments."""
    films = read_films(spark, folder, *NAME_COLUMNS, *RETURN_COLUMNS, *OPENING_COLUMNS)
    return segments.film_segments(films)


def forecast_season_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return five years of forecast and actual revenue per genre and season."""
    films = read_films(
        spark, folder, "genre", "release_year", "release_date", "global_box_office"
    )
    return forecast.forecast_season_revenue(films)


def adjusted_director_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each director's effect on revenue, controlling for genre and decade."""
    films = read_films(spark, folder, "genre", "release_decade", *CREDIT_COLUMNS)
    return director_effects.adjusted_director_effects(films)


def unusual_film_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a multivariate anomaly score for each film."""
    films = read_films(spark, folder, "title", "genre", *NUMERIC_COLUMNS)
    return anomalies.unusual_film_scores(films)
