"""Film-level predictions. All are out-of-sample: a model only scores films outside its training set."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log, struct, when

from matinee.functions import measures as M
from matinee.models.regression import fit_and_predict
from matinee.operators.measures import with_opening, with_opening_ratio
from matinee.schema import NAME_COLUMNS, SCORE_SCALES

FIRST_PREDICTED_YEAR = 2015
# Columns available before a film's release.
PRE_RELEASE_COLUMNS = (
    "genre",
    "director",
    "release_year",
    "release_date",
    "production_budget",
    "rotten_tomatoes_score",
)

# Years outside this range are data entry errors; the trend must not be extrapolated to them.
_PLAUSIBLE_YEARS = (1880, 2100)
# Revenue columns, ordered from most to least informative about a film's commercial scale.
_REVENUE_COLUMNS = (
    "global_box_office",
    "us_box_office",
    "first_week_us_sales",
    "opening_day_sales",
)


def predict_us_box_office(
    films: DataFrame, first_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Predict final US revenue for films from ``first_year`` on, as a fitted multiple of opening day sales."""
    output_columns = [*NAME_COLUMNS, "opening_day_sales", "us_box_office"]
    fit = fit_and_predict(
        with_opening_ratio(films),
        target=-log("ratio_arranque"),
        is_training=col("release_year") < first_year,
        features={**_pre_release_features(), "log_opening": log("opening_day_sales")},
        keep=output_columns,
    )
    return fit.predictions.select(
        *output_columns,
        (col("opening_day_sales") * exp("estimate")).alias("predicted_us"),
    )


def predict_opening_class(
    films: DataFrame, first_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Predict the opening class of films from ``first_year`` on, using pre-release features.

    The classes are bins of the opening ratio, so the ratio is modelled and the most probable bin is selected.
    """
    output_columns = [*NAME_COLUMNS, "tipo_arranque"]
    fit = fit_and_predict(
        with_opening(films),
        target=log("ratio_arranque"),
        is_training=col("release_year") < first_year,
        features=_pre_release_features(),
        keep=output_columns,
    )
    p_spike = fit.chance_of_reaching(math.log(M.SPIKE_RATIO))
    p_at_least_normal = fit.chance_of_reaching(math.log(M.NORMAL_RATIO))
    class_probs = {
        M.SPIKE: p_spike,
        M.NORMAL: p_at_least_normal - p_spike,
        M.SUSTAINED: 1 - p_at_least_normal,
    }
    candidates = [
        struct(prob.alias("chance"), lit(label).alias("name"))
        for label, prob in class_probs.items()
    ]
    return fit.predictions.select(
        *output_columns, greatest(*candidates)["name"].alias("predicted_class")
    )


def predict_break_even(
    films: DataFrame, first_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Predict the break-even probability of films from ``first_year`` on, using pre-release features."""
    output_columns = [*NAME_COLUMNS, "production_budget", "broke_even"]
    with_financials = films.filter(M.has_budget() & M.has_revenue())
    fit = fit_and_predict(
        with_financials.withColumn(
            "broke_even", col("global_box_office") >= col("production_budget")
        ),
        target=log("global_box_office") - log("production_budget"),
        is_training=col("release_year") < first_year,
        features=_pre_release_features(),
        keep=output_columns,
    )
    return fit.predictions.select(
        *output_columns, fit.chance_of_reaching(0.0).alias("probability")
    )


def impute_missing_budgets(films: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Impute missing budgets. To measure error, also predict known ones in years divisible by ``holdout_every``."""
    output_columns = [
        *NAME_COLUMNS,
        "film_group",
        "production_budget",
        "global_box_office",
    ]
    # The best available revenue column sets the film's scale; the others are expressed relative to it.
    log_revenue = coalesce(*(log(name) for name in _REVENUE_COLUMNS))
    features = {
        "year": _plausible_year(),
        "log_takings": log_revenue,
        **{f"relative_{name}": log(name) - log_revenue for name in _REVENUE_COLUMNS},
        **{
            f"valid_{name}": M.valid_score(name, scale)
            for name, scale in SCORE_SCALES.items()
        },
    }
    fit = fit_and_predict(
        films.filter("production_budget >= 0").withColumn(
            "film_group", when(M.has_budget(), "holdout").otherwise("missing")
        ),
        target=log("production_budget"),
        is_training=M.has_budget() & (col("release_year") % holdout_every != 0),
        features=features,
        keep=output_columns,
        group_signals=[log("global_box_office") - log("production_budget")],
    )
    return fit.predictions.select(
        *output_columns, exp("estimate").alias("estimated_budget")
    )


def _pre_release_features() -> dict[str, Column]:
    return {
        "year": _plausible_year(),
        "log_budget": log("production_budget"),
        "critics": M.valid_score(
            "rotten_tomatoes_score", SCORE_SCALES["rotten_tomatoes_score"]
        ),
    }


def _plausible_year() -> Column:
    year = col("release_year")
    return when(year.between(*_PLAUSIBLE_YEARS), year)
