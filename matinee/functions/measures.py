"""Shared definitions of the business measures, as column expressions over cleaned film data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    log1p,
    try_divide,
    when,
)

from matinee.functions.parsing import to_iso_date

Calendar = Mapping[str, Sequence[int]]

# Published season labels and their months in the southern hemisphere.
SOUTHERN: Calendar = {
    "verano_uy": (12, 1, 2),
    "otono": (3, 4, 5),
    "invierno": (6, 7, 8),
    "primavera": (9, 10, 11),
}
UNDATED = "sin_fecha"

# Published opening classes, from highest opening ratio to lowest, and the lower bounds of the first two.
SPIKE = "explota_y_cae"
NORMAL = "arranque_normal"
SUSTAINED = "traccion_sostenida"
SPIKE_RATIO = 0.15
NORMAL_RATIO = 0.08


def has_budget() -> Column:
    """Return whether the budget is known. Cleaning replaces missing amounts with 0."""
    return col("production_budget") > 0


def has_revenue() -> Column:
    """Return whether the global revenue is known."""
    return col("global_box_office") > 0


def has_opening() -> Column:
    """Return whether both opening-day sales and US revenue are known."""
    return (col("opening_day_sales") > 0) & (col("us_box_office") > 0)


def counts_for_director() -> Column:
    """Return whether the film counts toward a director's score."""
    return isnotnull("director") & has_revenue()


def roi() -> Column:
    """Return profit as a fraction of the budget, or null if the budget is unknown."""
    budget = col("production_budget")
    return when(has_budget(), (col("global_box_office") - budget) / budget)


def opening_ratio() -> Column:
    """Return opening-day sales as a fraction of total US revenue, or null if either is unknown."""
    return when(has_opening(), try_divide("opening_day_sales", "us_box_office"))


def opening_class(
    ratio: Column, high: float = SPIKE_RATIO, low: float = NORMAL_RATIO
) -> Column:
    """Classify an opening ratio. A ratio equal to a threshold falls into the higher class."""
    return (
        when(ratio < low, SUSTAINED)
        .when(ratio < high, NORMAL)
        .when(ratio >= high, SPIKE)
    )


def weighted_score(mean_revenue: Column, film_count: Column) -> Column:
    """Weight mean revenue by ``log(1 + film_count)``, so that a single hit counts for less."""
    return mean_revenue * log1p(film_count)


def decade(year: Column) -> Column:
    """Return the decade label, such as ``1990s``. Years are truncated toward zero."""
    return concat((year - year % 10).cast("string"), lit("s"))


def release_month() -> Column:
    """Return the month of the release date, or null if the date is not in year-first format."""
    return F.month(to_iso_date("release_date"))


def season(month: Column, calendar: Calendar = SOUTHERN) -> Column:
    """Map a month (1-12) to its season, or to ``sin_fecha`` if it is null or missing from the calendar."""
    labels = {
        month_number: label
        for label, months in calendar.items()
        for month_number in months
    }
    season_by_month = lit(
        [labels.get(month_number, UNDATED) for month_number in range(13)]
    )
    return coalesce(get(season_by_month, month), lit(UNDATED))


def valid_score(column: str, max_score: float) -> Column:
    """Return the review score if it is between 0 and ``max_score``, else null. NaN is out of range."""
    score = col(column)
    return when(score.between(0, max_score), score)


def seconds_between(start: Column, end: Column) -> Column:
    """Return exact seconds between two NTZ timestamps. Unlike ``timestampdiff``, this ignores the session time zone."""
    return (end - start).cast("decimal(20, 6)")


def share(part: Column, total: Column) -> Column:
    """Return ``part / total``, or null unless the total is positive."""
    return part / when(total > 0, total)
