"""Transformations that add business measures to cleaned films."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_to_date

from matinee.functions import measures as M


def with_roi(films: DataFrame) -> DataFrame:
    """Filter to films with a budget and add ``roi``. Missing revenue is stored as 0, giving an ROI of -1."""
    return films.filter(M.has_budget()).withColumn("roi", M.roi())


def with_release_month(films: DataFrame, date_format: str | None = None) -> DataFrame:
    """Add ``mes``, the release month; null if the date is unparseable or the column is missing.

    Dates are parsed year-first unless ``date_format`` specifies a Spark datetime pattern.
    """
    if "release_date" not in films.columns:
        month = lit(None).cast("int")
    elif date_format:
        month = F.month(try_to_date("release_date", date_format))
    else:
        month = M.release_month()
    return films.withColumn("mes", month)


def with_season(films: DataFrame, calendar: M.Calendar = M.SOUTHERN) -> DataFrame:
    """Add ``temporada``, the season of the month in ``mes``."""
    return films.withColumn("temporada", M.season(col("mes"), calendar))


def with_release_season(films: DataFrame) -> DataFrame:
    """Add ``mes`` and ``temporada`` using the default date format and calendar."""
    return with_season(with_release_month(films))


def with_opening_ratio(films: DataFrame) -> DataFrame:
    """Filter to films with opening-day and US revenue and add their ratio as ``ratio_arranque``."""
    return films.filter(M.has_opening()).withColumn("ratio_arranque", M.opening_ratio())


def with_opening_class(
    films: DataFrame, high: float = M.SPIKE_RATIO, low: float = M.NORMAL_RATIO
) -> DataFrame:
    """Add ``tipo_arranque``, the opening class derived from ``ratio_arranque``."""
    return films.withColumn(
        "tipo_arranque", M.opening_class(col("ratio_arranque"), high, low)
    )


def with_opening(films: DataFrame) -> DataFrame:
    """Filter to films with opening data and add the opening ratio and class, using the default thresholds."""
    return with_opening_class(with_opening_ratio(films))
