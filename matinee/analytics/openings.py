"""Reports relating a film's opening to its overall box-office performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    lit,
    median,
    rint,
    sequence,
    when,
)

from matinee.functions import measures as M
from matinee.operators.lookup import LookupTable
from matinee.operators.measures import (
    with_opening,
    with_opening_class,
    with_opening_ratio,
)
from matinee.operators.medians import exact_median, with_median_input
from matinee.operators.ordering import with_ranks
from matinee.schema import RATING_SCALE
from matinee.storage.scratch import materialize


def holdover_candidates(films: DataFrame) -> DataFrame:
    """Return slow openers with at least the median US revenue for their genre and year, ranked within the year."""
    peer_keys = ["genre", "release_year"]
    openings = materialize(
        with_opening_ratio(films).select(
            "title", *peer_keys, "us_box_office", "ratio_arranque"
        )
    )
    medians = exact_median(openings, peer_keys, "us_box_office", "peer_median")
    sustained = (
        with_opening_class(openings)
        .filter(col("tipo_arranque") == M.SUSTAINED)
        .drop("tipo_arranque")
    )
    candidates = (
        LookupTable(medians, peer_keys)
        .join(sustained)
        .filter("us_box_office >= peer_median")
    )
    ranked = with_ranks(candidates, ["release_year"], "us_box_office")
    return ranked.select(*candidates.columns, (col("above") + 1).alias("place"))


def opening_class_outcomes(films: DataFrame) -> DataFrame:
    """Compute frequency, first-week revenue share, median ROI and mean rating per decade and opening class."""
    keys = ["release_decade", "tipo_arranque"]
    has_first_week_sales = col("first_week_us_sales") > 0
    openings = materialize(
        with_opening(films).select(
            *keys,
            when(has_first_week_sales, col("first_week_us_sales")).alias("first_week"),
            when(has_first_week_sales, col("us_box_office")).alias("whole_run"),
            M.roi().alias("roi"),
            M.valid_score("imdb_rating", RATING_SCALE).alias("rating"),
        )
    )
    outcomes = (
        with_median_input(openings, keys, "roi", "middle_roi")
        .groupBy(*keys)
        .agg(
            count("*").alias("peliculas"),
            (F.sum("first_week") / F.sum("whole_run")).alias("week_share"),
            median("middle_roi").alias("roi_mediana"),
            avg("rating").alias("rating_promedio"),
        )
    )
    decade_share = col("peliculas") / F.sum("peliculas").over(
        Window.partitionBy("release_decade")
    )
    return outcomes.select(
        *keys,
        "peliculas",
        decade_share.alias("decade_share"),
        "week_share",
        "roi_mediana",
        "rating_promedio",
    )


def opening_threshold_sweep(films: DataFrame, max_pct: int = 50) -> DataFrame:
    """Per genre and whole-percent threshold, total the films and US revenue with at least that opening ratio."""
    # Flooring ratio * 100 can be off by one (0.29 gives 28.999...), so compare against the nearest threshold.
    ratio = col("ratio_arranque")
    nearest_pct = least(rint(ratio * 100), lit(max_pct))
    max_threshold_met = nearest_pct - (ratio < nearest_pct / 100).cast("int")
    meets_threshold = col("highest_reached") >= col("threshold_pct")
    qualifying_count = F.sum(when(meets_threshold, col("films")).otherwise(0))
    return (
        with_opening_ratio(films)
        .groupBy("genre", max_threshold_met.alias("highest_reached"))
        .agg(count("*").alias("films"), F.sum("us_box_office").alias("revenue"))
        .withColumn("threshold_pct", explode(sequence(lit(1), lit(max_pct))))
        .groupBy("genre", "threshold_pct")
        .agg(
            qualifying_count.alias("peliculas"),
            (qualifying_count / F.sum("films")).alias("film_share"),
            F.sum(when(meets_threshold, col("revenue")).otherwise(0.0)).alias(
                "us_revenue"
            ),
        )
    )
