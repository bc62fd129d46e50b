"""Combined KPI reports: a per-film scorecard and a cube for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from matinee.functions import measures as M
from matinee.operators.kpis import director_scores
from matinee.operators.lookup import LookupTable, null_safe_join
from matinee.operators.measures import with_opening_class, with_release_season
from matinee.operators.medians import exact_median
from matinee.storage.scratch import materialize

SCORECARD = "curated/film_scorecard"

_DIMENSIONS = ("genre", "release_decade", "temporada")


def film_scorecard(films: DataFrame) -> DataFrame:
    """Return each film with its ROI, season, opening metrics and director score. Scans ``films`` twice."""
    film_metrics = with_release_season(films).select(
        "title",
        "genre",
        "director",
        "release_year",
        "release_decade",
        "global_box_office",
        M.roi().alias("roi"),
        "mes",
        "temporada",
        M.opening_ratio().alias("ratio_arranque"),
    )
    scores = LookupTable(
        director_scores(films).select("director", "score_ponderado"), ["director"]
    )
    return scores.join(with_opening_class(film_metrics))


def kpi_cube(films: DataFrame) -> DataFrame:
    """Aggregate revenue and ROI by genre, decade and season, with all subtotals; a null dimension means "all"."""
    rows = materialize(
        with_release_season(films).select(
            *_DIMENSIONS, "director", "global_box_office", M.roi().alias("roi")
        )
    )
    base_aggregates = rows.groupBy(*_DIMENSIONS).agg(
        count("*").alias("films"),
        F.sum("global_box_office").alias("revenue"),
        count("roi").alias("films_with_roi"),
        F.sum("roi").alias("roi_sum"),
    )
    totals = (
        _explode_grouping_sets(base_aggregates)
        .groupBy(*_DIMENSIONS)
        .agg(
            F.sum("films").alias("peliculas"),
            F.sum("revenue").alias("revenue_total"),
            try_divide(F.sum("roi_sum"), F.sum("films_with_roi")).alias("roi_promedio"),
        )
    )
    roi_df = rows.select(*_DIMENSIONS, "roi").filter("roi IS NOT NULL")
    medians = exact_median(
        roi_df, _DIMENSIONS, "roi", "roi_mediana", pool=_explode_grouping_sets
    )
    cube_df = null_safe_join(
        totals, _count_distinct_directors(rows), _DIMENSIONS, "left"
    ).select(
        *_DIMENSIONS,
        "peliculas",
        zeroifnull("directors").alias("directors"),
        "revenue_total",
        "roi_promedio",
    )
    return null_safe_join(cube_df, medians, _DIMENSIONS, "left")


def _count_distinct_directors(rows: DataFrame) -> DataFrame:
    """Compute the exact distinct ``directors`` count for each cube cell that has any.

    Periods are collected into one row per director and genre, plus one for all genres. Each row emits
    each of its cells once, so no task has to track the distinct directors per cell.
    """
    genre, decade, season = _DIMENSIONS
    rollup_null = lit(None).cast("string")

    def make_period(decade_value: Column, season_value: Column) -> Column:
        return struct(decade_value.alias(decade), season_value.alias(season))

    director_periods = (
        rows.filter("director IS NOT NULL")
        .withColumn(genre, explode(array(genre, rollup_null)))
        .groupBy("director", genre)
        .agg(collect_set(struct(decade, season)).alias("periods"))
    )
    periods = concat(
        "periods",
        transform(
            array_distinct(f"periods.{decade}"), lambda x: make_period(x, rollup_null)
        ),
        transform(
            array_distinct(f"periods.{season}"), lambda x: make_period(rollup_null, x)
        ),
        array(make_period(rollup_null, rollup_null)),
    )
    return (
        director_periods.select(genre, inline(periods))
        .groupBy(*_DIMENSIONS)
        .agg(count("*").alias("directors"))
    )


def _explode_grouping_sets(rows: DataFrame) -> DataFrame:
    """Replicate each row across the eight grouping sets, setting rolled-up dimensions to null."""
    grouping_id = col("_pooled")
    return rows.withColumn(
        "_pooled", explode(lit(list(range(2 ** len(_DIMENSIONS)))))
    ).withColumns(
        {
            name: when(bit_get(grouping_id, lit(bit)) == 0, col(name))
            for bit, name in enumerate(_DIMENSIONS)
        }
    )
