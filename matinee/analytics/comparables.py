"""Benchmark each film against earlier films of its genre with half to twice its budget.

This avoids a self-join. For each genre and year, films from the preceding years are ordered by
budget, so a film's comparables form a range that can be aggregated from running totals. Budgets
are partitioned into bands at powers of 4. A range spans a factor of 4, so it is always a suffix
of one band plus a prefix of the next, which avoids subtracting large totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    log2,
    rint,
    struct,
    try_divide,
)

from matinee.functions import measures as M
from matinee.operators.lookup import LookupTable
from matinee.operators.ordering import with_running_totals
from matinee.storage.scratch import materialize

_BUDGET_GROUP_KEYS = ["genre", "release_year", "production_budget"]


def comparable_films(films: DataFrame, years_back: int = 5) -> DataFrame:
    """Return each film with the count and mean revenue of its comparables, and its revenue relative to that mean."""
    valid_df = materialize(
        films.filter(M.has_budget() & M.has_revenue()).select(
            "title", *_BUDGET_GROUP_KEYS, "global_box_office"
        )
    )
    budget_groups = valid_df.groupBy(*_BUDGET_GROUP_KEYS).agg(
        count("*").alias("films"), F.sum("global_box_office").alias("revenue")
    )
    events = materialize(_build_range_events(budget_groups, years_back))
    totals = with_running_totals(
        events, ["genre", "year", "band"], "position", ["films", "revenue"]
    )
    return (
        LookupTable(_sum_range_totals(totals), _BUDGET_GROUP_KEYS)
        .join(valid_df)
        .withColumn("performance", col("global_box_office") / col("comparable_revenue"))
    )


def _build_range_events(budget_groups: DataFrame, years_back: int) -> DataFrame:
    """Per genre, year and position, return earlier films' totals and the budgets whose range starts or ends there."""
    year = col("release_year").cast("long")
    budget = col("production_budget")
    defaults = {
        "films": lit(0),
        "revenue": lit(0.0),
        "starts": lit(None),
        "ends": lit(None),
    }

    def make_event(
        target_year: Column, position: Column, **overrides: Column
    ) -> Column:
        fields = {"year": target_year, "position": position, **defaults, **overrides}
        return struct(*(value.alias(name) for name, value in fields.items()))

    boundary_events = [
        make_event(year, budget / 2, starts=budget),
        make_event(year, budget * 2, ends=budget),
    ]
    film_events = [
        make_event(year + offset, budget, films=col("films"), revenue=col("revenue"))
        for offset in range(1, years_back + 1)
    ]
    return (
        budget_groups.select("genre", inline(array(*boundary_events, *film_events)))
        .groupBy("genre", "year", "position")
        .agg(
            F.sum("films").alias("films"),
            F.sum("revenue").alias("revenue"),
            F.max("starts").alias("starts"),
            F.max("ends").alias("ends"),
        )
        .withColumn("band", _floor_log4(col("position")))
    )


def _floor_log4(position: Column) -> Column:
    """Compute ``floor(log4(position))``, correcting for floating-point error in the logarithm."""
    nearest = rint(log2(position) / 2)
    return nearest - (position < F.pow(4.0, nearest)).cast("int")


def _sum_range_totals(totals: DataFrame) -> DataFrame:
    """Combine each range's suffix and prefix sums into a count and mean revenue per genre, year and budget."""
    partial_sums = [
        struct(
            col(boundary).alias("production_budget"),
            (col("films") + col(f"films_{side}")).alias("films"),
            (col("revenue") + col(f"revenue_{side}")).alias("revenue"),
        )
        for boundary, side in (("starts", "after"), ("ends", "before"))
    ]
    return (
        totals.select("genre", "year", inline(array(*partial_sums)))
        .filter("production_budget IS NOT NULL")
        .groupBy(
            "genre", col("year").cast("int").alias("release_year"), "production_budget"
        )
        .agg(
            F.sum("films").alias("comparables"),
            try_divide(F.sum("revenue"), F.sum("films")).alias("comparable_revenue"),
        )
    )
