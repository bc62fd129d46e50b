"""Data quality reports on cleaned films, showing issues that survive cleaning and affect the KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    year,
)

from matinee.functions import measures as M
from matinee.functions.parsing import to_iso_date
from matinee.functions.text import folded_label
from matinee.operators.cleaning import (
    COPY_COUNT_COLUMN,
    DIGEST_COLUMN,
    count_copies,
    with_digest,
)
from matinee.operators.lookup import LookupTable
from matinee.schema import FILM_KEY, MONEY_COLUMNS, SCORE_SCALES
from matinee.storage.scratch import materialize

# Rule name -> (part column, total column). A rule is violated when the part exceeds a known total.
_PART_TOTAL_RULES = {
    "day_above_week": ("opening_day_sales", "first_week_us_sales"),
    "week_above_us": ("first_week_us_sales", "us_box_office"),
    "us_above_global": ("us_box_office", "global_box_office"),
}


def repeated_film_keys(films: DataFrame) -> DataFrame:
    """Return duplicate (title, year) keys and the revenue counted in excess of each key's highest-grossing row."""
    # Aggregate in stages, reducing rows before each shuffle, so a placeholder title cannot overload one task.
    by_director = (
        count_copies(
            with_digest(films).select(
                *FILM_KEY, "director", "global_box_office", DIGEST_COLUMN
            )
        )
        .groupBy(*FILM_KEY, "director")
        .agg(
            F.sum(COPY_COUNT_COLUMN).alias("films"),
            count("*").alias("variants"),
            F.sum(col("global_box_office") * col(COPY_COUNT_COLUMN)).alias("revenue"),
            F.max("global_box_office").alias("best"),
        )
    )
    by_key = by_director.groupBy(*FILM_KEY).agg(
        F.sum("films").alias("peliculas"),
        F.sum("variants").alias("variants"),
        count("director").alias("directors"),
        F.sum("revenue").alias("revenue_total"),
        (F.sum("revenue") - F.max("best")).alias("revenue_surplus"),
    )
    return by_key.filter("peliculas > 1")


def implausible_figures(films: DataFrame) -> DataFrame:
    """Return one row per film and plausibility rule that it violates."""
    out_of_range = [
        ~col(name).between(0, max_score) for name, max_score in SCORE_SCALES.items()
    ]
    rules = {
        "date_year": year(to_iso_date("release_date")) != col("release_year"),
        "negative_money": least(*MONEY_COLUMNS) < 0,
        "rating_range": greatest(*out_of_range),
    }
    for name, (part, total) in _PART_TOTAL_RULES.items():
        rules[name] = (col(total) > 0) & (col(part) > col(total))

    violations = explode(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    return films.select(
        "title", "genre", "release_year", violations.alias("rule_name")
    ).filter("rule_name IS NOT NULL")


def kpi_reconciliation(films: DataFrame) -> DataFrame:
    """Return the included and excluded film counts and revenue per genre and KPI group."""
    kpi_filters = {
        "roi": M.has_budget(),
        "temporada": lit(True),
        "directores": M.counts_for_director(),
        "arranque": M.has_opening(),
    }
    by_eligibility = (
        films.withColumns(kpi_filters)
        .groupBy("genre", *kpi_filters)
        .agg(
            count("*").alias("films"),
            F.sum("global_box_office").alias("revenue"),
            count_if(col("global_box_office") == 0).alias("zero_revenue"),
        )
    )
    masks = {"in": col("taken"), "out": ~col("taken")}
    metrics = [
        ("films", "in"),
        ("films", "out"),
        ("revenue", "in"),
        ("revenue", "out"),
        ("zero_revenue", "in"),
    ]
    return (
        by_eligibility.unpivot(
            ["genre", "films", "revenue", "zero_revenue"],
            list(kpi_filters),
            "kpi",
            "taken",
        )
        .groupBy("genre", "kpi")
        .agg(
            *(
                F.sum(when(masks[suffix], col(name)).otherwise(0)).alias(
                    f"{name}_{suffix}"
                )
                for name, suffix in metrics
            )
        )
    )


def label_variants(
    films: DataFrame, columns: Sequence[str] = ("genre", "director")
) -> DataFrame:
    """Return labels that differ only in case, whitespace or Unicode form, each with its most frequent spelling."""
    spellings = materialize(
        films.unpivot("global_box_office", list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(
            count("*").alias("peliculas"),
            F.sum("global_box_office").alias("revenue_total"),
        )
        .withColumn("folded", folded_label(col("spelling")))
    )
    inconsistent_labels = (
        spellings.filter("folded != ''")
        .groupBy("column_name", "folded")
        .agg(
            count("*").alias("spellings"),
            min_by("spelling", struct(-col("peliculas"), "spelling")).alias(
                "preferred"
            ),
        )
        .filter("spellings > 1")
    )
    return (
        LookupTable(inconsistent_labels, ["column_name", "folded"])
        .join(spellings, "inner")
        .select("column_name", "spelling", "preferred", "peliculas", "revenue_total")
    )


def with_canonical_labels(
    films: DataFrame, columns: Sequence[str] = ("genre", "director")
) -> DataFrame:
    """Standardize labels using ``label_variants``, so KPIs group variants together. Scans ``films`` twice."""
    variants = materialize(label_variants(films, columns))
    for name in columns:
        replacements = variants.filter(
            (col("column_name") == name) & (col("spelling") != col("preferred"))
        )
        films = (
            LookupTable(
                replacements.select(col("spelling").alias(name), "preferred"), [name]
            )
            .join(films)
            .withColumn(name, coalesce("preferred", name))
            .drop("preferred")
        )
    return films
