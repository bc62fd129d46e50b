"""Refresh published KPIs from later exports and report the changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from matinee.operators.kpis import director_scores
from matinee.operators.ordering import with_ranks
from matinee.plans.build import publish_reports
from matinee.plans.lake import REPORTS, ROI_BY_GENRE
from matinee.schema import FILM_KEY
from matinee.storage.scratch import materialize
from matinee.updates.catalogue import Catalogue, apply_updates

PREVIOUS_ROI = "curated/kpi_roi/roi_por_genero_anterior"


def republish_kpis(catalogue: Catalogue) -> DataFrame:
    """Overwrite all seven KPI tables from the merged catalogue and return their inventory."""
    publish_reports(catalogue.lake, catalogue.read())
    return catalogue.lake.inventory(REPORTS)


def refresh_roi_by_genre(catalogue: Catalogue, updates: DataFrame) -> DataFrame:
    """Merge cleaned updates, refresh the published ROI table, and return its new and old values.

    If the table does not exist, it is first published from the current catalogue. The old values
    are snapshotted before the catalogue changes, so a rerun reports the same differences.
    All genres are recomputed: an exact median cannot be updated incrementally, and an export
    affects nearly every genre.
    """
    lake = catalogue.lake
    if not lake.holds(ROI_BY_GENRE.table):
        lake.publish(ROI_BY_GENRE, catalogue.read())
    published_roi = lake.read(ROI_BY_GENRE.table)
    catalogue.merge(
        updates, before_change=lambda: lake.write(PREVIOUS_ROI, published_roi)
    )
    lake.write_if_absent(PREVIOUS_ROI, published_roi)

    new_roi = lake.publish(ROI_BY_GENRE, catalogue.read())
    old_roi = lake.read(PREVIOUS_ROI).selectExpr(
        "genre", "peliculas AS peliculas_before", "roi_promedio AS roi_promedio_before"
    )
    return new_roi.join(old_roi, "genre", "full").na.fill(
        0, ["peliculas", "peliculas_before"]
    )


def director_rank_movement(films: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each director's score and rank before and after cleaned updates, with the direction of change."""
    columns = [*FILM_KEY, "director", "global_box_office"]
    old_films = materialize(films.select(columns))
    new_films = apply_updates(
        old_films, updates.select("update_id", "exported_at", *columns)
    )
    scores = director_scores(old_films).withColumn("ranking", lit("before"))
    scores = scores.union(
        director_scores(new_films).withColumn("ranking", lit("after"))
    )
    ranked = with_ranks(
        scores.select("ranking", "director", "score_ponderado"),
        ["ranking"],
        "score_ponderado",
    )

    pivot_exprs = [
        F.max(when(col("ranking") == ranking, value)).alias(f"{name}_{ranking}")
        for name, value in (
            ("score", col("score_ponderado")),
            ("place", col("above") + 1),
        )
        for ranking in ("before", "after")
    ]
    old_rank = col("place_before")
    new_rank = col("place_after")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    return ranked.groupBy("director").agg(*pivot_exprs).withColumn("movement", movement)
