"""Slowly changing dimension (SCD Type 2) history of each film's reported attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, expr, struct

from matinee.functions.measures import seconds_between
from matinee.operators.ordering import with_lag_and_lead
from matinee.schema import FILM_KEY, MONEY_COLUMNS
from matinee.storage.scratch import materialize
from matinee.updates.catalogue import get_latest_updates

VERSION_HISTORY = "curated/film_version_history"

_TRACKED_COLUMNS = ("genre", "director", *MONEY_COLUMNS)


def film_version_history(updates_df: DataFrame) -> DataFrame:
    """Return one version for each cleaned update that changed a film's genre, director or monetary columns.

    Updates without an export time are excluded. If several updates to a film share an export time,
    only the one with the highest ``update_id`` is kept.
    """
    timestamped_df = updates_df.filter("exported_at IS NOT NULL").select(
        "update_id", "exported_at", *FILM_KEY, *_TRACKED_COLUMNS
    )
    epoch_seconds = seconds_between(
        expr("TIMESTAMP_NTZ '1970-01-01'"), col("exported_at")
    )
    deduped_df = materialize(
        get_latest_updates(timestamped_df, [*FILM_KEY, "exported_at"]).withColumn(
            "instant", epoch_seconds
        )
    )

    version_columns = ["update_id", *FILM_KEY, "genre", "director", "global_box_office"]
    changes_df = materialize(
        with_lag_and_lead(
            deduped_df.withColumn("figures", struct(*_TRACKED_COLUMNS)),
            FILM_KEY,
            "instant",
            "figures",
        )
        .filter(~equal_null("figures", "previous"))
        .withColumn(
            "revenue_change",
            col("global_box_office") - col("previous.global_box_office"),
        )
        .select(*version_columns, "exported_at", "instant", "revenue_change")
    )
    return with_lag_and_lead(changes_df, FILM_KEY, "instant", "exported_at").select(
        *version_columns,
        col("position").cast("int").alias("version_no"),
        col("exported_at").alias("valid_from"),
        col("following").alias("valid_to"),
        "revenue_change",
    )
