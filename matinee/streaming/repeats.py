"""Streaming deduplication without a watermark, so duplicates are dropped however late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from matinee.functions.parsing import named
from matinee.operators.cleaning import DIGEST_COLUMN


def deduplicate_stream(hashed_df: DataFrame) -> DataFrame:
    """Keep one row per raw-row digest from ``with_digest`` and drop the digest column. Requires update output mode.

    Spark's streaming deduplication does no partial aggregation before the shuffle, so a row resent
    millions of times would overload one task. An aggregation combines duplicates map-side and emits
    every group that a micro-batch updates. A row is new if all its copies have the same batch timestamp.
    """
    return (
        hashed_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*map(named, hashed_df.columns))
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new", DIGEST_COLUMN)
    )
