"""Read CSV files that have a header row."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.storage.filesystem import glob_exists

log = logging.getLogger(__name__)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    optional: bool = False,
    **options: Any,
) -> DataFrame | None:
    """Read a CSV file, folder or glob with a header; ``options`` are passed to Spark's reader.

    Without a ``schema`` the types are inferred, which costs a pass over the data; pass
    ``inferSchema=False`` to read every column as a string instead. If an ``optional`` source is
    missing, a warning is logged and ``None`` returned.
    """
    if optional and not glob_exists(spark, path):
        log.warning("Skipping the optional source %s: there is no such file.", path)
        return None
    return (
        spark.read.options(header=True, inferSchema=schema is None)
        .options(**options)
        .csv(path, schema=schema)
    )
