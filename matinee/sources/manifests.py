"""Ingestion records: the source, path, ingestion time and approximate row count of each landed file."""

from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, substring_index

from matinee.sources.text_files import url_decoded

# The published schema of an ingestion record.
MANIFEST_SCHEMA = (
    "fuente string, archivo string, hdfs_path string, fecha_ingesta timestamp, "
    "filas_aprox bigint, formato string, descripcion string"
)


def build_ingestion_records(
    files: DataFrame, source: str, description: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Build ingestion records from ``(archivo, hdfs_path, filas_aprox)`` rows; ``ingested_at`` defaults to now."""
    return files.select(
        lit(source).alias("fuente"),
        "archivo",
        "hdfs_path",
        lit(ingested_at or datetime.now(timezone.utc)).alias("fecha_ingesta"),
        col("filas_aprox").cast("bigint"),
        lit("csv").alias("formato"),
        lit(description).alias("descripcion"),
    )


def ingest_manifest(
    spark: SparkSession,
    path: str,
    source: str,
    description: str,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Build one ingestion record for each existing CSV file at ``path``.

    ``filas_aprox`` is the file's line count minus one, without parsing: blank lines and line breaks
    inside cells are counted, and an empty file gives -1.
    """
    lines = spark.read.text(path)
    line_increments = lines.select(
        col("_metadata.file_path").alias("uri"), lit(1).alias("lines")
    )
    # An empty file produces no rows in the scan, so the -1 for each file's header comes from the file listing.
    listing = spark.createDataFrame(
        pa.table({"uri": pa.array(lines.inputFiles(), pa.string())})
    )
    header_adjustments = listing.select(
        regexp_replace("uri", ":///", ":/").alias("uri"), lit(-1).alias("lines")
    )

    file_path = url_decoded("uri")
    files = (
        line_increments.unionByName(header_adjustments)
        .groupBy("uri")
        .agg(F.sum("lines").alias("filas_aprox"))
        .withColumns(
            {"hdfs_path": file_path, "archivo": substring_index(file_path, "/", -1)}
        )
    )
    return build_ingestion_records(files, source, description, ingested_at)


def write_manifest(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines folder at ``path`` and return the stored records."""
    records.write.json(path, mode="overwrite")
    return read_manifest(records.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the ingestion records stored at ``path``."""
    return spark.read.json(path, schema=MANIFEST_SCHEMA)
