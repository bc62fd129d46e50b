"""Read corpus tables, each stored in the corpus folder as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read one corpus table, dropping any columns not listed in ``CORPUS_COLUMNS``."""
    df = spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
    return df.select(
        *(column for column in CORPUS_COLUMNS[table_name] if column in df.columns)
    )
