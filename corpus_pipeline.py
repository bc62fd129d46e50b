"""From raw documents to training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the previous stage's output, and the corpus folder, from which it
may read labels or the benchmark. Every stage except the last returns a DataFrame of documents.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from matinee.llm.corpus import read_corpus
from matinee.llm.decontamination import drop_contaminated
from matinee.llm.pii import personal_data_spans, redact
from matinee.llm.queries import (
    QUALITY_THRESHOLD,
    pack_with_default_tokenizer,
    train_quality_model,
)
from matinee.llm.simhash import drop_near_duplicates
from matinee.storage.scratch import materialize, scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including those with null or blank text."""
    model = train_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each group. Rows with a null id are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = docs.withColumn("text", redact(col("text"), personal_data_spans("text")))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks packed into 4096-token sequences. Null text is treated as empty."""
    return pack_with_default_tokenizer(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus folder.

    Each result is written as Parquet to the shared checkpoint folder and read back, so losing an
    executor never recomputes an earlier stage. The previous stage's checkpoint is then deleted.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = scratch_folder(spark)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), checkpoint)
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line. The master and all tuning come from the Spark configuration."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new path for the packed pieces, as Parquet")
    arguments = parser.parse_args(argv)
    run(
        SparkSession.builder.appName("matinee-corpus").getOrCreate(), arguments.corpus
    ).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
