"""Queries that run the operators on a corpus folder with production settings and return per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    collect_set,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from matinee.llm.chat import format_conversations, parse_and_digest_conversations
from matinee.llm.corpus import read_corpus
from matinee.llm.decontamination import find_leaks
from matinee.llm.language import fit_language_model
from matinee.llm.neighbours import nearest_neighbours
from matinee.llm.packing import pack_documents
from matinee.llm.pii import BASE_RECOGNIZERS, personal_data_spans
from matinee.llm.quality import QualityModel, fit_quality_model
from matinee.llm.repeats import remove_repeated_spans
from matinee.llm.simhash import near_duplicate_groups
from matinee.llm.toxicity import fit_toxicity_model
from matinee.operators.lookup import LookupTable

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction. One fifth of the labels are held out for evaluation."""
    docs = read_corpus(spark, folder, "documents")
    model = train_quality_model(docs, read_corpus(spark, folder, "labels"))
    return _predict_with_threshold(
        docs, _in_fold(0, of=5), model.score("text"), QUALITY_THRESHOLD
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model whose positives are the documents labelled as good, excluding the held-out fifth."""
    return fit_quality_model(
        docs, labels.filter((col("quality") == 1) & ~_in_fold(0, of=5))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction. One third of the labels are held out."""
    docs = read_corpus(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_corpus(spark, folder, "labels").filter(~held_out)
    )
    return _predict_with_threshold(
        docs, held_out, model.score("text"), TOXICITY_THRESHOLD
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning each document's removal counts and a digest of its remaining bytes."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_spans(
        read_corpus(spark, folder, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One quarter of the documents are held out."""
    docs = read_corpus(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_language_model(docs.filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("guess")
    ).select(
        "doc_id",
        "held_out",
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.family",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = pack_with_default_tokenizer(
        read_corpus(spark, folder, "documents"), tokenizer_folder
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def pack_with_default_tokenizer(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences. ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` env variable."""
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, END_OF_DOCUMENT, sequence_length=4096)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_corpus(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and ids, and minimum edit distance."""
    docs = read_corpus(spark, folder, "documents")
    leaks = find_leaks(docs, read_corpus(spark, folder, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("fewest_edits"),
    )
    return (
        LookupTable(leaks_by_doc, ["doc_id"])
        .join(docs.select("doc_id"))
        .select(
            "doc_id",
            col("fewest_edits").isNotNull().alias("contaminated"),
            zeroifnull(array_size("item_ids")).alias("n_items"),
            concat_ws(",", col("item_ids").cast("array<string>")).alias("items"),
            "fewest_edits",
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint, in hexadecimal, and its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the standard template, then parse the output and compute its digests."""
    return parse_and_digest_conversations(format_conversations(turns))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of every base PII kind, a digest of those spans, and all detected spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    spans_df = read_corpus(spark, folder, "documents").select(
        "doc_id", personal_data_spans("text").alias("found")
    )
    return spans_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predict_with_threshold(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
