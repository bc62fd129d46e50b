"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

import random
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ba ko ri ta mu sel din por va le nu gi fo ham tes ul".split()
_SHORT_WORDS = "a of to in the and it".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "score place row count fingerprint content spans ids counts toxic words belief position start".split()


def generate_text(seed, num_words=120, syllables=_SYLLABLES):
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    words = []
    is_sentence_start = True
    for _ in range(num_words):
        word = (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        word = word.capitalize() if is_sentence_start else word
        is_sentence_start = rng.random() < 0.1
        words.append(word + "." * is_sentence_start)
    return " ".join(words)


def make_df(spark, rows, **column_types):
    """Build a DataFrame from tuples and Arrow types, adding columns that collide with the operators' internal names."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    conflicting = {
        name: pa.array(["clash"] * len(rows), pa.string())
        for name in _CONFLICTING_COLUMNS
        if name not in column_types
    }
    return spark.createDataFrame(pa.table(columns | conflicting)).coalesce(3)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def values(spark, texts, column):
    """Evaluate a column expression on each text and return the results in input order."""
    rows = make_documents_df(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def stored(folder, table_name):
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


@contextmanager
def in_small_pieces(spark):
    """Temporarily configure Spark so small inputs span multiple partitions and Arrow batches, as large inputs do."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
