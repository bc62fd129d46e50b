"""End-to-end tests for the corpus pipeline. The texts and the email address are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, main, run
from matinee.llm.corpus import read_corpus
from matinee.storage.scratch import materialize
from tests.llm.support import generate_text
from tests.llm.test_packing import expected_ids

NUMBER, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": NUMBER,
            "text": TEXT,
            "lang": TEXT,
            "source": TEXT,
            "n_chars": NUMBER,
        }
    ),
    "labels": pa.schema({"doc_id": NUMBER, "quality": NUMBER}),
    "benchmark": pa.schema({"item_id": NUMBER, "text": TEXT}),
}


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_handles_its_target_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    clean = {n: generate_text(n) for n in range(100)}
    low_quality = {n: "BUY!! NOW!! " * n for n in range(100, 120)} | {
        120: None,
        121: "",
    }
    long_text = generate_text(200, 5000)
    duplicates = {201: clean[1], 202: long_text + " again"}
    contaminated = {300: f"{generate_text(300)} {generate_text(1000, 30)}"}
    with_pii = {400: generate_text(400) + " ada@example.org"}
    texts = (
        clean | low_quality | {200: long_text} | duplicates | contaminated | with_pii
    )
    folder = write_corpus(
        tmp_path,
        documents=[*texts.items(), (2, clean[2]), (None, generate_text(500))],
        labels=[(n, 1) for n in range(60)],
        benchmark=[(0, generate_text(1000, 30))],
    )

    docs_df, ids_by_stage = read_corpus(spark, folder, "documents"), [{*texts, None}]
    for _, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == SCHEMAS["documents"].names
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(low_quality), {*duplicates, None}, set(contaminated), set()]
    expected_texts = clean | {200: long_text, 400: generate_text(400) + " <EMAIL>"}
    assert sorted(docs_df.select("doc_id", "text", "n_chars").collect()) == [
        (*doc, len(doc[1])) for doc in expected_texts.items()
    ]

    token_counts = Counter()
    for piece in run(spark, folder).collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(ids) + 1
        for doc_id, ids in zip(expected_texts, expected_ids(expected_texts.values()))
    }


def test_cli_handles_empty_corpus(spark, tmp_path):
    main([write_corpus(tmp_path), str(tmp_path / "packed")])
    assert spark.read.parquet(str(tmp_path / "packed")).collect() == []
