"""Tests for weakly supervised toxicity scoring. The abusive texts and the zorg- prefixed language are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from matinee.llm.label_model import fit_label_model
from matinee.llm.queries import toxicity_scores
from matinee.llm.toxicity import _assign_soft_labels, fit_toxicity_model
from matinee.operators.lookup import LookupTable
from tests.llm.support import make_documents_df, make_df, generate_text, stored, values
from tests.support import disable_broadcast_and_coalescing

LEXICON_WORDS = ["idiot", "loser", "pathetic", "scum", "dunderhead"]
FOREIGN_WORDS = ["zorgal", "zorgim", "zorgut", "zorgesh", "zorgon", "zorgax"]


def make_toxic_text(seed, toxic_words):
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for word in rng.sample(toxic_words, 3):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    word_lists = [None] * 8 + [LEXICON_WORDS, FOREIGN_WORDS]
    rows = [
        (
            n,
            (
                make_toxic_text(n, word_lists[n % 10])
                if word_lists[n % 10]
                else generate_text(n)
            ),
        )
        for n in range(500)
    ]
    near_duplicates = [
        (n, f"{rows[8][1]} harmless{n % 2} {n}") for n in range(500, 700)
    ]
    labels = [(n, int(n % 10 >= 8)) for n in range(200)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    edge_case_rows = [(700, None), (701, ""), (None, generate_text(0)), rows[3]]
    edge_case_labels = [(None, 1), (300, None), (8, 0), (700, 1)]
    labels_df = make_df(
        spark, labels + edge_case_labels, doc_id=pa.int64(), toxic=pa.int32()
    )
    return fit_toxicity_model(
        make_documents_df(spark, rows + near_duplicates + edge_case_rows), labels_df
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    rates = np.array(
        [[0.01, 0.05, 0.02, 0.03, 0.2, 0.2], [0.8, 0.6, 0.5, 0.7, 0.4, 0.4]]
    )
    votes = (rng.random((len(y_true), 6)) < rates[y_true.astype(int)]).astype(int)
    votes[:, 5] = np.where(rng.random(len(y_true)) < 0.9, votes[:, 4], votes[:, 5])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.rates == pytest.approx(rates, abs=0.03)
    assert model.accuracies == pytest.approx(
        [y_true[column == 1].mean() for column in votes.T], abs=0.03
    )
    assert model.correlations[:, 4, 5] == pytest.approx([0.9, 0.9], abs=0.03)
    assert abs(model.correlations[:, 0, 1]).max() < 0.05
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_classifies_unseen_documents_in_both_languages(spark, model):
    clean_texts = [generate_text(n) for n in range(1000, 1100)]
    toxic_texts = [
        make_toxic_text(n, words)
        for n in range(1000, 1020)
        for words in (LEXICON_WORDS, FOREIGN_WORDS)
    ]
    scores = values(spark, clean_texts + toxic_texts, model.score("text"))
    assert max(scores[:100]) < 0.7 <= min(scores[100:])


def test_mines_stems_and_ignores_terms_from_near_duplicates(model):
    assert {"zorg*", "dunderhead"} <= set(model.voters.mined.terms)
    assert not [term for term in model.lexicon.terms if term.startswith("harm")]


def test_scores_edge_case_and_long_texts(spark, model):
    long_text = generate_text(5, 100_000)
    texts = [None, "", "?!", long_text, f"{long_text} You IDIOT,loser! Pathetic scum."]
    *no_token_scores, clean_score, toxic_suffix_score = values(
        spark, texts, model.score("text")
    )
    assert no_token_scores == [0, 0, 0] and clean_score < 0.7 <= toxic_suffix_score


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rows = [
        (n, make_toxic_text(n, LEXICON_WORDS) if n % 5 == 0 else generate_text(n))
        for n in range(300)
    ]
    model = fit_toxicity_model(make_documents_df(spark, rows))
    assert "dunderhead" in model.lexicon.terms and not model.voters.mined.terms
    clean_score, toxic_score = values(
        spark,
        [generate_text(999), make_toxic_text(999, LEXICON_WORDS)],
        model.score("text"),
    )
    assert clean_score < 0.7 <= toxic_score


def test_out_of_sample_terms_are_mined_and_weighted(spark):
    rows = [
        (n, make_toxic_text(n, LEXICON_WORDS[:4]) if n % 10 == 0 else generate_text(n))
        for n in range(1000)
    ]
    rows += [
        (n, f"{make_toxic_text(n, LEXICON_WORDS[:4])} wazzock")
        for n in range(1000, 1008)
    ]
    rows += [(2000, f"{make_toxic_text(2000, LEXICON_WORDS[:4])} harmless")] * 20
    model = fit_toxicity_model(make_documents_df(spark, rows), unlabelled_rows=20)
    weights = dict(zip(reversed(model.lexicon.terms), reversed(model.weights)))
    assert weights.get("wazzock", 0) > 0 and "harmless" not in weights


def test_empty_corpus_falls_back_to_word_lists(spark):
    model = fit_toxicity_model(make_documents_df(spark, []))
    clean_score, toxic_score = values(
        spark, ["a fine day", "a stupid loser"], model.score("text")
    )
    assert clean_score < 0.7 <= toxic_score


def test_held_out_precision_and_recall_on_large_corpus(spark, large_folder):
    scores_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, large_folder).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores_by_id.items()
    )
    held_out = [
        label
        for label in stored(large_folder, "labels")
        if scores_by_id[label["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [
            (label["toxic"], scores_by_id[label["doc_id"]].predicted)
            for label in held_out
        ],
        bool,
    ).T
    assert y_true[y_pred].mean() >= 0.95 and y_pred[y_true].mean() >= 0.9


def test_soft_labeling_deduplicates_without_shuffling_corpus(spark, monkeypatch):
    join_row_counts = []
    original_join = LookupTable.join
    monkeypatch.setattr(
        LookupTable,
        "join",
        lambda self, df, how: join_row_counts.append(df.count())
        or original_join(self, df, how),
    )
    rows = [(n, f"text{n % 600}") for n in range(1000)] + [(500, "text500")] * 3
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    labeled_df = docs_df.filter("doc_id = 607").withColumn("toxic", lit(1.0))
    with disable_broadcast_and_coalescing(spark):
        soft_labels = (
            _assign_soft_labels(docs_df, labeled_df, lit(0.0))
            .select("text", "weight", "belief")
            .collect()
        )
    expected = [(f"text{n}", 1.0, float(n == 7)) for n in range(600) if n != 500] + [
        ("text500", 0.25, 0.0)
    ] * 4
    assert sorted(map(tuple, soft_labels)) == sorted(expected)
    assert sum(join_row_counts) < len(rows) / 10
