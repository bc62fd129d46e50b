"""Tests for the positive-unlabelled (PU) quality classifier. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from matinee.llm.learning import bounded_sample
from matinee.llm.quality import fit_quality_model, minimise_pu_risk
from matinee.llm.queries import quality_scores
from tests.llm.support import make_documents_df, generate_text, stored, values


def make_low_quality_text(seed):
    words = generate_text(seed).split()
    variants = [
        " ".join(f"{word.upper()}?!" for word in words),
        " 404 ".join(words),
        " ".join(words[:4] * 40),
    ]
    return variants[seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 10 + n)) for n in range(300)] + [
        (n, make_low_quality_text(n)) for n in range(300, 400)
    ]
    edge_cases = [(400, None), (401, ""), (None, generate_text(0)), rows[7]]
    positives = [(n, None) for n in [*range(0, 300, 3), 0, None, 400, 999]]
    return fit_quality_model(
        make_documents_df(spark, rows + edge_cases), make_documents_df(spark, positives)
    )


def test_estimates_class_prior_without_negative_labels(model):
    assert model.prior == pytest.approx(0.75, abs=0.05)


def test_separates_unseen_high_and_low_quality_texts(spark, model):
    high_quality = [generate_text(n, n - 997) for n in range(1000, 1100)]
    low_quality = [make_low_quality_text(n) for n in range(1000, 1030)]
    scores = values(spark, high_quality + low_quality, model.score("text"))
    assert min(scores[:100]) > 0.5 and max(scores[100:]) < 0.3


def test_learns_rare_low_quality_pattern_missing_from_sample(spark):
    ids_df = make_documents_df(spark, [(n, None) for n in range(1000)])
    sampled_ids = {
        row.doc_id for row in bounded_sample(ids_df, 100, "doc_id").collect()
    }
    rare_ids = [n for n in range(800, 1000) if n not in sampled_ids][:10]
    texts = [
        (
            generate_text(n).upper()
            if n in rare_ids
            else make_low_quality_text(3 * n + 2) if n >= 800 else generate_text(n)
        )
        for n in range(1000)
    ]
    model = fit_quality_model(
        make_documents_df(spark, enumerate(texts)),
        ids_df.filter("doc_id < 300"),
        sample_rows=100,
    )
    clean_score, uppercase_score = values(
        spark, [generate_text(2000), generate_text(2000).upper()], model.score("text")
    )
    assert clean_score > 0.5 and uppercase_score < 0.3


def test_score_uses_full_text_of_long_documents(spark, model):
    texts = [
        generate_text(1, 200_000),
        generate_text(1, 5_000) + f" {make_low_quality_text(0)}" * 500,
        "x" * 3_000_000,
    ]
    clean_score, noisy_score, single_word_score = values(
        spark, texts, model.score("text")
    )
    assert clean_score > 0.5 > noisy_score and 0 <= single_word_score <= 1


def test_texts_without_words_score_zero(spark, model):
    assert values(spark, [None, "", " \n\t"], model.score("text")) == [0, 0, 0]


def test_model_without_positives_accepts_any_text_with_words(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_documents_df(spark, [])
    )
    assert values(
        spark, [make_low_quality_text(0), None], model.score("text")
    ) == pytest.approx([1, 0], abs=1e-3)
    assert values(spark, [], model.score("text")) == []


def test_negative_class_risk_is_clipped_at_zero():
    """Each unlabelled row has a unique feature, so rejecting all of them would minimise the unclipped risk."""
    unlabelled = np.hstack([np.ones((50, 1)), np.diag(np.linspace(1, 5, 50))])
    positives = np.hstack([np.ones((50, 1)), np.zeros((50, 50))])
    weights = minimise_pu_risk(positives, unlabelled, prior=0.8, start=np.zeros(51))
    assert (unlabelled @ weights > 0).mean() >= 0.6


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder):
    scored = {row.doc_id: row for row in quality_scores(spark, sample_folder).collect()}
    assert len(scored) == len(stored(sample_folder, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    held_out = [
        label
        for label in stored(sample_folder, "labels")
        if scored[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                scored[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        >= 0.97
    )
