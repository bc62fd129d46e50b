"""Tests for hierarchical language identification, using synthetic languages labelled with real language codes."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm.language import fit_language_model, train_svm
from matinee.llm.queries import document_languages
from tests.llm.support import make_df, generate_text, stored, values

SOUTHERN = "la ra mi do que ta ci no".split()
NORTHERN = "sk en jor vik hed sto lig".split()
SYLLABLES = {
    "es": [*SOUTHERN, "ción", "ño"],
    "pt": [*SOUTHERN, "ção", "nho"],
    "it": [*SOUTHERN, "zione", "gno"],
    "da": [*NORTHERN, "øj", "æn"],
    "sv": [*NORTHERN, "öj", "än"],
    "qx": "ко ми за ту".split(),
}


def fit(spark, rows, **options):
    return fit_language_model(
        make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string()),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 60 + ["es"] * 300)
    ]
    edge_cases = [
        (1000, None, "es"),
        (1001, "", "pt"),
        (1002, generate_text(0), None),
        (None, rows[0][1], "es"),
        rows[1],
    ]
    return fit(spark, rows + edge_cases, docs_per_rival=50)


def test_distinguishes_languages_within_a_family(spark, model):
    languages = [*SYLLABLES] * 20
    texts = [
        generate_text(5000 + n, 40, SYLLABLES[lang]) for n, lang in enumerate(languages)
    ]
    predictions = values(spark, texts, model.predict("text"))
    assert [prediction.lang for prediction in predictions] == languages
    assert [prediction.family for prediction in predictions[:6]] == ["romance"] * 3 + [
        "germanic"
    ] * 2 + ["qx"]
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)


def test_trains_one_svm_per_class_pair(model):
    assert len(model.families.weights) == 3
    assert {
        family: len(classifier.weights) for family, classifier in model.members.items()
    } == {"romance": 3, "germanic": 1, "qx": 0}


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = values(spark, [None, "", "12 + 3 = 15", "🙂"], model.predict("text"))
    assert {tuple(prediction) for prediction in predictions} == {("und", "und", 0)}


def test_prediction_uses_full_text_of_long_documents(spark, model):
    texts = [
        generate_text(1, 2000, SYLLABLES["da"])
        + " "
        + generate_text(2, 100_000, SYLLABLES["pt"]),
        "коми" * 250_000,
    ]
    assert [
        prediction.lang for prediction in values(spark, texts, model.predict("text"))
    ] == ["pt", "qx"]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "hola", "es")], ("es", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    (prediction,) = values(spark, ["anything"], fit(spark, rows).predict("text"))
    assert (prediction.lang, prediction.score) == expected


def test_svm_finds_maximum_margin():
    points = np.array([[1, 0], [0, 2], [5, 5]], np.float32)
    assert train_svm(
        [(np.arange(2), point) for point in points], 2, cost=1e4
    ) == pytest.approx([1, 0.5], abs=0.1)


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(sample_folder, "documents")}
    predictions = document_languages(spark, sample_folder).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
