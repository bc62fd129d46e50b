"""Hierarchical language identification: predict the family first, then the language within it.

Each stage is a one-vs-one ensemble of linear support vector machines (SVMs) over hashed
character n-grams of the words. A classifier that only has to separate Spanish from French can
focus on the features that distinguish the two.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, create_map, lit, row_number, xxhash64

from matinee.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from matinee.llm.learning import oversampling_fraction, sigmoid, uniform_hash
from matinee.llm.text import (
    TokenizedTexts,
    code_points,
    apply_text_udf,
    normalise_texts,
)

# Language families and their members' ISO 639-1 codes. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "tl"),
}
UNDETERMINED = "und"

# The model is shipped to every task, and each classifier adds 256 KB to it.
_MAX_CLASSIFIERS = 2048
_FEATURE_BITS = 16
_MAX_GRAM_LENGTH = 4
# Excerpt lengths in words. Full documents are easy to separate, so excerpts determine the decision boundary.
_EXCERPT_WORDS = (1, 2, 3, 6, 16)
_SVM_COST = 0.5
_TOLERANCE = 0.1
_EXAMPLES_TYPE = "array<struct<features: array<int>, weights: array<float>>>"
_PREDICTION_TYPE = "struct<family: string, lang: string, score: double>"


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class labels (``rivals``) and SVM weights for each pair. A positive margin favours the pair's first class."""

    rivals: list[str]
    weights: list[np.ndarray]

    def play(self, ngrams: "_Grams") -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class and its lowest pairwise confidence, which also breaks ties."""
        votes = np.zeros((len(self.rivals), len(ngrams.words.counts)))
        min_margins = np.full(votes.shape, np.inf)
        for pair, weights in zip(
            combinations(range(len(self.rivals)), 2), self.weights
        ):
            margins = ngrams.margins(weights)
            for class_index, class_margins in zip(pair, (margins, -margins)):
                votes[class_index] += class_margins > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margins
                )
        confidence = sigmoid(3 * min_margins)
        predictions = np.argmax(votes + confidence / 2, axis=0)
        return (
            np.array(self.rivals, object)[predictions],
            confidence[predictions, np.arange(len(predictions))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    members: dict[str, OneVsOneClassifier]

    def predict(self, text: Column | str) -> Column:
        """Predict the language as a struct of ``family``, ``lang`` and a ``score`` from 0 to 1.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return apply_text_udf(self._predict, _PREDICTION_TYPE, text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.members:
            ngrams = _Grams(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predicted_families, family_scores = self.families.play(ngrams)
            for family in set(predicted_families[has_letter]):
                mask = has_letter & (predicted_families == family)
                predicted_languages, confidence = self.members[family].play(ngrams)
                families[mask], languages[mask] = family, predicted_languages[mask]
                scores[mask] = (family_scores * confidence)[mask]
        columns = [
            pa.array(families, pa.string()),
            pa.array(languages, pa.string()),
            pa.array(scores),
        ]
        return pa.StructArray.from_arrays(columns, ["family", "lang", "score"])


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    docs_per_rival: int = 1500,
) -> LanguageModel:
    """Train on rows of ``doc_id``, ``text`` and ``lang``. Rows with a null language or no words yield no examples.

    The pairwise classifiers are trained in parallel, each in a single task, on a sample of at most
    ``docs_per_rival`` documents per class. ``doc_id`` is only used for sampling.
    """
    spark = docs.sparkSession
    labelled_df = docs.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
    doc_counts = dict(labelled_df.groupBy("lang").count().take(_MAX_CLASSIFIERS + 2))
    family_by_lang = {
        lang: family for family, languages in families.items() for lang in languages
    }
    members: dict[str, list[str]] = {}
    for lang in sorted(doc_counts):
        members.setdefault(family_by_lang.get(lang, lang), []).append(lang)

    # For each one-vs-one ensemble, map its class labels to the languages they cover.
    class_maps = [
        members,
        *({lang: [lang] for lang in languages} for languages in members.values()),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    if len(class_pairs) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"These languages need over {_MAX_CLASSIFIERS} machines; put more of them into families."
        )
    assignments = [
        {
            "match": pair_id,
            "lang": lang,
            "side": label,
            "quota": max(1, docs_per_rival // len(languages)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair)
        for lang in languages
    ]
    weights = np.zeros((len(class_pairs), 1 << _FEATURE_BITS), np.float32)
    if class_pairs:
        weights_df = (
            _sample_training_examples(labelled_df, doc_counts, docs_per_rival)
            .join(
                broadcast(spark.createDataFrame(pa.Table.from_pylist(assignments))),
                "lang",
            )
            .filter("place <= quota")
            .repartition(len(class_pairs), "match")
            .groupBy("match")
            .applyInArrow(_train_pairwise_classifier, "match bigint, weights binary")
        )
        for pair_id, weight_bytes in weights_df.collect():
            weights[pair_id] = np.frombuffer(weight_bytes, np.float32)

    weights_iter = iter(weights)
    family_clf, *lang_clfs = (
        OneVsOneClassifier(
            list(class_map), [next(weights_iter) for _ in combinations(class_map, 2)]
        )
        for class_map in class_maps
    )
    return LanguageModel(family_clf, dict(zip(members, lang_clfs)))


def train_svm(
    examples: list[tuple[np.ndarray, np.ndarray]],
    num_features: int,
    cost: float = _SVM_COST,
) -> np.ndarray:
    """Train a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008).

    Each example is a sparse vector: distinct feature indices, and values multiplied by the label (1 or -1).
    """
    weights = np.zeros(num_features, np.float32)
    duals = [0.0] * len(examples)
    diagonal_term = 0.5 / cost
    hessian_diagonal = [
        float(values @ values) + diagonal_term for _, values in examples
    ]
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, values = examples[i]
            gradient = (
                float(weights.take(features) @ values) - 1 + diagonal_term * duals[i]
            )
            if gradient < 0 or duals[i]:
                delta = max(-gradient / hessian_diagonal[i], -duals[i])
                duals[i] += delta
                weights[features] += delta * values
                max_violation = max(max_violation, abs(gradient))
    return weights


class _Grams:
    """Hashed character n-grams of each distinct word in a batch of texts. Words are space-padded on both sides."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(normalise_texts(texts))
        empty, space = (
            pa.scalar(text, self.words.vocabulary.type) for text in ("", " ")
        )
        chars, lengths = code_points(
            pc.binary_join_element_wise(empty, self.words.vocabulary, empty, space)
        )
        remaining_chars = np.repeat(
            lengths_to_offsets(lengths)[1:], lengths
        ) - np.arange(len(chars))
        hashes = np.ones(len(chars), np.uint32)
        ngrams = np.empty((len(chars), _MAX_GRAM_LENGTH), np.uint16)
        for offset in range(_MAX_GRAM_LENGTH):
            hashes = (hashes ^ hashes >> 15 ^ np.roll(chars, -offset)) * np.uint32(
                0x9E3779B1
            )
            ngrams[:, offset] = hashes >> 32 - _FEATURE_BITS
        self.features = ngrams[remaining_chars[:, None] > np.arange(_MAX_GRAM_LENGTH)]
        self.counts = sum(
            np.maximum(lengths - offset, 0) for offset in range(_MAX_GRAM_LENGTH)
        )
        self._starts = lengths_to_offsets(self.counts)
        self._norms = np.sqrt(np.maximum(self.words.sums(self.counts), 1))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of ``weights`` and each text's n-gram counts, divided by sqrt(total count)."""
        return (
            self.words.sums(segment_sums(weights.take(self.features), self.counts))
            / self._norms
        )

    def vector(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' distinct feature indices and values, L2-normalised so that no example dominates."""
        word_ids, word_counts = np.unique(word_ids, return_counts=True)
        ngrams = self.features[
            concat_ranges(self._starts[word_ids], self.counts[word_ids])
        ]
        features, inverse = np.unique(ngrams, return_inverse=True)
        counts = np.bincount(inverse, np.repeat(word_counts, self.counts[word_ids]))
        return features.astype(np.int32), (counts / np.linalg.norm(counts)).astype(
            np.float32
        )


def _sample_training_examples(
    labelled_df: DataFrame, doc_counts: dict[str, int], size: int
) -> DataFrame:
    """Sample up to ``size`` documents per language, returning their sample rank (``place``) and ``examples``."""
    fractions = create_map(
        *(
            lit(item)
            for lang, total in doc_counts.items()
            for item in (lang, oversampling_fraction(size, total))
        )
    )
    sample_rank = row_number().over(
        Window.partitionBy("lang").orderBy("ticket", "digest")
    )
    return (
        labelled_df.filter(uniform_hash("doc_id") < fractions[col("lang")])
        .select(
            "lang",
            uniform_hash("doc_id").alias("ticket"),
            xxhash64("text").alias("digest"),
            apply_text_udf(_build_example_vectors, _EXAMPLES_TYPE, "text").alias(
                "examples"
            ),
        )
        .select("lang", sample_rank.alias("place"), "examples")
        .filter(col("place") <= size)
    )


def _build_example_vectors(texts: pa.Array) -> pa.Array:
    """Build feature vectors for each text with words: one for the full text and one per evenly spaced excerpt."""
    ngrams = _Grams(texts)
    vectors = []
    for word_ids in filter(
        len, np.split(ngrams.words.codes, lengths_to_offsets(ngrams.words.counts)[1:-1])
    ):
        vectors.append(ngrams.vector(word_ids))
        for i, length in enumerate(_EXCERPT_WORDS, start=1):
            start = len(word_ids) * i // (len(_EXCERPT_WORDS) + 1)
            vectors.append(ngrams.vector(word_ids[start : start + length]))
    columns = [
        pa.array([vector[field_index] for vector in vectors], pa.list_(value_type))
        for field_index, value_type in enumerate((pa.int32(), pa.float32()))
    ]
    examples_per_doc = (ngrams.words.counts > 0) * (len(_EXCERPT_WORDS) + 1)
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["features", "weights"]), examples_per_doc
    )


def _train_pairwise_classifier(docs: pa.Table) -> pa.Table:
    examples = []
    for row in pc.sort_indices(
        docs, [("lang", "ascending"), ("place", "ascending")]
    ).to_pylist():
        label = docs["side"][row].as_py()
        for example in docs["examples"][row].values:
            examples.append(
                (
                    example["features"].values.to_numpy(),
                    label * example["weights"].values.to_numpy(),
                )
            )
    return pa.table(
        {
            "match": docs["match"][:1],
            "weights": [train_svm(examples, 1 << _FEATURE_BITS).tobytes()],
        }
    )
