"""A text quality classifier trained on trusted documents and the unlabelled corpus, without negative examples.

1. Compute features for every text: its ratios of capitals, symbols, short words, repeated phrases and so on.
2. Train an initial model to separate trusted from unlabelled documents. Its top scores contain no
   low-quality text, so comparing the fraction of each set in that range estimates the fraction of good
   text in the corpus: best-bin estimation (Garg et al., 2021), over all documents.
3. With that class prior, train the final model by minimising the non-negative form of the unbiased
   positive-unlabelled (PU) risk (Kiryo et al., 2017).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, floor, lit

from matinee.llm.arrays import (
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from matinee.llm.learning import bounded_sample, minimise_with_adam, sigmoid
from matinee.llm.text import TokenizedTexts, code_points, apply_text_udf
from matinee.operators.lookup import LookupTable
from matinee.storage.scratch import materialize, materialize_and_measure, scratch_scope

# Maps each text count to the count used as its denominator.
_RATIO_DENOMINATORS = {
    "capitals": "characters",
    "digits": "characters",
    "punctuation": "characters",
    "symbols": "characters",
    "short_words": "words",
    "long_words": "words",
    "letterless_words": "words",
    "sentence_ends": "words",
    "stutters": "words",
    "repeated_phrases": "words",
    "line_breaks": "words",
}
_COUNT_NAMES = ["characters", "words", *_RATIO_DENOMINATORS]
_NUMERATOR_INDICES = [
    _COUNT_NAMES.index(numerator) for numerator in _RATIO_DENOMINATORS
]
_DENOMINATOR_INDICES = [
    _COUNT_NAMES.index(denominator) for denominator in _RATIO_DENOMINATORS.values()
]
# Additive smoothing towards the trusted ratios, so very short texts do not get extreme values.
_PSEUDOCOUNTS = np.array(
    [
        {"characters": 100, "words": 20}[denominator]
        for denominator in _RATIO_DENOMINATORS.values()
    ]
)
_MIN_SPREAD = 0.02
# Phrases recur by chance in any long text, so repeats are counted within tumbling windows of this many words.
_REPEAT_WINDOW_WORDS = 1024

_SENTENCE_ENDS = ".!?…。！？"
_PUNCTUATION = _SENTENCE_ENDS + ",;:'\"()-¿¡«»‘’“”–—、，"

_SCORE_BINS = 1000
_WEIGHT_DECAY = 2e-5
# Documents are aggregated into cells of a feature grid, which is coarsened until the cells fit in memory.
_MIN_GRID_STEP = 1 / 8
_MAX_CELLS = 100_000


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the deviations of a text's ratios from the trusted baseline."""

    usual: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1, higher for better text. Text that is null or has no words scores 0."""
        return apply_text_udf(
            lambda texts: pa.array(self.score_counts(_compute_text_counts(texts))),
            "double",
            text,
        )

    def score_counts(self, counts: np.ndarray) -> np.ndarray:
        """Score texts from their precomputed counts."""
        return sigmoid((self.features(counts) * self.weights).sum(axis=1)) * (
            counts[:, _COUNT_NAMES.index("words")] > 0
        )

    def features(self, counts: np.ndarray) -> np.ndarray:
        """Return an intercept, then each ratio's log-scaled positive and negative deviations beyond ``2 * spread``."""
        z_scores = (
            _stabilise_ratios(counts, self.usual) - np.sqrt(self.usual)
        ) / self.spread
        excess = np.log(np.maximum(np.hstack([z_scores, -z_scores]) / 2, 1))
        return np.hstack([np.ones((len(counts), 1)), excess])


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``), using those with a ``doc_id`` in ``trusted`` as positives.

    The weights are fitted on at most ``sample_rows`` trusted documents against all documents, aggregated
    by their features; the class prior is estimated on both sets in full. Texts without words are ignored,
    duplicate rows are counted each time, and a null id is never trusted. With no trusted documents
    there is no baseline, so the model accepts every text that has at least one word.
    """
    with scratch_scope():
        counts_df = materialize(
            docs.select(
                "doc_id",
                apply_text_udf(
                    _compute_text_count_lists, "array<double>", "text"
                ).alias("counts"),
            )
        )
        trusted_lookup = LookupTable(
            trusted.select("doc_id", lit(True).alias("trusted")).dropna().distinct(),
            ["doc_id"],
        )
        training_df = materialize(
            trusted_lookup.join(
                counts_df.filter(col("counts")[_COUNT_NAMES.index("words")] > 0)
            )
        )
        sample = bounded_sample(training_df.filter("trusted"), sample_rows, "doc_id")
        positives = to_matrix(sample.toArrow()["counts"], len(_COUNT_NAMES))
        model = _init_baseline_model(positives)
        if not len(positives):
            return model
        positives, (unlabelled, cell_sizes) = model.features(
            positives
        ), _aggregate_features_by_cell(training_df, model)
        ranker = replace(
            model, weights=_fit_logistic_regression(positives, unlabelled, cell_sizes)
        )
        prior = _estimate_prior(training_df, ranker)
        weights = minimise_pu_risk(
            positives, unlabelled, prior, ranker.weights, cell_sizes
        )
        return replace(model, weights=weights, prior=prior)


def minimise_pu_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    start: np.ndarray,
    cell_sizes: np.ndarray | None = None,
) -> np.ndarray:
    """Return weights that minimise ``prior * R+(P) + max(0, R-(U) - prior * R-(P))`` under the sigmoid loss.

    The second term estimates the risk on the negative class, which has no labels. It only falls below zero
    through overfitting, so it is clipped there. ``cell_sizes`` is the number of texts each unlabelled row represents.
    """
    row_weights = (
        np.full(len(unlabelled), 1 / len(unlabelled))
        if cell_sizes is None
        else cell_sizes / cell_sizes.sum()
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_scores = sigmoid(positives @ weights)
        unlabelled_scores = sigmoid(unlabelled @ weights)
        positive_grad = (
            prior
            * (positive_scores * (1 - positive_scores))
            @ positives
            / len(positives)
        )
        grad = _WEIGHT_DECAY * weights - positive_grad
        if row_weights @ unlabelled_scores > prior * positive_scores.mean():
            grad += (
                row_weights * unlabelled_scores * (1 - unlabelled_scores)
            ) @ unlabelled - positive_grad
        return grad

    return minimise_with_adam(
        gradient, start, steps=400, rate=0.1, highest=_weight_upper_bounds(len(start))
    )


def _aggregate_features_by_cell(
    training_df: DataFrame, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean features and document count of each grid cell. Every document is assigned to a cell."""
    n_features = len(model.weights)

    @arrow_udf("array<double>")
    def features(counts: pa.Array) -> pa.Array:
        return to_list_array(
            model.features(to_matrix(counts, len(_COUNT_NAMES))).ravel(),
            np.full(len(counts), n_features),
        )

    cells = training_df.select(features("counts").alias("sums"), lit(1).alias("size"))
    coordinates, step = col("sums"), _MIN_GRID_STEP
    sums = array(*(F.sum(col("sums")[i]) for i in range(n_features)))
    while True:
        cell = array(
            *(floor(coordinates[i] / step).cast("short") for i in range(n_features))
        )
        aggregated_df = cells.groupBy(cell.alias("cell")).agg(
            sums.alias("sums"), F.sum("size").alias("size")
        )
        cells, metrics = materialize_and_measure(aggregated_df, cells=count("*"))
        if metrics["cells"] <= _MAX_CELLS:
            break
        coordinates, step = col("cell"), 2
    table = cells.toArrow()
    order = np.lexsort(to_matrix(table["cell"], n_features).T)
    cell_sizes = table["size"].to_numpy()[order]
    # Round to float32 to mask floating-point differences caused by the order in which partial sums are merged.
    return (to_matrix(table["sums"], n_features)[order] / cell_sizes[:, None]).astype(
        np.float32
    ).astype(float), cell_sizes


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray, cell_sizes: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression of trusted against unlabelled documents, with balanced class weights."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = sigmoid(-(positives @ weights)) @ positives / len(positives)
        unlabelled_term = (
            (cell_sizes * sigmoid(unlabelled @ weights)) @ unlabelled / cell_sizes.sum()
        )
        return unlabelled_term - positive_term + weights / len(positives)

    n_features = positives.shape[1]
    return minimise_with_adam(
        gradient,
        np.zeros(n_features),
        steps=150,
        rate=0.1,
        highest=_weight_upper_bounds(n_features),
    )


def _weight_upper_bounds(n_features: int) -> np.ndarray:
    """Return bounds that let only the intercept be positive, so deviating from trusted text never raises a score."""
    return np.array([np.inf] + [0] * (n_features - 1))


def _estimate_prior(training_df: DataFrame, ranker: QualityModel) -> float:
    """Estimate the class prior by best-bin estimation.

    Divides the fraction of all documents above a score threshold by the fraction of trusted documents
    above it, at the threshold that minimises the ratio's upper confidence bound.
    """

    @arrow_udf("int")
    def score_bin(counts: pa.Array) -> pa.Array:
        return pa.array(
            (
                ranker.score_counts(to_matrix(counts, len(_COUNT_NAMES))) * _SCORE_BINS
            ).astype(np.int32)
        )

    bins = (
        training_df.groupBy(score_bin("counts").alias("bin"))
        .agg(count("*"), count("trusted"))
        .collect()
    )
    _, cumulative_total, cumulative_trusted = (
        np.array(sorted(bins, reverse=True)).cumsum(axis=0).T
    )
    total_fraction = cumulative_total / cumulative_total[-1]
    trusted_fraction = cumulative_trusted / cumulative_trusted[-1]
    error_margin = np.sqrt(2 / cumulative_total[-1]) + np.sqrt(
        2 / cumulative_trusted[-1]
    )
    best_bin = np.argmax(trusted_fraction / (total_fraction + error_margin))
    return min(1.0, float(total_fraction[best_bin] / trusted_fraction[best_bin]))


def _init_baseline_model(positives: np.ndarray) -> QualityModel:
    """Build a model with baseline statistics from ``positives`` and no penalty for deviations."""
    baseline = positives[:, _NUMERATOR_INDICES].sum(axis=0) / np.maximum(
        positives[:, _DENOMINATOR_INDICES].sum(axis=0), 1
    )
    sum_of_squares = (
        (_stabilise_ratios(positives, baseline) - np.sqrt(baseline)) ** 2
    ).sum(axis=0)
    spread = np.sqrt(sum_of_squares / max(len(positives), 1)) + _MIN_SPREAD
    return QualityModel(
        baseline,
        spread,
        np.array([10.0] + [0.0] * 2 * len(_RATIO_DENOMINATORS)),
        prior=1.0,
    )


def _stabilise_ratios(counts: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Return square roots of the smoothed ratios, so rare and common features have similar variance."""
    return np.sqrt(
        (counts[:, _NUMERATOR_INDICES] + _PSEUDOCOUNTS * baseline)
        / (counts[:, _DENOMINATOR_INDICES] + _PSEUDOCOUNTS)
    )


def _compute_text_count_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        _compute_text_counts(texts).ravel(), np.full(len(texts), len(_COUNT_NAMES))
    )


def _compute_text_counts(texts: pa.Array) -> np.ndarray:
    """Return one row of counts per text, in ``_COUNT_NAMES`` order."""
    words = TokenizedTexts(texts)
    counts = {
        name: words.sums(values)
        for name, values in _compute_word_stats(words.vocabulary).items()
    }
    counts |= _count_repeats(words)
    counts |= {
        "words": words.counts,
        "line_breaks": pc.count_substring(texts, "\n").to_numpy(),
    }
    return np.column_stack([counts[name] for name in _COUNT_NAMES]).astype(float)


def _compute_word_stats(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    char_codes, lengths = code_points(vocabulary)
    alphabet = np.flatnonzero(np.bincount(char_codes))

    def build_char_mask(predicate) -> np.ndarray:
        lookup = np.zeros(char_codes.max(initial=0) + 1, bool)
        lookup[alphabet] = [predicate(chr(code)) for code in alphabet]
        return lookup[char_codes]

    letters, capitals, digits, punctuation = (
        segment_sums(build_char_mask(predicate), lengths)
        for predicate in (
            str.isalpha,
            str.isupper,
            str.isdigit,
            _PUNCTUATION.__contains__,
        )
    )
    return {
        "characters": lengths,
        "capitals": capitals,
        "digits": digits,
        "punctuation": punctuation,
        "symbols": lengths - letters - digits - punctuation,
        "short_words": (letters > 0) & (lengths <= 3),
        "long_words": lengths > 20,
        "letterless_words": letters == 0,
        "sentence_ends": build_char_mask(_SENTENCE_ENDS.__contains__)[
            lengths_to_offsets(lengths)[1:] - 1
        ],
    }


def _count_repeats(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Count each text's consecutive duplicate words, and word trigrams repeated within the same window."""
    text_ids = segment_ids(words.counts)
    codes = words.codes.astype(np.int64)
    repeated_word_text_ids = text_ids[1:][
        (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    trigram_hashes = (
        (codes[:-2] << 42 ^ codes[1:-1] << 21 ^ codes[2:]) * 0x2545F4914F6CDD1D >> 24
    ) & (1 << 40) - 1
    is_window_start = (
        concat_ranges(np.zeros_like(words.counts), words.counts) % _REPEAT_WINDOW_WORDS
        == 0
    )
    window_ids = np.cumsum(is_window_start) - 1
    trigram_keys = np.sort(
        (window_ids[2:] << 40 | trigram_hashes)[text_ids[2:] == text_ids[:-2]]
    )
    repeated_trigram_text_ids = text_ids[is_window_start][
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40
    ]
    return {
        "stutters": np.bincount(repeated_word_text_ids, minlength=len(words.counts)),
        "repeated_phrases": np.bincount(
            repeated_trigram_text_ids, minlength=len(words.counts)
        ),
    }
