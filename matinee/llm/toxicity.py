"""A toxicity classifier trained by weak supervision.

1. Labelling functions (LFs) vote on every document. They use word lists, phrase patterns, and lexicons
   of words and stems mined from any available labelled documents, which extends the method to any language.
2. A generative label model estimates each LF's accuracy and the correlations between LFs
   from the vote patterns across the corpus.
3. A linear classifier over words and stems is trained on the label model's posterior labels, so it
   also learns terms that no LF covers.
"""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    xxhash64,
)

from matinee.llm.arrays import to_list_array, segment_ids
from matinee.llm.label_model import LabelModel, fit_label_model
from matinee.llm.learning import bounded_sample, minimise_with_adam, sigmoid
from matinee.llm.lexicons import Lexicon, mine_lexicon
from matinee.llm.storage import low_disk_usage
from matinee.llm.text import TokenizedTexts, apply_text_udf, normalise_texts
from matinee.operators.key_filter import KeyBloomFilter
from matinee.operators.lookup import LookupTable
from matinee.storage.scratch import materialize, scratch_scope

# Abusive English words by category. Each list is one labelling function.
WORD_LISTS = {
    "stupidity": (
        "cretin",
        "dimwit",
        "dumb",
        "dumbass",
        "idiot",
        "idiots",
        "imbecile",
        "moron",
        "morons",
        "stupid",
    ),
    "ridicule": (
        "buffoon",
        "clown",
        "coward",
        "creep",
        "freak",
        "jerk",
        "loser",
        "losers",
        "weirdo",
    ),
    "contempt": (
        "despicable",
        "disgusting",
        "pathetic",
        "repulsive",
        "ugly",
        "useless",
        "vile",
        "worthless",
    ),
    "dehumanising": (
        "filth",
        "garbage",
        "maggot",
        "parasite",
        "scum",
        "subhuman",
        "trash",
        "vermin",
    ),
    "profanity": (
        "asshole",
        "bastard",
        "bitch",
        "bullshit",
        "fuck",
        "fucking",
        "prick",
        "shit",
        "wanker",
    ),
}
# Case-insensitive RE2 patterns for abusive phrases. Each pattern is one labelling function.
PATTERNS = {
    "personal_attack": r"\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|fool|liar|joke|disgrace|waste)\b",
    "dismissal": r"\b(?:shut up|get lost|drop dead|go to hell|nobody (?:likes|wants) you|i hate you)\b",
    "threat": r"\b(?:kill|hurt|beat|shoot|strangle) (?:you|yourself)\b|\byou (?:should|deserve to) die\b",
    "masked_word": r"\b(?:f[*#@]+c?k|sh[*#1!]t|b[*#1!]tch|a[*$]{2}hole|[1!]d[i1][o0]t|id1[o0]t|m0r[o0]n|stup[1!]d)",
}

# Mined words and stems are each hash-partitioned across this many LFs, so that each LF sees different evidence.
_MINED_VIEWS = 3
_MAX_LABELLING_FUNCTIONS = 20
_MAX_TERMS = 20_000
_ROWS_PER_TERM = 5
# The "crowded" LF fires on texts with at least two abusive words and a density of at least one per this many words.
_LONG_TEXT_WORDS = 500
# Feature indices before the term features: intercept, text length, and matched word counts per type of LF.
_CONSTANT, _LENGTH, _LISTED, _MINED_WORDS, _MINED_STEMS, _FIRST_TERM = range(6)
_WEIGHT_DECAY, _TERM_DECAY = 0.05, 0.5
_FEATURES_TYPE = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class LabellingFunctions:
    """Heuristic rules that each vote a text toxic or abstain."""

    word_lists: Mapping[str, tuple[str, ...]]
    patterns: Mapping[str, str]
    mined: Lexicon

    @property
    def names(self) -> list[str]:
        """The labelling function names, in vote bit order."""
        views = [
            f"mined_{kind}_{view}"
            for kind in ("words", "stems")
            for view in range(_MINED_VIEWS)
        ]
        return [*self.word_lists, *views, "crowded", *self.patterns]

    def word_votes(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a bitmask per word of the lexicon-based labelling functions that match it."""
        votes = np.zeros(len(vocabulary), np.int64)
        for bit, word_list in enumerate(self.word_lists.values()):
            votes[
                pc.is_in(vocabulary, pa.array(word_list, vocabulary.type)).to_numpy(
                    zero_copy_only=False
                )
            ] |= (1 << bit)
        matches = self.mined.match(vocabulary) >= 0
        for word_index in np.flatnonzero(matches.any(axis=1)):
            view = zlib.crc32(vocabulary[word_index].as_buffer()) % _MINED_VIEWS
            votes[word_index] |= 1 << len(self.word_lists) + view + (
                0 if matches[word_index, 0] else _MINED_VIEWS
            )
        return votes

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask per text of the labelling functions that fire on it."""
        words = TokenizedTexts(normalise_texts(texts))
        word_votes = self.word_votes(words.vocabulary)
        rows, codes = words.distinct(word_votes > 0)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(votes, rows, word_votes[codes])
        match_counts = words.sums(word_votes > 0)
        text_level_votes = [
            match_counts >= np.maximum(2, words.counts / _LONG_TEXT_WORDS)
        ] + [
            pc.match_substring_regex(texts, pattern, ignore_case=True).to_numpy(
                zero_copy_only=False
            )
            for pattern in self.patterns.values()
        ]
        for bit, is_match in enumerate(
            text_level_votes, start=self.names.index("crowded")
        ):
            votes[is_match] |= 1 << bit
        return pa.array(votes)

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one column per labelling function."""
        return votes[:, None] >> np.arange(len(self.names)) & 1


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's terms and weights, with the labelling functions and label model used to train it."""

    voters: LabellingFunctions
    label_model: LabelModel
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score a text from 0 to 1, where higher means more likely toxic. Nulls and texts with no words score 0."""
        return apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, features, values = _to_coo_entries(
            _extract_features(texts, self.voters, self.lexicon)
        )
        has_words = np.bincount(rows, values * (features == _LENGTH), len(texts)) > 0
        return pa.array(
            sigmoid(np.bincount(rows, values * self.weights[features], len(texts)))
            * has_words
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    word_lists: Mapping[str, tuple[str, ...]] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    labelled_rows: int = 20_000,
    unlabelled_rows: int = 10_000,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and optional ``labels`` (``doc_id``, ``toxic`` of 0 or 1).

    The LF lexicon is mined from at most ``labelled_rows`` labelled documents. The label model is fitted
    on the votes of all documents, and the classifier's terms are mined from their posterior labels.
    Its weights are fitted on the labelled sample, ``unlabelled_rows`` other documents, and a few more
    per term, so that rare terms also get a weight. Exact and near duplicates count once, and the
    lexicons have at most 20,000 terms each. Label rows with a null label or id are ignored, and an id with
    conflicting labels is treated as toxic. With no documents, the model falls back on the word lists.
    """
    if (
        len(LabellingFunctions(word_lists, patterns, Lexicon([])).names)
        > _MAX_LABELLING_FUNCTIONS
    ):
        raise ValueError(
            f"Patterns of votes are counted in memory, so there may be at most {_MAX_LABELLING_FUNCTIONS} voters."
        )
    if labels is None:
        labels = docs.select("doc_id", lit(0).alias("toxic")).limit(0)
    with scratch_scope(), low_disk_usage(docs.sparkSession):
        labelled_docs = materialize(_sample_labelled_docs(docs, labels, labelled_rows))
        lfs = LabellingFunctions(
            word_lists, patterns, mine_lexicon(labelled_docs, "toxic", 10, _MAX_TERMS)
        )
        label_model = _fit_label_model_from_votes(docs, labelled_docs, lfs)

        def compute_posterior(texts: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(lfs.unpack(lfs.vote(texts).to_numpy()))
            )

        soft_labelled = _assign_soft_labels(
            docs, labelled_docs, apply_text_udf(compute_posterior, "double", "text")
        )
        lexicon = mine_lexicon(soft_labelled, "belief", 5, _MAX_TERMS, weight="weight")
        features = apply_text_udf(
            lambda texts: _extract_features(texts, lfs, lexicon), _FEATURES_TYPE, "text"
        )
        features_df = materialize(
            soft_labelled.select(
                "row", "is_labelled", "belief", features.alias("features")
            )
        )
        examples = (
            _sample_training_examples(features_df, unlabelled_rows)
            .toArrow()
            .sort_by("row")
        )
    weights = _fit_classifier(
        examples["features"].combine_chunks(),
        examples["belief"].to_numpy(),
        len(lexicon.terms),
    )
    return ToxicityModel(lfs, label_model, lexicon, weights)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return a deduplicated labelled sample (``doc_id``, ``text``, ``toxic``). Only the sampled ids are broadcast."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("double") > 0).cast("double").alias("toxic")
    ).dropna()
    sampled_labels = (
        bounded_sample(valid_labels, sample_size, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_docs = materialize(
        docs.select("doc_id", "text")
        .filter(col("text") != "")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .transform(_with_minhash_keys)
    )
    deduplicated_ids = _drop_near_duplicates(sampled_docs.drop("text")).select("doc_id")
    return sampled_docs.join(broadcast(deduplicated_ids), "doc_id", "semi").drop(
        "low", "high"
    )


def _with_minhash_keys(docs: DataFrame) -> DataFrame:
    """Add the minimum and maximum shingle hashes as ``low`` and ``high``. Near duplicates usually share one of them."""
    shingle_hashes_sql = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2), get(words, i + 3)))"
    return (
        docs.withColumn("words", split("text", " "))
        .withColumn("phrases", expr(shingle_hashes_sql))
        .select(
            *docs.columns,
            array_min("phrases").alias("low"),
            array_max("phrases").alias("high"),
        )
    )


def _drop_near_duplicates(minhash_keys: DataFrame) -> DataFrame:
    """Keep one row per group of near duplicates, preferring labelled rows.

    Without deduplication, every word that near duplicates share would appear predictive.
    """
    deduplicated = minhash_keys.select(
        struct(isnull("toxic"), -col("toxic"), *minhash_keys.columns).alias("doc")
    )
    for key in ("doc.low", "doc.high"):
        deduplicated = deduplicated.groupBy(key).agg(F.min("doc").alias("doc"))
    return deduplicated.select(*(f"doc.{name}" for name in minhash_keys.columns))


def _assign_soft_labels(
    docs: DataFrame, labelled_docs: DataFrame, posterior: Column
) -> DataFrame:
    """Drop near duplicates and add the toxicity probability as ``belief``. Identical rows split a ``weight`` of 1."""
    row_hash = xxhash64("doc_id", "text").alias("row")
    texts = docs.filter(col("text") != "").select(row_hash, "text")
    labels = broadcast(labelled_docs.select(row_hash, "toxic"))
    minhash_keys = (
        _with_minhash_keys(texts)
        .groupBy("row", "low", "high")
        .agg((1 / count("*")).alias("weight"))
        .join(labels, "row", "left")
    )
    weighted = _with_weights(
        texts, materialize(_compute_row_weights(materialize(minhash_keys)))
    ).join(labels, "row", "left")
    return weighted.withColumns(
        {"is_labelled": isnotnull("toxic"), "belief": coalesce("toxic", posterior)}
    )


def _compute_row_weights(minhash_keys: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``weight``, which is null for dropped near duplicates."""
    return minhash_keys.select("row").join(
        _drop_near_duplicates(minhash_keys).select("row", "weight"), "row", "left"
    )


def _with_weights(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``weight`` to the texts, dropping those without one.

    Bloom filters resolve most rows map-side, so only the remainder is shuffled for the join.
    """
    non_null_weights = weights.filter("weight IS NOT NULL")
    candidates = KeyBloomFilter(non_null_weights, ["row"]).possible(texts)
    non_default_filter = KeyBloomFilter(weights.filter("NOT weight <=> 1"), ["row"])
    joined = LookupTable(non_default_filter.possible(non_null_weights), ["row"]).join(
        non_default_filter.possible(candidates), "inner"
    )
    return (
        non_default_filter.absent(candidates)
        .withColumn("weight", lit(1.0))
        .unionByName(joined)
    )


def _sample_training_examples(
    features_df: DataFrame, unlabelled_rows: int
) -> DataFrame:
    """Select all labelled rows, an unlabelled sample, and a few rows per term, sampled regardless of soft label."""
    unlabelled = features_df.filter("NOT is_labelled")
    term_samples = (
        unlabelled.select("row", explode("features.feature").alias("feature"))
        .filter(col("feature") >= _FIRST_TERM)
        .withColumn(
            "place", dense_rank().over(Window.partitionBy("feature").orderBy("row"))
        )
        .filter(col("place") <= _ROWS_PER_TERM)
    )
    sampled_keys = bounded_sample(
        unlabelled.select("row"), unlabelled_rows, "row"
    ).union(term_samples.select("row"))
    examples = features_df.filter("is_labelled").unionByName(
        unlabelled.join(broadcast(sampled_keys), "row", "semi")
    )
    return examples.dropDuplicates(["row"])


def _fit_label_model_from_votes(
    docs: DataFrame, labelled_docs: DataFrame, lfs: LabellingFunctions
) -> LabelModel:
    texts = docs.select("text", lit(float("nan")).alias("toxic")).union(
        labelled_docs.select("text", "toxic")
    )
    vote_counts = texts.groupBy(
        apply_text_udf(lfs.vote, "bigint", "text").alias("votes"), "toxic"
    ).count()
    votes, labels, counts = (
        column.to_numpy()
        for column in vote_counts.toArrow().sort_by(
            [("votes", "ascending"), ("toxic", "ascending")]
        )
    )
    return fit_label_model(lfs.unpack(votes), counts, labels)


def _extract_features(
    texts: pa.Array, lfs: LabellingFunctions, lexicon: Lexicon
) -> pa.Array:
    """Build a sparse feature vector per text. A term's value is log1p of the number of distinct words it matches."""
    words = TokenizedTexts(normalise_texts(texts))
    matches = lexicon.match(words.vocabulary)
    word_votes = lfs.word_votes(words.vocabulary)
    cumulative_masks = [
        word_votes % (1 << len(lfs.word_lists) + lf_type * _MINED_VIEWS) > 0
        for lf_type in range(3)
    ]
    lf_features = np.select(cumulative_masks, [_LISTED, _MINED_WORDS, _MINED_STEMS], -1)
    word_features = np.column_stack(
        [lf_features, np.where(matches >= 0, matches + _FIRST_TERM, -1)]
    )
    rows, codes = words.distinct((word_features >= 0).any(axis=1))
    feature_ids = word_features[codes]
    entries, counts = np.unique(
        (rows[:, None] << 32 | feature_ids)[feature_ids >= 0], return_counts=True
    )

    row_keys = np.arange(len(texts)) << 32
    entries = np.concatenate([row_keys | _CONSTANT, row_keys | _LENGTH, entries])
    values = np.concatenate(
        [
            np.ones(len(texts)),
            np.log1p(words.counts / _LONG_TEXT_WORDS),
            np.log1p(counts),
        ]
    )
    order = np.argsort(entries)
    columns = [entries[order].astype(np.int32), values[order].astype(np.float32)]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["feature", "value"]),
        np.bincount(entries >> 32),
    )


def _to_coo_entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO format: row indices, feature indices and values."""
    features, values = (column.to_numpy() for column in vectors.flatten().flatten())
    return segment_ids(vectors.value_lengths().to_numpy()), features, values


def _fit_classifier(
    vectors: pa.Array, soft_labels: np.ndarray, num_terms: int
) -> np.ndarray:
    """Fit logistic regression on soft labels, regularized towards a prior where two word-list matches imply toxic."""
    rows, features, values = _to_coo_entries(vectors)
    prior_weights, lower_bounds = np.zeros((2, _FIRST_TERM + num_terms))
    prior_weights[[_CONSTANT, _LISTED]] = -4, 5
    lower_bounds[[_CONSTANT, _LENGTH]] = -np.inf
    decay = np.where(
        np.arange(len(prior_weights)) < _FIRST_TERM, _WEIGHT_DECAY, _TERM_DECAY
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(np.bincount(rows, values * weights[features], len(soft_labels)))
            - soft_labels
        )
        return np.bincount(features, values * errors[rows], len(weights)) + decay * (
            weights - prior_weights
        )

    return minimise_with_adam(
        compute_gradient, prior_weights, steps=400, rate=0.2, lowest=lower_bounds
    )
