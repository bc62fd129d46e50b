"""Lexicons of words and stems, and lexicon mining from labelled documents."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt

from matinee.llm.arrays import run_starts
from matinee.llm.text import (
    TokenizedTexts,
    normalise_texts,
    sanitise_text,
    rebatch_by_bytes,
)
from matinee.storage.scratch import materialize

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_TERM_COUNTS_SCHEMA = "term string, marked double, unmarked double, marked_docs double"
_MIN_DOC_FREQUENCY = 2.5
_WILSON_Z_SCORE = 1.5


class Lexicon:
    """A set of distinct terms: whole lowercase words, and stems such as ``idio*``, which match by prefix."""

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(set(terms))

    def match(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a row of term indices per word (-1 for no match): the whole word first, then its stems."""
        terms = pa.array(self.terms, vocabulary.type)
        matches = np.full((len(vocabulary), 1 + len(_STEM_LENGTHS)), -1, np.int32)
        may_match = pc.is_in(
            *(
                pc.utf8_slice_codeunits(words, 0, _STEM_LENGTHS[0])
                for words in (vocabulary, terms)
            )
        )
        term_ids = [
            pc.index_in(form, terms).fill_null(-1).to_numpy()
            for form in _iter_words_and_stems(vocabulary.filter(may_match))
        ]
        matches[may_match.to_numpy(zero_copy_only=False)] = np.column_stack(term_ids)
        return matches


def mine_lexicon(
    docs: DataFrame,
    label_col: str,
    min_ratio: float,
    max_terms: int,
    weight: str | None = None,
) -> Lexicon:
    """Select terms at least ``min_ratio`` times as frequent in positive texts as in negative ones.

    Terms are filtered and ranked by the lower confidence bound of that ratio. ``label_col`` holds a soft
    label from 0 to 1 for each row's ``text``. A word counts once per text, and a term must occur in about
    three positive texts. ``weight`` names an optional sample weight column; the default weight is 1.
    """
    sample_weight = (col(weight) if weight else lit(1.0)).alias("share")
    counts_df = (
        docs.select(
            sanitise_text("text").alias("text"),
            col(label_col).cast("double").alias("mark"),
            sample_weight,
        )
        .mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
        .groupBy("term")
        .agg(
            *(F.sum(name).alias(name) for name in ("marked", "unmarked", "marked_docs"))
        )
    )
    observation = Observation()
    counts_df = counts_df.observe(
        observation, *(F.sum(name).alias(name) for name in ("marked", "unmarked"))
    )
    frequent_df = materialize(
        counts_df.filter(col("marked_docs") >= _MIN_DOC_FREQUENCY)
    )
    totals = observation.get
    if not totals["marked"] or not totals["unmarked"]:
        return Lexicon([])
    ratio_lower_bound = (
        _wilson_lower_odds(col("marked"), col("unmarked"))
        * totals["unmarked"]
        / totals["marked"]
    )
    selected_df = frequent_df.filter(ratio_lower_bound >= min_ratio)
    return Lexicon(
        row.term
        for row in selected_df.orderBy(ratio_lower_bound.desc(), "term").take(max_terms)
    )


def _wilson_lower_odds(positives: Column, negatives: Column) -> Column:
    """Return the odds at the lower bound of the Wilson score interval."""
    pseudocount = _WILSON_Z_SCORE**2 / 2
    margin = _WILSON_Z_SCORE * sqrt(
        positives * negatives / (positives + negatives) + pseudocount / 2
    )
    return (positives + pseudocount - margin) / (negatives + pseudocount + margin)


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with nulls where a word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 2**31, "*")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        words = TokenizedTexts(normalise_texts(batch["text"]))
        doc_labels = batch["mark"].to_numpy()
        doc_indices, word_ids = words.distinct()
        for form in _iter_words_and_stems(words.vocabulary):
            encoded = form.dictionary_encode()
            term_ids = (
                encoded.indices.fill_null(-1).to_numpy()[word_ids].astype(np.int64)
            )
            pairs = np.sort((doc_indices << 32 | term_ids)[term_ids >= 0])
            term_ids, labels, num_terms = (
                pairs & 0xFFFFFFFF,
                doc_labels[pairs >> 32],
                len(encoded.dictionary),
            )
            counts = {
                "marked": labels,
                "unmarked": 1 - labels,
                "marked_docs": labels * run_starts(pairs),
            }
            weights = batch["share"].to_numpy()[pairs >> 32]
            sums = {
                name: np.bincount(term_ids, count * weights, num_terms).astype(float)
                for name, count in counts.items()
            }
            yield pa.record_batch({"term": encoded.dictionary, **sums})
