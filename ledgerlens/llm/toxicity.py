"""Score toxicity by fuzzy matching against a learned lexicon.

Spark finds the words and stems that are common in labelled toxic documents and rare in clean ones.
Each text is then run through the lexicon's Levenshtein automaton. Matches are weighted by context
to distinguish quotation from abuse, and a logistic function maps the total to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    octet_length,
    try_divide,
    when,
    xxhash64,
)

from ledgerlens.llm.abuse import AbuseScorer, normalize_words
from ledgerlens.llm.arrays import slice_texts
from ledgerlens.llm.corpus import deduplicate_by_id, store
from ledgerlens.llm.levenshtein import NO_MATCH, STEM_MARKER, LexiconAutomaton
from ledgerlens.plans.scratch import ScratchTable
from ledgerlens.plans.skew import skew_aware_join

_STEM_LENGTHS = (4, 5)
_MAX_TERM_LENGTH = 40
_MIN_SUPPORT = 3
_MIN_PRECISION = 0.9
# Expected number of false discoveries in the learned lexicon.
_EXPECTED_FALSE_TERMS = 0.05

# Prior intercept and slope of the logistic curve. A single plain match scores above 0.5.
_PRIOR = (-3.0, 5.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic lexicon, an allowlist of harmless lookalike words, and calibration parameters."""

    terms: tuple[str, ...]
    harmless: tuple[str, ...] = ()
    window: int = 8
    intercept: float = _PRIOR[0]
    slope: float = _PRIOR[1]

    def evidence(self, text: Column) -> Column:
        """Return the total weight of a text's lexicon matches, or 0 for an empty or null text."""
        scorer_args = self.terms, self.harmless, self.window

        def compute_evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = AbuseScorer(*scorer_args)
            for texts in batches:
                weights = [
                    scorer.evidence(texts[chunk]) for chunk in slice_texts(texts)
                ]
                yield pa.array(np.concatenate(weights))

        return arrow_udf(compute_evidence, "double")(text)

    def probability(self, text: Column) -> Column:
        """Return the probability that a text is toxic, from 0 to 1 and never null."""
        return 1 / (1 + exp(-self.intercept - self.slope * log1p(self.evidence(text))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's toxicity probability as `score`."""
        return deduplicate_by_id(docs).select(
            "doc_id", self.probability(col("text")).alias("score")
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_labelled: int = 40_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on up to `max_labelled` labelled documents, sampled by a hash of their ids.

    `labels` has `doc_id` and `toxic`. Null labels are ignored, and conflicts resolve to toxic.
    The lexicon contains `known_terms` plus the top `max_terms` learned terms by support. Without
    labels, it contains only `known_terms`.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    n_bytes = coalesce(octet_length("text"), lit(0))
    sample = store(
        deduplicate_by_id(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "is_toxic")
        .distinct(),
        toxic_share=try_divide(F.sum(when(col("is_toxic"), n_bytes)), F.sum(n_bytes)),
    )
    normalized_docs = sample.rows.select(
        "is_toxic", _normalized_words(col("text")).alias("words")
    )
    entry_counts = _count_entry_usage(normalized_docs)
    learned_terms = _build_lexicon(
        normalized_docs, entry_counts, sample.metrics["toxic_share"], max_terms
    )
    terms = tuple(sorted({*map(str.lower, known_terms), *learned_terms}))
    model = ToxicityModel(terms, _find_lookalikes(entry_counts.rows, terms, max_terms))
    model = _calibrate_model(model, sample.rows)
    sample.discard()
    entry_counts.discard()
    return model


def _normalized_words(text: Column) -> Column:
    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [normalize_words(texts[chunk]) for chunk in slice_texts(texts)]
        )

    return arrow_udf(normalize_batch, "array<string>")(text)


def _candidate_entries(word: Column) -> Column:
    """Return the lexicon entries that would match a word: the word itself and its stems."""
    stems = [
        when(
            length(word) >= stem_length,
            concat(word.substr(1, stem_length), lit(STEM_MARKER)),
        )
        for stem_length in _STEM_LENGTHS
    ]
    return array(word, *stems)


def _count_entry_usage(normalized_docs: DataFrame) -> ScratchTable:
    """Count `toxic` and `clean` document frequency per `entry`, summed over its matching words."""
    is_toxic = col("is_toxic")
    word_counts = (
        normalized_docs.select(
            "is_toxic", explode(array_distinct("words")).alias("word")
        )
        .groupBy("word")
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
        .filter(length("word").between(1, _MAX_TERM_LENGTH))
    )
    entries = word_counts.withColumn(
        "entry", explode(_candidate_entries(col("word")))
    ).dropna()
    entry_counts = entries.groupBy("entry").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    has_min_support = col("toxic") + col("clean") >= _MIN_SUPPORT
    return store(
        entry_counts.filter("toxic + clean > 1"), tested=count_if(has_min_support)
    )


def _build_lexicon(
    normalized_docs: DataFrame,
    entry_counts: ScratchTable,
    toxic_share: float | None,
    size: int,
) -> list[str]:
    """Return up to `size` entries that are significantly associated with toxic documents.

    Near-duplicates of one toxic document would inflate the support of all its rare words. Support
    is therefore the minimum of an entry's distinct documents, preceding words and following words.
    """
    if not toxic_share or toxic_share == 1:
        return []
    toxic_count = col("toxic")
    clean_count = col("clean")
    words = col("words")
    is_candidate = (toxic_count >= _MIN_SUPPORT) & (
        toxic_count >= _MIN_PRECISION * (toxic_count + clean_count)
    )
    candidates = store(entry_counts.rows.filter(is_candidate)).rows
    trigrams = arrays_zip(
        array_prepend(words, "").alias("before"),
        words.alias("word"),
        F.slice(array_append(words, ""), 2, F.size(words)).alias("after"),
    )
    occurrences = (
        normalized_docs.filter("is_toxic")
        .withColumn("document", xxhash64(words))
        .select("document", inline(trigrams))
        .withColumn("entry", explode(_candidate_entries(col("word"))))
    )
    distinct_counts = [count_distinct(name) for name in ("document", "before", "after")]
    support = col("support")
    # Chernoff bound on the probability that a neutral entry occurs this often in toxic texts.
    trials = support + clean_count
    log_p_value = support * log(toxic_share * trials / support)
    log_p_value += clean_count * log(
        (1 - toxic_share) * trials / greatest(clean_count, lit(1))
    )
    # Correct for multiple testing. By Zipf's law, the number of entries with at least n
    # occurrences is proportional to 1 / n.
    n_tests = entry_counts.metrics["tested"] * _MIN_SUPPORT / trials
    significant = (
        skew_aware_join(occurrences, candidates, ["entry"])
        .groupBy("entry", "clean")
        .agg(least(*distinct_counts).alias("support"))
        .filter((support >= _MIN_SUPPORT) & (support >= _MIN_PRECISION * trials))
        .filter(log_p_value + log(n_tests) < math.log(_EXPECTED_FALSE_TERMS))
    )
    return [
        row.entry for row in significant.orderBy(desc("support"), "entry").take(size)
    ]


def _find_lookalikes(
    entry_counts: DataFrame, terms: tuple[str, ...], size: int
) -> tuple[str, ...]:
    """Return up to `size` words that fuzzy-match the lexicon but occur mostly in clean documents."""

    def matches_lexicon(words: pa.Array) -> pa.Array:
        return pa.array(LexiconAutomaton(terms).distances(words) != NO_MATCH)

    entry = col("entry")
    clean_words = entry_counts.filter("clean > toxic").filter(
        ~entry.endswith(STEM_MARKER)
    )
    false_positives = clean_words.filter(arrow_udf(matches_lexicon, "boolean")(entry))
    most_frequent = {
        row.entry for row in false_positives.orderBy(desc("clean"), "entry").take(size)
    }
    return tuple(sorted(most_frequent.difference(terms)))


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit Platt scaling (Platt, 1999) to the document counts at each evidence level."""
    level = F.round(log1p(model.evidence(col("text"))), 2).alias("level")
    histogram = (
        sample.select(level, "is_toxic").groupBy("level", "is_toxic").count().collect()
    )
    levels, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    features = np.stack([np.ones_like(levels), levels], axis=1)
    # A fixed bound on the Hessian guarantees monotonic convergence (Boehning and Lindsay, 1988).
    inverse_hessian_bound = np.linalg.inv(
        features.T * counts @ features / 4 + np.eye(2)
    )
    weights, step = np.array(_PRIOR), np.ones(2)
    while np.abs(step).max() > 1e-7:
        residuals = labels - 1 / (1 + np.exp(-features @ weights))
        step = inverse_hessian_bound @ (
            features.T @ (counts * residuals) - (weights - _PRIOR)
        )
        weights += step
    return replace(model, intercept=float(weights[0]), slope=float(weights[1]))
