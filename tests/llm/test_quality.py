"""Test quality counts against a Python reference, and the error bound of calibrated cutoffs."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, takewhile

from ledgerlens.llm import quality, queries
from tests.llm.corpora import (
    EMPTY,
    LARGER,
    ODD,
    with_job_result,
    create_documents_df,
    parametrize_corpora,
    split_words,
)


def reference_quality_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


@parametrize_corpora(queries.quality_verdicts, LARGER, ODD, EMPTY)
def test_counts_and_base_rules_match_python_reference(outcome):
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert outcome.by_id(*columns) == {
        doc_id: reference_quality_counts(text) for doc_id, text in outcome.texts.items()
    }
    for row in outcome.rows:
        assert row["kept"] == (not row["base_failed"] and not row["failed_rules"])


@parametrize_corpora(queries.quality_verdicts, LARGER)
def test_calibrated_cutoffs_keep_good_documents_and_reject_bad_ones(outcome):
    calibrated_rows = [
        row for row in outcome.rows if row["tolerance"] and not row["base_failed"]
    ]
    kept_by_id = {row["doc_id"]: row["kept"] for row in calibrated_rows}
    labels = [row for row in outcome.table("labels") if row["doc_id"] in kept_by_id]
    confusion_matrix = Counter(
        (row["quality"], kept_by_id[row["doc_id"]]) for row in labels
    )
    assert (
        confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


SIZES = [1, 58, 59, 200, 1000, 6000]


@with_job_result(
    lambda spark: quality.compute_critical_counts(
        spark.createDataFrame(zip(SIZES), "n_good long"), 0.05, 0.05
    )
)
def test_critical_counts_match_exact_binomial_tail(outcome):
    def compute_critical_count(n: int) -> int:
        pmf = (Fraction(math.comb(n, k) * 19 ** (n - k), 20**n) for k in range(n + 1))
        return len(list(takewhile(Fraction(1, 20).__ge__, accumulate(pmf)))) - 1

    actual = {row["n_good"]: row["allowed"] for row in outcome.rows}
    assert actual == {
        n: compute_critical_count(n) for n in SIZES if compute_critical_count(n) >= 0
    }


def judge_overlapping_classes(spark):
    """Evaluate a corpus with even IDs as good. Bad texts have more symbols, with wide overlap."""
    rng = random.Random(1)

    def generate_text(doc_id: int) -> str:
        n_symbols = rng.lognormvariate(2 + doc_id % 2 + (doc_id % 4 > 1), 0.5)
        return " ".join(f"w{doc_id}.{i}" for i in range(60)) + "#" * round(n_symbols)

    docs_df = create_documents_df(
        spark, [generate_text(doc_id) for doc_id in range(4020)]
    )
    lang_expr = (
        "CASE WHEN doc_id < 20 THEN 'rare' WHEN doc_id % 4 < 2 THEN 'plain' END AS lang"
    )
    labels_df = docs_df.filter("doc_id < 2020").selectExpr(
        "doc_id", "1 - doc_id % 2 AS quality"
    )
    return quality.evaluate_quality(docs_df.selectExpr("*", lang_expr), labels_df)


@with_job_result(judge_overlapping_classes)
def test_false_rejection_bound_holds_on_unlabelled_documents_in_every_stratum(outcome):
    tolerances = {row["stratum"]: row["tolerance"] for row in outcome.rows}
    assert tolerances["rare"] is None and tolerances["plain"] < tolerances[None]
    assert all(row["kept"] for row in outcome.rows if row["stratum"] == "rare")
    rejected_unlabelled = [
        row for row in outcome.rows if row["doc_id"] >= 2020 and not row["kept"]
    ]
    rejection_counts = Counter(
        (row["stratum"], row["doc_id"] % 2) for row in rejected_unlabelled
    )
    for stratum in ("plain", None):
        assert (
            rejection_counts[stratum, 0] <= 0.05 * 500
            and rejection_counts[stratum, 1] >= 0.35 * 500
        )
