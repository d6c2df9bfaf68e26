"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

from ledgerlens.llm import lines, queries
from ledgerlens.llm.corpus import deduplicate_by_id, store
from ledgerlens.llm.line_signatures import (
    compute_rarity_levels,
    compute_signatures,
    splitting_once,
)
from tests.llm.corpora import (
    EMPTY,
    ODD,
    SUPPLIED,
    with_job_result,
    create_documents_df,
    parametrize_corpora,
    split_words,
)
from tests.support import get_physical_plan


def reference_deduplicate_lines(
    texts: dict[int, str], threshold: Fraction
) -> dict[int, tuple]:
    seen_word_sets, result = set(), {}
    for doc_id, text in texts.items():
        kept_lines, n_lines = [], 0
        for line in text.split("\n"):
            words = frozenset(split_words(line))
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
            )
            if not any(
                shared * threshold.denominator >= (total - shared) * threshold.numerator
                for shared, total in overlaps
            ):
                kept_lines.append(line)
            if words:
                seen_word_sets.add(words)
                n_lines += 1
        result[doc_id] = (
            "\n".join(kept_lines),
            n_lines,
            text.count("\n") + 1 - len(kept_lines),
        )
    return result


@parametrize_corpora(queries.deduplicated_lines, SUPPLIED, ODD, EMPTY)
def test_removes_only_lines_matching_an_earlier_line(outcome):
    actual = outcome.by_id("text", "n_lines", "n_removed")
    actual = {
        doc_id: (text or "", *counts) for doc_id, (text, *counts) in actual.items()
    }
    assert actual == reference_deduplicate_lines(outcome.texts, Fraction(4, 5))


def generate_overlapping_texts() -> list[str]:
    """Generate texts from a small vocabulary so many line pairs are at or near any threshold."""
    rng = random.Random(3)
    vocabulary = "abcdefghijklmnopqr"
    text_lines = [
        " ".join(rng.sample(vocabulary, rng.randint(1, 12))) for _ in range(400)
    ]
    return [
        "\n".join(text_lines[start : start + 4])
        for start in range(0, len(text_lines), 4)
    ]


@with_job_result(
    lambda spark: lines.dedup_lines(
        create_documents_df(spark, generate_overlapping_texts()), 0.7, counter_bits=2
    )
)
def test_similarity_join_is_exact_with_custom_threshold_and_few_counters(outcome):
    expected = reference_deduplicate_lines(
        dict(enumerate(generate_overlapping_texts())), Fraction(7, 10)
    )
    assert outcome.by_id("text", "n_lines", "n_removed") == expected


CHAINED_DUPLICATE_TEXTS = [
    "a b c d\n\nx y",
    "a b c d e\n\nX y",
    None,
    "a b c d e f\ny  x\na b c",
]


@with_job_result(
    lambda spark: lines.dedup_lines(create_documents_df(spark, CHAINED_DUPLICATE_TEXTS))
)
def test_removes_later_duplicates_of_removed_lines(outcome):
    assert outcome.by_id("text") == {
        0: CHAINED_DUPLICATE_TEXTS[0],
        1: "\nX y",
        2: None,
        3: "a b c",
    }


WHITESPACE_TEXTS = ["a b c", "\ta\vb\fc\r", " \t\v\f\r", "\x01", " \x01", "a\xa0b\x1cc"]


@with_job_result(
    lambda spark: lines.dedup_lines(create_documents_df(spark, WHITESPACE_TEXTS))
)
def test_splits_words_on_ascii_whitespace_only(outcome):
    counts = list(outcome.by_id("n_lines", "n_removed").values())
    assert counts == [(1, 0), (1, 1), (0, 0), (1, 0), (1, 1), (1, 0)]


def test_prefix_contains_rarest_distinct_words_of_line(spark):
    texts = ["of the rare the a", "\nrare", *["a of the"] * 9, None]
    docs_df = deduplicate_by_id(create_documents_df(spark, texts))
    signatures = (
        compute_signatures(docs_df, compute_rarity_levels(docs_df, 16), Fraction(4, 5))
        .orderBy("doc_id")
        .collect()
    )
    first, second, *others = signatures
    assert (first.line_no, first.size, second.line_no, second.size) == (0, 4, 1, 1)
    assert len(others) == 9 and first.prefix == second.prefix < others[0].prefix


@with_job_result(
    lambda spark: lines.dedup_lines(create_documents_df(spark, [None, "", " \n"]))
)
def test_corpus_without_words_is_unchanged(outcome):
    assert outcome.by_id("text", "n_lines") == {0: (None, 0), 1: ("", 0), 2: (" \n", 0)}


def test_word_counts_and_signatures_use_no_python_udfs(spark):
    docs_df = store(create_documents_df(spark, CHAINED_DUPLICATE_TEXTS)).rows
    plan = get_physical_plan(
        compute_signatures(docs_df, compute_rarity_levels(docs_df, 4), Fraction(4, 5))
    )
    assert "Subquery" in plan and "Arrow" not in plan and "Python" not in plan


def test_rarity_table_is_not_copied_into_every_row(spark):
    docs_df = store(create_documents_df(spark, CHAINED_DUPLICATE_TEXTS)).rows
    signatures_df = compute_signatures(
        docs_df, compute_rarity_levels(docs_df, 4), Fraction(4, 5)
    )
    node = signatures_df._jdf.queryExecution().optimizedPlan()
    while node.children().nonEmpty():
        node = node.children().head()
        assert "levels" not in list(node.schema().fieldNames())


def test_word_counts_and_signatures_share_cached_tokenization(spark):
    docs_df = store(create_documents_df(spark, CHAINED_DUPLICATE_TEXTS)).rows
    levels_df = store(compute_rarity_levels(docs_df, 4)).rows

    def get_cache_usage() -> list[bool]:
        dfs = compute_rarity_levels(docs_df, 4), compute_signatures(
            docs_df, levels_df, Fraction(4, 5)
        )
        return ["InMemoryRelation" in get_physical_plan(df) for df in dfs]

    with splitting_once(docs_df):
        assert get_cache_usage() == [True, True]
    assert get_cache_usage() == [False, False]


def test_tokens_are_int32_and_sort_by_ascending_frequency(spark):
    counts = range(20, 30)
    docs_df = store(
        create_documents_df(
            spark, ["\n".join([f"w{count}"] * count) for count in counts]
        )
    ).rows
    signatures_df = compute_signatures(
        docs_df, compute_rarity_levels(docs_df, 16), Fraction(4, 5)
    )
    tokens = [
        row.prefix[0]
        for row in signatures_df.filter("line_no = 0").orderBy("doc_id").collect()
    ]
    assert dict(signatures_df.dtypes)["prefix"] == "array<int>"
    assert len(tokens) == len(counts) and tokens == sorted(set(tokens))
