"""Test unigram scores against SQL, and context-mixing probabilities and held-out compression."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import bit_model, context_mixing, duckdb_sql, queries, unigrams
from tests.llm.corpora import (
    EMPTY,
    LARGER,
    ODD,
    with_job_result,
    create_documents_df,
    parametrize_corpora,
    random_words,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@parametrize_corpora(queries.language_model_scores, LARGER, ODD, EMPTY)
def test_unigram_scores_match_sql(outcome):
    held_out_ids = [
        doc_id for doc_id in outcome.texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    held_out_table = pa.table({"doc_id": pa.array(held_out_ids, pa.int64())})
    actual = outcome.by_id(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_rows_equal(
        actual.values(), outcome.sql(duckdb_sql.UNIGRAM_SCORES, held_out=held_out_table)
    )
    assert [
        doc_id
        for doc_id, is_held_out in outcome.by_id("held_out").items()
        if is_held_out
    ] == held_out_ids
    assert all(
        -math.inf < row["score"] < 0 < row["bits_per_byte"] for row in outcome.rows
    )


@parametrize_corpora(queries.language_model_scores, LARGER)
def test_context_mixing_compresses_held_out_text_better_than_deflate(outcome):
    held_out_rows = [row for row in outcome.rows if row["held_out"]]
    deflated = zlib.compress(
        "".join(outcome.texts[row["doc_id"]] for row in held_out_rows).encode(), 9
    )
    assert -sum(row["score"] for row in held_out_rows) / math.log10(2) < 0.85 * 8 * len(
        deflated
    )


def score_with_one_frequent_word(spark):
    docs_df = create_documents_df(spark, ["a A b", "b c", None])
    return unigrams.compute_unigram_scores(
        docs_df, docs_df.filter("doc_id = 0"), frequent_words=1
    )


@with_job_result(score_with_one_frequent_word)
def test_unigram_scores_include_non_broadcast_word_counts(outcome):
    log_prob_twice, log_prob_once, log_prob_unseen = (
        math.log10(count / 4.4) for count in (2.1, 1.1, 0.1)
    )
    expected = [
        (4, 4, 2 * log_prob_twice + 2 * log_prob_once),
        (3, 2, 2 * log_prob_once + log_prob_unseen),
        (1, 1, log_prob_once),
    ]
    assert_rows_equal(
        outcome.by_id("n_tokens", "n_known", "score").values(), expected, ordered=True
    )


def score_untrained(spark):
    model = context_mixing.train(create_documents_df(spark, []))
    return context_mixing.score(
        create_documents_df(spark, ["So  it goes", None]), model
    )


@with_job_result(score_untrained)
def test_untrained_model_scores_eight_bits_per_byte(outcome):
    assert outcome.by_id("n_bytes", "bits_per_byte") == {0: (11, 8), 1: (1, 8)}


@pytest.fixture(scope="module")
def counts():
    return count_text_bytes(" ".join(random_words(random.Random(1), 20_000)))


def count_text_bytes(*texts: str) -> pa.Table:
    return bit_model.count_bytes(*bit_model.encode_texts(pa.array(texts)))


def compute_text_bits(counts, *texts: str) -> np.ndarray:
    return bit_model.compute_bits_from_counts(
        counts, *bit_model.encode_texts(pa.array(texts))
    )


def test_next_byte_probabilities_sum_to_one(counts):
    prefix = (" " * 8 + " ".join(random_words(random.Random(2), 20) * 3)).encode()[:-3]
    data = np.frombuffer(
        b"".join(prefix + bytes([byte]) for byte in range(256)), np.uint8
    )
    starts = np.arange(256) * (len(prefix) + 1) + 8
    prefix_bits, extended_bits = (
        bit_model.compute_bits_from_counts(
            counts, data, starts, np.full(256, len(prefix) - 8 + extra)
        )
        for extra in (0, 1)
    )
    assert np.exp2(prefix_bits - extended_bits).sum() == pytest.approx(1, abs=1e-4)


def test_score_is_independent_of_other_texts_in_batch(counts):
    rng = random.Random(3)
    texts = [" ".join(random_words(rng, rng.randrange(200))) for _ in range(120)]
    unbatched_bits = [compute_text_bits(counts, text)[0] for text in texts[::9]]
    assert compute_text_bits(counts, *texts)[::9] == pytest.approx(unbatched_bits)


def test_model_adapts_online_to_repeated_text(counts):
    passage = " ".join(random_words(random.Random(4), 100)) + " "
    single_bits, repeated_bits = compute_text_bits(counts, passage, passage * 20)
    assert repeated_bits < 0.4 * 20 * single_bits


def score_in_another_alphabet(spark):
    rng = random.Random(5)
    # Synthetic words of random letters, which yield about a million distinct contexts.
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(100_000)
    ]
    docs_df = create_documents_df(spark, ["0123456789" * 3])
    score_dfs = []
    for training_words in (words, ["a"] * len(words)):
        model = context_mixing.train(
            create_documents_df(spark, [" ".join(training_words)])
        )
        score_dfs.append(context_mixing.score(docs_df, model).select("doc_id", "score"))
    return score_dfs[0].join(
        score_dfs[1].withColumnRenamed("score", "plain_score"), "doc_id"
    )


@with_job_result(score_in_another_alphabet)
def test_unseen_context_scores_are_independent_of_model_size(outcome):
    [(large_model_score, small_model_score)] = outcome.by_id(
        "score", "plain_score"
    ).values()
    assert large_model_score == pytest.approx(small_model_score)


def test_per_context_byte_counts_are_exact():
    texts = [
        " ".join(random_words(random.Random(6), 300)).lower(),
        "",
        "ééééééé a\0\0b ééééééé",
    ]
    expected = Counter()
    for text in texts:
        data = f"{' ' * 8}{text}\n".encode()
        for pos in range(8, len(data)):
            history = data[pos - 8 : pos]
            word = history[max(history.rfind(b" "), 0) :]
            for predictor, context in enumerate((history[-2:], history[-4:], word)):
                key = int.from_bytes(context.rjust(8, b"\0"), signed=True)
                expected[predictor, key, data[pos]] += 1
    actual = [tuple(row.values()) for row in count_text_bytes(*texts).to_pylist()]
    assert sorted(actual) == sorted((*key, count) for key, count in expected.items())


TEXTS = [" ".join(random_words(random.Random(seed), 3 * seed)) for seed in range(40)]


def score_with_few_frequent_contexts(spark):
    docs_df = create_documents_df(spark, TEXTS)
    model = context_mixing.train(docs_df.filter("doc_id < 30"))
    no_broadcast_df, partial_broadcast_df = (
        context_mixing.score(docs_df, model, broadcast_rows).selectExpr(
            "doc_id", f"score AS with_{broadcast_rows}"
        )
        for broadcast_rows in (0, 500)
    )
    return no_broadcast_df.join(partial_broadcast_df, "doc_id")


@with_job_result(score_with_few_frequent_contexts)
def test_scores_include_non_broadcast_context_counts(outcome):
    expected = compute_text_bits(count_text_bytes(*TEXTS[:30]), *TEXTS) * -math.log10(2)
    for column in ("with_0", "with_500"):
        assert list(outcome.by_id(column).values()) == pytest.approx(expected)


def test_partition_counts_sum_to_global_counts(spark):
    texts = [*TEXTS, "ééééééé a\0\0b ééééééé", ""]
    count_rows = [tuple(row.values()) for row in count_text_bytes(*texts).to_pylist()]
    context_totals = Counter()
    for predictor, context, _, count in count_rows:
        context_totals[predictor, context] += count
    model = context_mixing.train(create_documents_df(spark, texts).repartition(3))
    assert sorted(collect_rows(model)) == sorted(
        (*row, context_totals[row[:2]]) for row in count_rows
    )


@pytest.mark.parametrize("texts", [[*TEXTS[25:], "ééééééé unseen", ""], ["a"], []])
def test_sharded_scoring_matches_local_scoring_without_join(spark, texts):
    training_texts = [*TEXTS[:30], "ééééééé ééééééè"]
    model = context_mixing.train(create_documents_df(spark, training_texts))
    scores_df = context_mixing.score(create_documents_df(spark, texts), model, 0)
    counts = count_text_bytes(*training_texts)
    expected = [compute_text_bits(counts, text)[0] * -math.log10(2) for text in texts]
    assert dict(collect_rows(scores_df, "doc_id", "score")) == pytest.approx(
        dict(enumerate(expected))
    )
    assert "Join" not in get_physical_plan(scores_df)


def plain_spelling(text: str | None) -> bytes:
    return b" " * 8 + b" ".join((text or "").encode().lower().split()) + b"\n"


def reference_contexts(data: bytes, pos: int) -> list[tuple[int, int]]:
    history = data[pos - 8 : pos]
    contexts = history[-2:], history[-4:], history[max(history.rfind(b" "), 0) :]
    return list(
        enumerate(
            int.from_bytes(context.rjust(8, b"\0"), signed=True) for context in contexts
        )
    )


def reference_bits(counts: pa.Table, text: str) -> float:
    """Return the code length of `text` in bits, evaluating the model one bit at a time."""
    prefix_counts = Counter()
    for predictor, context, byte, count in zip(*counts.to_pydict().values()):
        for shift in range(8):
            prefix_counts[(predictor, context), (256 | byte) >> shift] += count
    data = plain_spelling(text)
    total_bits = 0.0
    match_table = {}
    scales = np.ones(12)
    weights = defaultdict(lambda: np.array([0.15, 0.25, 0.6, 0.0]))
    for block_start in range(8, len(data), 64):
        weight_updates = defaultdict(float)
        scale_updates = np.zeros(12)
        match_updates = {}
        for pos in range(block_start, min(block_start + 64, len(data))):
            match_context = data[pos - 6 : pos]
            byte = 256 | data[pos]
            slot = int.from_bytes(match_context) * 0x9E3779B97F4A7C15 % 2**64 >> 52
            stored_context, predicted_byte = match_table.get(slot, (None, 0))
            match_updates[slot] = match_context, byte
            for shift in range(8):
                prefix, predicted_prefix = byte >> shift, predicted_byte >> shift
                has_match = (
                    stored_context == match_context
                    and prefix >> 1 == predicted_prefix >> 1
                )
                log_odds = [
                    round(
                        14
                        * math.log(
                            (prefix_counts[key, prefix] + 0.3)
                            / (prefix_counts[key, prefix ^ 1] + 0.3)
                        )
                    )
                    for key in reference_contexts(data, pos)
                ]
                log_odds.append(has_match * (28 if prefix == predicted_prefix else -28))
                inputs = np.clip(log_odds, -127, 127) / 14
                logit = np.clip(weights[shift, has_match] @ inputs, -20, 20)
                weight_updates[shift, has_match] += (
                    0.008 * inputs / (1 + math.exp(logit))
                )
                confidence_bin = min(int(abs(logit)), 11)
                probability = 1 / (1 + math.exp(-logit * scales[confidence_bin]))
                scale_updates[confidence_bin] += 0.0005 * logit * (1 - probability)
                total_bits -= math.log2(probability)
        for selector, update in weight_updates.items():
            weights[selector] += update
        match_table = match_table | match_updates
        scales = np.clip(scales + scale_updates, 0.25, 2)
    return total_bits


def test_vectorized_scoring_matches_bit_by_bit_reference():
    passage = " ".join(random_words(random.Random(7), 150)) + " "
    counts = count_text_bytes(*TEXTS[:20], "abcabcabc " * 3000)
    texts = [
        passage * 3,
        "",
        "x" * 63,
        "x" * 64,
        "abcabcabc abcabcab\x9c " * 9,
        passage[:1023],
    ]
    expected = [reference_bits(counts, text) for text in texts]
    assert compute_text_bits(counts, *texts) == pytest.approx(expected, rel=1e-5)


def test_counts_are_exact_when_pairs_outnumber_hash_slots():
    rng = random.Random(8)
    # Synthetic text of random characters and whitespace, so few contexts repeat.
    alphabet = "abcdefghijklmnopqrstuvwxyzAZÉé\0\x1f\x85\xa0😀  \t\n\v\f\r"
    texts = [
        None,
        " \n ",
        *("".join(rng.choices(alphabet, k=size)) for size in (60_000, 1, 9)),
    ]
    expected = Counter(
        (*key, data[pos])
        for data in map(plain_spelling, texts)
        for pos in range(8, len(data))
        for key in reference_contexts(data, pos)
    )
    actual = zip(*count_text_bytes(*texts).to_pydict().values())
    assert sorted(actual) == sorted((*key, count) for key, count in expected.items())


def test_few_positions_require_dictionary_encoding(monkeypatch):
    data, _, _ = bit_model.encode_texts(
        pa.array([" ".join(random_words(random.Random(9), 2000))] * 100)
    )
    original_distinct = bit_model._distinct
    input_sizes = []

    def distinct_spy(values):
        input_sizes.append(len(values))
        return original_distinct(values)

    monkeypatch.setattr(bit_model, "_distinct", distinct_spy)
    assert len(list(bit_model.iter_required_pairs(data))) == 3
    assert sum(input_sizes) < len(data) / 2


def test_token_counts_are_exact_without_spark_aggregate(spark):
    texts = [*TEXTS, "ÉÉ a\0b A\0B\t", None]
    expected = Counter(
        word.decode() for text in texts for word in plain_spelling(text).split()
    )
    counts_df = unigrams.count_tokens(create_documents_df(spark, texts).repartition(3))
    assert sorted(collect_rows(counts_df)) == sorted(
        [*expected.items(), ("", len(texts))]
    )
    assert "Aggregate" not in get_physical_plan(counts_df)
