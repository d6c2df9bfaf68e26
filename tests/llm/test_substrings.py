"""Test repeated substring removal against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import queries, substrings
from tests.llm.corpora import (
    EMPTY,
    ODD,
    SUPPLIED,
    with_job_result,
    create_documents_df,
    parametrize_corpora,
)


def reference_repeated_spans(
    contents: dict[int, bytes], size: int
) -> dict[int, list[tuple[int, int]]]:
    def iter_windows(content: bytes):
        return (
            content[start : start + size] for start in range(len(content) - size + 1)
        )

    window_counts = Counter(
        window for content in contents.values() for window in iter_windows(content)
    )
    spans = {}
    for doc_id, content in contents.items():
        mask = bytearray(len(content))
        for start, window in enumerate(iter_windows(content)):
            if window_counts[window] > 1:
                mask[start : start + size] = b"x" * size
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", mask)]
    return spans


@parametrize_corpora(queries.repeated_substrings, SUPPLIED, ODD, EMPTY)
def test_removes_only_bytes_in_repeated_windows(outcome):
    contents = {doc_id: text.encode() for doc_id, text in outcome.texts.items()}
    expected = {}
    for doc_id, spans in reference_repeated_spans(contents, 200).items():
        kept_bytes = bytearray(contents[doc_id])
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        size = len(contents[doc_id])
        expected[doc_id] = (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    assert outcome.by_id("n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def generate_borderline_texts(size: int) -> list[str]:
    """Generate text pairs sharing just under or over `size` bytes, using small and large alphabets."""
    rng, texts = random.Random(size), []
    for length in [*range(size - 3, size + 45), 3 * size]:
        alphabet = rng.choice(["ab", "abcdefghijklmnopqrstuvwxyz "])
        shared = "".join(rng.choices(alphabet, k=length))
        for delimiter in "<>":
            pad_lengths = rng.choices([0, 90], k=2)
            prefix, suffix = (
                "".join(rng.choices(alphabet, k=pad_length))
                for pad_length in pad_lengths
            )
            texts.append(
                (prefix and prefix + delimiter)
                + shared
                + (suffix and delimiter + suffix)
            )
    return texts


def assert_borderline_spans(outcome, size: int) -> None:
    actual = {
        row["doc_id"]: [tuple(span.values()) for span in row["spans"]]
        for row in outcome.rows
    }
    assert actual == reference_repeated_spans(
        dict(enumerate(map(str.encode, generate_borderline_texts(size)))), size
    )


def make_repeat_removal_job(size: int):
    texts = generate_borderline_texts(size)
    return lambda spark: substrings.remove_repeats(
        create_documents_df(spark, texts), size
    )


@with_job_result(make_repeat_removal_job(200))
def test_spans_are_byte_exact_near_threshold(outcome):
    assert_borderline_spans(outcome, 200)


@with_job_result(make_repeat_removal_job(23))
def test_spans_are_exact_with_short_threshold(outcome):
    assert_borderline_spans(outcome, 23)


@with_job_result(make_repeat_removal_job(600))
def test_spans_are_exact_with_long_threshold_requiring_more_doubling_rounds(outcome):
    assert_borderline_spans(outcome, 600)


@with_job_result(
    lambda spark: substrings.remove_repeats(
        create_documents_df(spark, ["-" * 199 + c for c in "äö"])
    )
)
def test_splitting_multibyte_character_yields_valid_text(outcome):
    assert outcome.by_id("kept", "text") == {0: (b"\xa4", "�"), 1: (b"\xb6", "�")}


def test_rejects_threshold_too_short_to_sample(spark):
    with pytest.raises(ValueError):
        substrings.remove_repeats(create_documents_df(spark, []), 5)
