"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random

import xxhash

from ledgerlens.llm import queries, simhash
from tests.llm.corpora import (
    EMPTY,
    ODD,
    SUPPLIED,
    with_job_result,
    ascii_lower,
    create_documents_df,
    parametrize_corpora,
    split_words,
)


def reference_fingerprint(text: str) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hashes)] for bit_column in zip(*hashes)
        ),
        2,
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += [
                    other_id
                    for other_id in fingerprints
                    if (fingerprints[other_id] ^ fingerprints[doc_id]).bit_count()
                    <= max_distance
                ]
    return components


@parametrize_corpora(queries.simhash_components, SUPPLIED, ODD, EMPTY)
def test_fingerprints_and_components_match_brute_force(outcome):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in outcome.texts.items()
    }
    assert outcome.by_id("fingerprint") == {
        doc_id: f"{bits:016x}" for doc_id, bits in fingerprints.items()
    }
    assert outcome.by_id("component_id") == reference_components(fingerprints, 3)


def generate_chained_fingerprints() -> dict[int, int]:
    """Generate chains with steps near the Hamming threshold, and a cluster sharing five bytes."""
    rng, fingerprints = random.Random(1), [0]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.choice([1, 3, 3, 3, 4, 6, 7]))
        fingerprints.append(fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits))
    fingerprints += [rng.getrandbits(20) << 22 for _ in range(150)]
    rng.shuffle(fingerprints)
    return dict(enumerate(fingerprints))


def make_grouping_job(max_distance: int):
    def job(spark):
        signed_rows = [
            (doc_id, bits - (bits >> 63 << 64))
            for doc_id, bits in generate_chained_fingerprints().items()
        ]
        fingerprints_df = spark.createDataFrame(
            signed_rows, "doc_id long, fingerprint long"
        )
        return simhash.group_fingerprints(fingerprints_df, max_distance, block=16)

    return job


@with_job_result(make_grouping_job(3))
def test_splitting_skewed_shards_preserves_components(outcome):
    assert outcome.by_id("component_id") == reference_components(
        generate_chained_fingerprints(), 3
    )


@with_job_result(make_grouping_job(6))
def test_larger_hamming_distance_relaxes_count_filter(outcome):
    assert outcome.by_id("component_id") == reference_components(
        generate_chained_fingerprints(), 6
    )


@with_job_result(
    lambda spark: simhash.find_near_duplicates(
        create_documents_df(spark, ["A b", None, "a\nB", " "])
    )
)
def test_null_and_blank_texts_form_one_component(outcome):
    assert outcome.by_id("component_id") == {0: 0, 1: 1, 2: 0, 3: 1}
