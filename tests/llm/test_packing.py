"""Test that sequence packing round-trips token IDs exactly, and test its Hilbert curve ordering."""

import os
import random
import zlib
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import packing, queries
from ledgerlens.llm.hilbert import hilbert_keys
from ledgerlens.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EMPTY,
    ODD,
    SUPPLIED,
    with_job_result,
    create_documents_df,
    parametrize_corpora,
)


def read_tokenizer_definition(name: str = packing.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@parametrize_corpora(queries.packed_pieces, SUPPLIED, ODD, EMPTY)
def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(outcome):
    encode = Tokenizer.from_str(read_tokenizer_definition()).encode
    ids_by_doc = {
        doc_id: [*encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in outcome.texts.items()
    }
    pieces = sorted(
        outcome.rows, key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    packed_counts = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]]
        piece_ids = np.array(token_ids[piece["start"] :][: piece["length"]], "<u4")
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            packed_counts.total(), 4096
        )
        assert 0 < piece["length"] <= 4096 - piece["offset"]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(piece_ids)
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert all(a["curve_key"] <= b["curve_key"] for a, b in pairwise(pieces))


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [*"aZ9 .,!?;:'\n\t\x0b\x1c ́éΣİ😀<|", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    encode = Tokenizer.from_str(read_tokenizer_definition(name)).encode
    expected = [encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = Encoder(read_tokenizer_definition(name)).encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def pack_four_topics(spark):
    rng = random.Random(2)
    topics = [
        "cat dog bird fish",
        "red green blue pink",
        "one two ten six",
        "rain snow sun wind",
    ]
    texts = [
        " ".join(rng.choices(topics[doc_id % 4].split(), k=99)) for doc_id in range(200)
    ]
    return packing.pack(create_documents_df(spark, texts), sequence_length=100)


@with_job_result(pack_four_topics)
def test_hilbert_ordering_clusters_documents_by_topic(outcome):
    sequence_ids = outcome.by_id("sequence_id")
    assert (
        sum(
            a % 4 != b % 4
            for a, b in pairwise(sorted(sequence_ids, key=sequence_ids.get))
        )
        < 15
    )


def pack_sequences(spark, n_words: int):
    pieces_df = packing.pack(
        create_documents_df(spark, ["a " * n_words]), sequence_length=8
    )
    return packing.build_sequences(pieces_df, 8, pad_id=7)


@with_job_result(
    lambda spark: pack_sequences(spark, 10).union(pack_sequences(spark, 3))
)
def test_sequence_is_padded_unless_length_is_power_of_two(outcome):
    token_id = Tokenizer.from_str(read_tokenizer_definition()).token_to_id("a</w>")
    actual = {
        row["n_tokens"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in outcome.rows
    }
    assert actual == {
        8: [token_id] * 8,
        3: [token_id, token_id, 2, 7, 7, 7, 7, 7],
        4: [token_id, token_id, token_id, 2],
    }
