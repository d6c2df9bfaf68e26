"""Check contamination detection against reference SQL, and Wu-Manber search against brute force."""

import numpy as np
import pytest

from ledgerlens.llm import decontamination, duckdb_sql, queries, wu_manber
from tests.llm.corpora import (
    EMPTY,
    LARGER,
    ODD,
    with_job_result,
    create_documents_df,
    parametrize_corpora,
)
from tests.support import assert_rows_equal


@parametrize_corpora(queries.benchmark_contamination, LARGER, ODD, EMPTY)
def test_hits_and_items_match_sql(outcome):
    expected = outcome.sql(duckdb_sql.BENCHMARK_CONTAMINATION)
    assert_rows_equal([tuple(row.values()) for row in outcome.rows], expected)


@pytest.mark.parametrize(
    ("length", "symbols"), [(1, 50), (2, 9), (5, 3), (10, 2), (10, 1000)]
)
def test_wu_manber_matches_brute_force(length, symbols):
    text = np.random.default_rng(1).integers(symbols, size=3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(windows[[0, 1, 250, 255, 256, 1000, -1]], axis=0)
    matches = wu_manber.search(wu_manber.build_tables(patterns), text)
    assert sorted(zip(*matches)) == sorted(
        zip(*(windows[:, None] == patterns).all(2).nonzero())
    )


TEXTS = ["A b c d, e!", "a b", "c d x", None]
ITEMS = [("q1", "a b c"), ("q2", "z b c d"), ("q3", "E"), ("q4", "d e a")]


def make_sharded_job(operator):
    def job(spark):
        benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
        return operator(
            create_documents_df(spark, TEXTS), benchmark, window=3, shard_bytes=5
        )

    return job


@with_job_result(make_sharded_job(decontamination.find_contamination))
def test_merges_matches_across_shards(outcome):
    actual = outcome.by_id("n_words", "hit_words", "item_ids")
    assert actual.pop(0) == (5, [0, 1, 2, 3, 4], ["q1", "q2", "q3"])
    assert actual == {1: (2, [], []), 2: (3, [], []), 3: (0, [], [])}


@with_job_result(make_sharded_job(decontamination.remove_contaminated))
def test_keeps_uncontaminated_rows_with_all_columns(outcome):
    assert outcome.by_id("text", "found") == {
        doc_id: (TEXTS[doc_id], "other") for doc_id in (1, 2, 3)
    }
