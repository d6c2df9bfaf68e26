"""Benchmark contamination detection using word-level Wu-Manber search.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The
patterns are all sliding windows of words in the benchmark items. The benchmark is broadcast in
shards of bounded size, so documents are searched without a shuffle.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from ledgerlens.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    split_words,
    slice_texts,
    translate_ascii,
)
from ledgerlens.llm.corpus import deduplicate_by_id, store
from ledgerlens.llm.wu_manber import PatternTables, build_tables, search

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_MATCHES_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return each document's `n_words`, matched word positions (`hit_words`) and `item_ids`.

    `benchmark` has `item_id` and `text`. An item shorter than `window` words forms a single window,
    and one without words is ignored. Matched ids are returned as sorted, distinct strings; an item
    with a null id counts toward `hit_words` but isn't listed. The corpus is scanned once per
    `shard_bytes` of benchmark text.
    """
    docs, matches = deduplicate_by_id(docs), None
    for matcher in _iter_shard_matchers(benchmark, window, shard_bytes):
        shard_matches = docs.select("doc_id", matcher(col("text")).alias("found"))
        shard_matches = shard_matches.select("doc_id", "found.*")
        matches = (
            shard_matches
            if matches is None
            else store(_merge_matches(matches.union(shard_matches))).rows
        )
    return matches.withColumn("item_ids", sort_array("item_ids"))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Drop rows whose text contains any benchmark window, preserving all columns."""
    for shard, matcher in enumerate(
        _iter_shard_matchers(benchmark, window, shard_bytes)
    ):
        docs = store(docs).rows if shard else docs
        docs = docs.filter(size(matcher(col("text"))["hit_words"]) == 0)
    return docs


def _merge_matches(matches: DataFrame) -> DataFrame:
    merged_arrays = [
        sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), *merged_arrays
    )


def _iter_shard_matchers(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Iterator[Callable[[Column], Column]]:
    """Yield one UDF per benchmark shard that searches a text column for the shard's patterns."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    shards = math.ceil(total_bytes / shard_bytes)
    items = items.filter(F.length("text") > 0)
    for shard in range(shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(shards)) == shard
        )
        index = _build_index(shard_items.toArrow(), window)
        yield _make_matcher_udf(benchmark.sparkSession.sparkContext.broadcast(index))


def _make_matcher_udf(index) -> Callable[[Column], Column]:
    def match_batch(texts: pa.Array) -> pa.Array:
        slices = slice_texts(texts, 2 << 20)
        return pa.concat_arrays(
            [_find_matches(texts[part], *index.value) for part in slices]
        )

    return arrow_udf(match_batch, _MATCHES_SCHEMA)


def _build_index(
    items: pa.Table, window: int
) -> tuple[pa.Array, pa.Array, list[tuple]]:
    """Return the vocabulary, item ids and, per pattern length, search tables and posting lists."""
    words, counts = split_words(
        translate_ascii(items["text"].combine_chunks(), _NORMALIZATION_TABLE)
    )
    words = words.dictionary_encode()
    ids = items["item_id"].combine_chunks().dictionary_encode()
    symbols = np.split(words.indices.to_numpy() + 1, counts_to_offsets(counts)[1:-1])
    windows_by_length = defaultdict(list)
    for item_idx, item_symbols in zip(ids.indices.fill_null(-1).to_pylist(), symbols):
        if length := min(window, len(item_symbols)):
            windows = np.lib.stride_tricks.sliding_window_view(item_symbols, length)
            windows_by_length[length].append(
                np.insert(windows, length, item_idx, axis=1)
            )
    pattern_sets = []
    for window_arrays in windows_by_length.values():
        postings = np.unique(np.concatenate(window_arrays), axis=0)
        patterns, n_items = np.unique(postings[:, :-1], axis=0, return_counts=True)
        pattern_sets.append(
            (
                tuple(build_tables(patterns)),
                to_list_array(pa.array(postings[:, -1]), n_items),
            )
        )
    return words.dictionary, ids.dictionary, pattern_sets


def _find_matches(
    texts: pa.Array, vocabulary: pa.Array, ids: pa.Array, pattern_sets: list[tuple]
) -> pa.Array:
    words, counts = split_words(translate_ascii(texts, _NORMALIZATION_TABLE))
    symbols = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
    word_to_text = counts_to_group_ids(counts)
    offsets = counts_to_offsets(counts)
    is_hit = np.zeros(len(words), bool)
    text_item_pairs = np.empty(0, np.int64)
    for table_fields, items_by_pattern in pattern_sets:
        tables = PatternTables(*table_fields)
        start, pattern = search(tables, symbols)
        in_same_text = word_to_text[start] == word_to_text[start + tables.length - 1]
        start = start[in_same_text]
        pattern = pattern[in_same_text]
        is_hit[concat_ranges(start, np.full(len(start), tables.length))] = True
        text_idx, pattern = np.divmod(
            np.unique((word_to_text[start] << 32) + pattern), 1 << 32
        )
        items = items_by_pattern.take(pattern)
        text_idx = np.repeat(text_idx, items.value_lengths())
        item_idx = items.flatten().to_numpy()
        text_item_pairs = np.union1d(
            text_item_pairs, ((text_idx << 32) + item_idx)[item_idx >= 0]
        )
    hits = np.flatnonzero(is_hit)
    text_idx, item_idx = np.divmod(text_item_pairs, 1 << 32)
    hit_words = pa.array(hits - offsets[word_to_text[hits]], pa.int32())
    columns = {
        "n_words": pa.array(counts),
        "hit_words": to_list_array(
            hit_words, np.bincount(word_to_text[hits], minlength=len(texts))
        ),
        "item_ids": to_list_array(
            ids.take(item_idx), np.bincount(text_idx, minlength=len(texts))
        ),
    }
    return pa.record_batch(columns).to_struct_array()
