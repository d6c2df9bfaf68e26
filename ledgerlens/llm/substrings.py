"""Remove long repeated substrings using prefix doubling over a sparse suffix array.

A window is a substring of `min_length` bytes within one text. If a window occurs more than once
in the corpus, its bytes are removed from every occurrence.

1. Suffixes are sampled at minimizers (Schleimer, Wilkerson and Aiken, 2003), so identical text is
   sampled at the same relative positions wherever it occurs. The initial rank hashes a prefix.
2. Spark pairs each rank with the rank at a growing offset, then sorts and re-ranks the pairs
   (Manber and Myers, 1993). A suffix is dropped once its rank is unique. Suffixes that still share
   a rank after `min_length` bytes are confirmed repeats.
3. A repeat extends slightly beyond its first and last sampled suffixes. The windows at these
   boundaries are compared individually, which makes the result byte-exact.

Initial ranks are 64-bit fingerprints. A collision only matters if the surrounding bytes also match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from ledgerlens.llm.corpus import let, deduplicate_by_id, store, text_or_empty
from ledgerlens.llm.suffix_sample import (
    EDGES_SCHEMA,
    PAIRS_SCHEMA,
    SPANS_SCHEMA,
    SUFFIXES_SCHEMA,
    SuffixSampler,
    rank_pairs,
)
from ledgerlens.plans.scratch import ScratchTable, discarding_intermediates
from ledgerlens.plans.sizing import get_max_group_rows
from ledgerlens.plans.skew import heavy_groups_from_counts, skew_aware_join

_RANK_PAIR_KEY = ("rank", "offset", "next_rank")


def remove_repeats(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every repeated span from the documents.

    Returns `doc_id`, `n_bytes`, the removed `spans` in order and the `kept` bytes. A span may split
    a multi-byte character, so `text` is `kept` with invalid UTF-8 replaced by U+FFFD. Windows never
    cross documents, so nothing is removed from a text that is null or shorter than `min_length`.
    """
    docs = deduplicate_by_id(docs)
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    spans_by_doc = (
        _find_repeated_spans(docs, min_length)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    content = text_or_empty().cast("binary")
    return (
        docs.join(spans_by_doc, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .withColumn(
            "kept",
            let(content, lambda text_bytes: _remove_spans(text_bytes, col("spans"))),
        )
        .select(
            "doc_id", F.length(content).cast("long").alias("n_bytes"), "spans", "kept"
        )
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length(content)),
        lambda start, end: content.substr(start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")


def _find_repeated_spans(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the maximal spans of repeated bytes as `doc_id`, `start` and `end`."""
    sampler = SuffixSampler(min_length)
    suffixes = docs.mapInArrow(sampler.suffixes, SUFFIXES_SCHEMA)
    initial_rank_counts = _store_counts(_find_duplicate_keys(suffixes, ["rank"]))
    shared_suffixes = store(_join_counts(suffixes, initial_rank_counts, ["rank"]))
    initial_rank_counts.discard()

    with discarding_intermediates() as keep:
        confirmed = (
            _run_prefix_doubling(shared_suffixes.rows, sampler)
            .filter(col("span") >= min_length)
            .drop("rank")
        )
        matches = shared_suffixes.rows.unionByName(
            confirmed, allowMissingColumns=True
        ).fillna(0)
        edges = keep(
            store(
                _partition_by_document(matches).mapInArrow(sampler.edges, EDGES_SCHEMA)
            )
        )
    shared_suffixes.discard()

    votes = _vote_on_windows(docs, edges.rows, min_length)
    spans = store(_partition_by_document(votes).mapInArrow(sampler.spans, SPANS_SCHEMA))
    edges.discard()
    return spans.rows


def _run_prefix_doubling(suffixes: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return the suffixes that share their first `span` bytes with another after the last round."""
    ranked = suffixes.select(
        "doc_id", "start", "rank", lit(sampler.prefix).alias("span")
    )
    previous_tables: list[ScratchTable] = []
    for offset in sampler.offsets():
        pairs = store(
            _partition_by_document(ranked).mapInArrow(
                partial(rank_pairs, offset=offset), PAIRS_SCHEMA
            )
        )
        for table in previous_tables:
            table.discard()
        sorted_keys = _find_duplicate_keys(pairs.rows, _RANK_PAIR_KEY).orderBy(
            *_RANK_PAIR_KEY
        )
        ranks = _store_counts(
            sorted_keys.withColumn("new_rank", monotonically_increasing_id())
        )
        reranked = _join_counts(pairs.rows, ranks, _RANK_PAIR_KEY)
        ranked = reranked.select(
            "doc_id", "start", col("new_rank").alias("rank"), "span"
        )
        previous_tables = [pairs, ranks]
        if not ranks.count:
            break
    return ranked


def _vote_on_windows(docs: DataFrame, edges: DataFrame, min_length: int) -> DataFrame:
    """Return window ranges with a `vote`. A window is removed if its votes sum to more than 0.

    Confirmed and candidate ranges vote +1, and each window that turns out to be unique votes -1.
    Windows are therefore only aggregated, never joined, so frequent ones cannot skew a join.
    """
    range_cols = ["doc_id", "first", "last"]
    unresolved_ranks = edges.filter("is_open").select("rank").distinct()
    ranked_edges = edges.filter(col("rank").isNotNull())
    candidates = store(
        skew_aware_join(
            ranked_edges, store(unresolved_ranks).rows, ["rank"], "left_semi"
        )
    ).rows
    ranges = collect_list(struct("rank", "first", "last")).alias("ranges")

    def extract_excerpts(content: Column) -> Column:
        def add_excerpt(window_range: Column) -> Column:
            length = window_range["last"] - window_range["first"] + min_length
            return window_range.withField(
                "excerpt", content.substr(window_range["first"] + 1, length)
            )

        return transform("ranges", add_excerpt)

    # The location is only used when the count is 1, in which case min() returns that one value.
    excerpt_counts = store(
        docs.join(candidates.groupBy("doc_id").agg(ranges), "doc_id")
        .select("doc_id", inline(let(col("text").cast("binary"), extract_excerpts)))
        .groupBy("rank", "excerpt")
        .agg(
            count("*").alias("count"),
            *(F.min(name).alias(name) for name in range_cols[:2]),
        )
    ).rows
    window_offset = explode(sequence(lit(0), F.length("excerpt") - min_length))
    window = col("excerpt").substr(col("skipped") + 1, lit(min_length))
    window_start = F.min(col("first") + col("skipped")).alias("at")
    unique_windows = (
        excerpt_counts.withColumn("skipped", window_offset)
        .groupBy("rank", xxhash64(window))
        .agg(
            F.sum("count").alias("count"), F.min("doc_id").alias("doc_id"), window_start
        )
        .filter("count = 1")
    )
    positive_votes = (
        edges.filter(col("rank").isNull())
        .select(*range_cols)
        .union(candidates.select(*range_cols))
    )
    negative_votes = unique_windows.select("doc_id", "at", "at", lit(-1))
    return positive_votes.withColumn("vote", lit(1)).union(negative_votes)


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1")


def _store_counts(counts: DataFrame) -> ScratchTable:
    return store(counts, largest=coalesce(F.max("count"), lit(0)))


def _join_counts(df: DataFrame, counts: ScratchTable, keys: Sequence[str]) -> DataFrame:
    """Join `df` to a table of its key counts, salting any keys that the counts show are skewed."""
    lookup = counts.rows.drop("count")
    if counts.metrics["largest"] <= get_max_group_rows(df.sparkSession):
        return df.join(lookup, list(keys))
    heavy_groups = heavy_groups_from_counts(counts.rows, keys)
    return (
        heavy_groups.scatter(df)
        .join(heavy_groups.replicate(lookup), [*keys, "_salt"])
        .drop("_salt")
    )


def _partition_by_document(df: DataFrame) -> DataFrame:
    return df.repartition("doc_id").sortWithinPartitions("doc_id")
