"""Line-level deduplication using an exact set-similarity join.

Each line is treated as a set of words and removed if its Jaccard similarity with any earlier input
line meets the threshold, where lines are ordered by `doc_id` and then by position. The join is
PPJoin (Xiao, Wang, Lin and Yu, 2008): tokens are ordered by rarity, two similar lines must share a
prefix token, and length and positional filters prune most candidate pairs. Parity bitmaps
(Sandes, Teodoro and Melo, 2020) prune nearly all the rest before the words are compared.

This module and `line_signatures`, which prepares the lines, use only the DataFrame API.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlens.llm.corpus import (
    has_words,
    index_range,
    let,
    deduplicate_by_id,
    store,
    text_or_empty,
    extract_words,
)
from ledgerlens.llm.line_signatures import (
    compute_rarity_levels,
    compute_signatures,
    splitting_once,
)
from ledgerlens.plans.scratch import ScratchTable, read_scratch_tables
from ledgerlens.plans.sieve import prefilter_by_bitmap
from ledgerlens.plans.skew import HeavyGroups, find_heavy_groups, skew_aware_join_all

_LINE_KEY = ("doc_id", "line_no")
_EARLIER_LINE_KEY = ("earlier_doc_id", "earlier_line_no")
_PARITY_COLUMNS = ("parity", "half_parity")

_INITIAL_SAMPLE_SIZE = 8
_SAMPLE_GROWTH_FACTOR = 256


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 20
) -> DataFrame:
    """Return each document's `text` with duplicate lines removed, plus `n_lines` and `n_removed`.

    Lines are split on line feeds, and words are compared exactly. Blank lines are kept but not
    counted; a null text stays null. The first occurrence of a line is kept, including within a
    document. Word frequencies are counted over the whole corpus in 2 ** `counter_bits` hashed
    counters, which only affects performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    docs = deduplicate_by_id(docs)
    with splitting_once(docs):
        unique_lines = store(
            _drop_exact_duplicates(
                compute_signatures(
                    docs, compute_rarity_levels(docs, counter_bits), min_jaccard
                )
            )
        )
    near_duplicates = _find_near_duplicate_lines(docs, unique_lines.rows, min_jaccard)
    retained = unique_lines.rows.select(*_LINE_KEY).join(
        near_duplicates, list(_LINE_KEY), "left_anti"
    )
    retained_by_doc = store(
        retained.groupBy("doc_id").agg(collect_list("line_no").alias("staying"))
    )
    unique_lines.discard()
    rebuilt = let(
        _split_lines(), lambda lines: _rebuild_text(lines, coalesce("staying", array()))
    )
    return docs.join(retained_by_doc.rows, "doc_id", "left").select(
        "doc_id", inline(array(rebuilt))
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _rebuild_text(lines: Column, retained_indices: Column) -> Column:
    def build_result(blank_indices: Column) -> Column:
        output_lines = transform(
            sort_array(concat(blank_indices, retained_indices)), lambda i: lines[i]
        )
        n_lines = (size(lines) - size(blank_indices)).cast("long")
        return struct(
            when(col("text").isNotNull(), array_join(output_lines, "\n")).alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - size(retained_indices)).alias("n_removed"),
        )

    indices = index_range(size(lines))
    return let(F.filter(indices, lambda i: ~has_words(lines[i])), build_result)


def _drop_exact_duplicates(lines: DataFrame) -> DataFrame:
    occurrence = struct(*_LINE_KEY, "size", *_PARITY_COLUMNS, "prefix")
    earliest = lines.groupBy("digest", "second_digest").agg(
        F.min(occurrence).alias("first")
    )
    return earliest.select("first.*")


def _find_near_duplicate_lines(
    docs: DataFrame, lines: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the keys of lines that are near-duplicates of an earlier line.

    One match is enough, so each line is first compared with a small sample of early lines per
    token, and with a larger sample only if none matched. This avoids generating all pairs within a
    cluster of near-duplicates.
    """
    entries = lines.select("*", posexplode("prefix").alias("place", "token")).drop(
        "prefix"
    )
    # Masking off the sign extension halves the bytes that the joins' radix sort has to process.
    entries = entries.withColumn(
        "token", col("token").cast("long").bitwiseAND(0xFFFF_FFFF)
    )
    heavy_groups = find_heavy_groups(entries, ["token"])
    may_match = _passes_filters(min_jaccard)
    is_different_line = _precedes("x", "y") | _precedes("y", "x")
    candidate_entries = store(
        _join_on_token(
            entries, entries, heavy_groups, may_match & is_different_line, "left_semi"
        )
    )
    entries = candidate_entries.rows.drop("_salt")
    texts = _fetch_line_texts(docs, entries)

    probes = entries
    sample_size = _INITIAL_SAMPLE_SIZE
    match_tables = []
    while True:
        # With this few probes per token, the full index yields no more pairs than a sample would.
        use_full_index = (
            probes.groupBy("token").count().filter(col("count") > sample_size).isEmpty()
        )
        index = (
            entries
            if use_full_index
            else _sample_earliest_per_token(entries, sample_size)
        )
        pairs = _join_on_token(
            probes, index, heavy_groups, may_match & _precedes("y", "x"), "inner"
        )
        key_columns = (f"{side}.{name}" for side in "xy" for name in _LINE_KEY)
        pairs = pairs.select(*key_columns, col("x.size") + col("y.size"))
        candidates = store(
            pairs.toDF(*_LINE_KEY, *_EARLIER_LINE_KEY, "sizes").distinct()
        )
        match_tables.append(
            store(_verify_candidates(candidates.rows, texts.rows, min_jaccard))
        )
        candidates.discard()
        if use_full_index:
            break
        probes = entries.join(
            read_scratch_tables(match_tables), list(_LINE_KEY), "left_anti"
        )
        sample_size *= _SAMPLE_GROWTH_FACTOR
    candidate_entries.discard()
    texts.discard()
    return read_scratch_tables(match_tables)


def _sample_earliest_per_token(entries: DataFrame, sample_size: int) -> DataFrame:
    """Return the earliest line in each of `sample_size` hash buckets per token."""
    value_columns = [name for name in entries.columns if name != "token"]
    buckets = entries.groupBy("token", pmod(xxhash64(*_LINE_KEY), lit(sample_size)))
    return buckets.agg(F.min(struct(*value_columns)).alias("entry")).select(
        "entry.*", "token"
    )


def _precedes(side: str, other: str) -> Column:
    doc_id, line_no = (col(f"{side}.{name}") for name in _LINE_KEY)
    other_doc_id, other_line_no = (col(f"{other}.{name}") for name in _LINE_KEY)
    return (doc_id < other_doc_id) | (
        (doc_id == other_doc_id) & (line_no < other_line_no)
    )


def _join_on_token(
    probes: DataFrame,
    index: DataFrame,
    heavy_groups: HeavyGroups | None,
    condition: Column,
    how: str,
) -> DataFrame:
    """Join `probes` (aliased `x`) with `index` (aliased `y`) on token, salting skewed tokens."""
    on = col("x.token") == col("y.token")
    if heavy_groups:
        probes = heavy_groups.scatter(probes)
        index = heavy_groups.replicate(index)
        on &= col("x._salt") == col("y._salt")
    return probes.alias("x").join(index.hint("merge").alias("y"), on & condition, how)


def _passes_filters(min_jaccard: Fraction) -> Column:
    """Check whether lines `x` and `y` can be similar, assuming the join token is the first shared.

    The first filter rejects nearly all pairs. Doubles represent these counts exactly and avoid the
    per-pair overflow checks of integer arithmetic.
    """
    x_size, y_size = (col(f"{side}.size").cast("double") for side in "xy")
    size_sum = x_size + y_size
    parity_diff, half_diff = (
        col(f"x.{name}").bitwiseXOR(col(f"y.{name}")) for name in _PARITY_COLUMNS
    )
    half_diff = coalesce(half_diff, lit(0))
    parity_bound = (size_sum - bit_count(parity_diff)) * 0.5
    length_bound = least(x_size, y_size)
    position_bound = least(x_size - col("x.place"), y_size - col("y.place"))
    half_parity_bound = (
        size_sum - bit_count(half_diff) - bit_count(parity_diff.bitwiseXOR(half_diff))
    ) * 0.5
    overlap_bounds = parity_bound, length_bound, position_bound, half_parity_bound
    return reduce(
        and_,
        (
            _meets_similarity_threshold(bound, size_sum, min_jaccard)
            for bound in overlap_bounds
        ),
    )


def _meets_similarity_threshold(
    overlap: Column, size_sum: Column, min_jaccard: Fraction
) -> Column:
    """Check the Jaccard threshold in exact arithmetic, given two sets' overlap and summed sizes."""
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= size_sum * min_jaccard.numerator
    )


def _fetch_line_texts(docs: DataFrame, lines: DataFrame) -> ScratchTable:
    """Look up the text of each given line and return it in a `line` column."""
    line_nos_by_doc = lines.groupBy("doc_id").agg(
        collect_set("line_no").alias("wanted")
    )

    def select_lines(doc_lines: Column) -> Column:
        def with_text(line_no: Column) -> Column:
            return struct(line_no.alias("line_no"), doc_lines[line_no].alias("line"))

        return transform("wanted", with_text)

    prefiltered = prefilter_by_bitmap(
        docs.select(col("doc_id").cast("long"), "text"), lines.select("doc_id")
    )
    return store(
        prefiltered.join(line_nos_by_doc, "doc_id").select(
            "doc_id", inline(let(_split_lines(), select_lines))
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    lookups = [
        (texts, _LINE_KEY),
        (texts.toDF(*_EARLIER_LINE_KEY, "earlier_line"), _EARLIER_LINE_KEY),
    ]
    shared_words = array_intersect(
        extract_words(col("line")), extract_words(col("earlier_line"))
    )
    is_similar = _meets_similarity_threshold(
        size(shared_words).cast("long"), col("sizes"), min_jaccard
    )
    return (
        skew_aware_join_all(candidates, lookups)
        .filter(is_similar)
        .select(*_LINE_KEY)
        .distinct()
    )
