"""Group near-duplicates by SimHash (Charikar, 2002) using a byte-position inverted index.

Fingerprints within Hamming distance d share at least 8 - d of their eight bytes. The index keeps
a posting list of fingerprints per (position, byte). A pair is counted once for each list that
contains both, and Hamming distance is computed only for pairs with enough matching bytes.

There are only 2,048 posting lists, so the index is sharded. Each shard holds the fingerprints that
match on a few lead positions, chosen so that every candidate pair shares at least one shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerlens.llm.arrays import (
    counts_to_offsets,
    is_run_start,
    counts_to_group_ids,
    iter_chunks,
    concat_ranges,
    slice_by_size,
    split_words,
    rebatch_by_key,
)
from ledgerlens.llm.corpus import deduplicate_by_id, store
from ledgerlens.plans.components import connected_components
from ledgerlens.plans.graph_tasks import label_components
from ledgerlens.plans.skew import skew_aware_join

_SEED = 42
_PAIR_BATCH_SIZE = 1 << 20


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's 64-bit `fingerprint`: the bits set in over half its shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined by spaces and hashed with XXH64. Every
    occurrence counts. A text with fewer than `shingle_words` words is a single shingle, and a text
    with no words has fingerprint zero.
    """
    fingerprint_batches = partial(_fingerprints, shingle_words=shingle_words)
    return deduplicate_by_id(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id`, the smallest id in its component."""
    return group_fingerprints(
        store(compute_fingerprints(docs, shingle_words)).rows, max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block: int = 512
) -> DataFrame:
    """Add `component_id` to materialized fingerprints, connecting those within `max_distance` bits.

    Fingerprints are deduplicated before indexing. A shard with more than `block` members is split
    into blocks, and each pair of blocks is compared separately. `block` only affects performance.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7, or no byte need be shared")
    tiles = _assign_tiles(
        fingerprints.select("fingerprint").distinct(), 8 - max_distance, block
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = store(sorted_tiles.mapInArrow(find_edges, "a bigint, b bigint"))
    components = connected_components(edges.rows).toDF("fingerprint", "group")
    labelled = skew_aware_join(fingerprints, components, ["fingerprint"], "left")
    grouped = store(labelled.withColumn("group", coalesce("group", "fingerprint"))).rows
    edges.discard()
    component_ids = store(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    ).rows
    return skew_aware_join(grouped, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _assign_tiles(
    distinct_fingerprints: DataFrame, min_matches: int, block: int
) -> DataFrame:
    """Replicate each fingerprint to every `tile` it is compared in, with the shard's `lead` mask.

    By the pigeonhole principle, one half of the fingerprint holds at least half of a pair's
    matching positions.
    """
    masks = [
        int.from_bytes(
            bytes(255 * (pos in lead_positions) for pos in range(8)),
            "little",
            signed=True,
        )
        for half in (range(4), range(4, 8))
        for lead_positions in combinations(half, (min_matches + 1) // 2)
    ]
    lead_mask = explode(array(*(lit(mask).cast("long") for mask in masks)))
    shard = xxhash64("lead", col("fingerprint").bitwiseAND(col("lead")))
    postings = (
        store(distinct_fingerprints)
        .rows.withColumn("lead", lead_mask)
        .withColumn("shard", shard)
    )
    shard_sizes = store(postings.groupBy("shard").count().filter("count > 1")).rows
    n_blocks = ceil(col("count") / block)
    own_block = pmod(xxhash64("fingerprint"), n_blocks)
    other_block = col("other")
    tile = xxhash64(
        "shard", least(own_block, other_block), greatest(own_block, other_block)
    )
    return (
        skew_aware_join(postings, shard_sizes, ["shard"])
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .filter((own_block != other_block) | (n_blocks == 1))
        .select(tile.alias("tile"), "lead", "fingerprint")
    )


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's near-duplicate pairs, at most one edge per member."""
    for batch in rebatch_by_key(batches, "tile"):
        tile_offsets = np.append(
            np.flatnonzero(is_run_start(batch["tile"].to_numpy())), len(batch)
        )
        tile_sizes = np.diff(tile_offsets)
        for chunk in slice_by_size(tile_sizes**2, _PAIR_BATCH_SIZE):
            members = batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
            fingerprints = members["fingerprint"].to_numpy()
            a, b, n_matches = _count_matching_bytes(
                counts_to_group_ids(tile_sizes[chunk]),
                members["lead"].to_numpy(),
                fingerprints,
            )
            a, b = (indices[n_matches >= 8 - max_distance] for indices in (a, b))
            is_near_duplicate = (
                np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
                <= max_distance
            )
            roots = fingerprints[
                label_components(
                    a[is_near_duplicate], b[is_near_duplicate], len(fingerprints)
                )
            ]
            yield pa.record_batch(
                {
                    "a": fingerprints[roots != fingerprints],
                    "b": roots[roots != fingerprints],
                }
            )


def _count_matching_bytes(
    tile_ids: np.ndarray, lead_masks: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index pairs that share a posting list in a tile, and their matching byte counts."""
    n_lead_bytes = np.bitwise_count(lead_masks.view(np.uint64)).astype(np.int64) // 8
    # Lead positions are known to match, so skip them. A single lead position is still indexed
    # because it may be a pair's only match.
    skip_masks = np.where(n_lead_bytes > 1, lead_masks, 0)
    packed_pairs = []
    for shift in range(0, 64, 8):
        postings = np.flatnonzero((skip_masks >> shift) & 1 == 0)
        list_ids = (tile_ids[postings] << 8) | ((fingerprints[postings] >> shift) & 255)
        order = np.argsort(list_ids, kind="stable")
        postings = postings[order]
        list_ids = list_ids[order]
        next_indices = np.arange(1, len(postings) + 1)
        n_following = np.searchsorted(list_ids, list_ids, "right") - next_indices
        packed_pairs.append(
            (np.repeat(postings, n_following) << 32)
            | postings[concat_ranges(next_indices, n_following)]
        )
    pairs, n_shared_lists = np.unique(np.concatenate(packed_pairs), return_counts=True)
    a, b = np.divmod(pairs, 1 << 32)
    return a, b, n_shared_lists + np.where(skip_masks != 0, n_lead_bytes, 0)[a]


def _fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for docs in iter_chunks(batches, 1 << 20):
        hashes, shingle_counts = _hash_shingles(docs["text"], shingle_words)
        fingerprints = np.zeros(len(docs), np.uint64)
        has_words = shingle_counts > 0
        doc_offsets = counts_to_offsets(shingle_counts)[:-1][has_words]
        # Each 64-bit sum packs two 32-bit counters, for positions `bit` and `bit + 32`.
        for bit in range(32):
            bit_counts = np.add.reduceat(
                (hashes >> bit) & 0x1_0000_0001, doc_offsets
            ).view(np.uint32)
            is_set = bit_counts.reshape(-1, 2) > shingle_counts[has_words, None] // 2
            fingerprints[has_words] |= (
                is_set.astype(np.uint32).view(np.uint64).ravel() << bit
            )
        doc_id = docs["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": doc_id, "fingerprint": fingerprints.view(np.int64)}
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes and the shingle count of each text."""
    words, n_words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(n_words, shingle_words)
    shingle_counts = np.where(n_words > 0, n_words - widths + 1, 0)
    starts, widths = concat_ranges(
        counts_to_offsets(n_words)[:-1], shingle_counts
    ), np.repeat(widths, shingle_counts)
    shifted_words = [
        words.take(pa.array(starts + i, mask=i >= widths)) for i in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *shifted_words, " ", null_handling="skip"
    ).cast(pa.binary())
    digests = map(
        xxhash.xxh64_digest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    return np.frombuffer(b"".join(digests), ">u8").astype(np.uint64), shingle_counts
