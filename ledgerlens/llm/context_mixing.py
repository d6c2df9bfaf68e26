"""Language-model scores by online logistic context mixing (Mahoney, 2005).

Spark counts which bytes follow each context across the whole training corpus. A text is then
scored bit by bit: the contexts' predictions and one from the text's own history are mixed by gated
weights and refined, and both stages are updated online. Every text starts from the same weights, so
its score doesn't depend on partitioning or on processing order.

Contexts are hash-partitioned into shards. A text chunk's data for one shard is shuffled as a single
row, a *block*, because the overhead of one row per context would exceed the computation on it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ledgerlens.llm import bit_model
from ledgerlens.llm.arrays import counts_to_offsets, is_run_start, iter_chunks
from ledgerlens.llm.corpus import count_chunks, deduplicate_by_id, store

_COUNT_COLUMNS = ["predictor", "context", "byte", "seen"]
_SHARD_KEY = ["predictor", "shard"]
_BLOCK_SCHEMA = "predictor tinyint, shard bigint, size bigint"
_PAIRS_SCHEMA = f"{_BLOCK_SCHEMA}, context binary, byte binary"
_BITS_SCHEMA = "doc_id bigint, n_bytes bigint, bits double"
_PACKED_TYPES = {
    "context": np.int64,
    "byte": np.uint8,
    "seen": np.uint32,
    "odds": np.uint64,
}

_MIN_SHARDS = 64
_SHARD_ROWS = 1 << 19
# Reducing modulo this prime makes the shard depend on every byte of the context.
_SHARD_PRIME = 9_999_991


def train(docs: DataFrame) -> DataFrame:
    """Count how often each `byte` follows each `context` of each `predictor`.

    `seen` is that count and `uses` is the total for the row's context. The result can be stored
    like any table, and grows with the diversity of the texts. For an unseen context, the predictor
    treats both values of every bit as equally likely.
    """
    texts = deduplicate_by_id(docs).select("text")
    shards = max(count_chunks(texts), _MIN_SHARDS)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            counts = bit_model.count_bytes(*bit_model.encode_texts(chunk["text"]))
            for predictor in counts["predictor"].unique():
                predictor_counts = counts.filter(
                    pc.equal(counts["predictor"], predictor)
                )
                values = {
                    name: predictor_counts[name].to_numpy()
                    for name in _COUNT_COLUMNS[1:]
                }
                yield from _build_shard_blocks(
                    predictor.as_py(), shards, **values
                ).to_batches()

    def merge_blocks(blocks: pa.Table) -> pa.Table:
        values = (_decompress_column(blocks, name) for name in _COUNT_COLUMNS[1:])
        return bit_model.merge_counts(blocks["predictor"][0].as_py(), *values)

    partial_counts = texts.mapInArrow(count_partition, f"{_PAIRS_SCHEMA}, seen binary")
    schema = (
        "predictor tinyint, context bigint, byte smallint, seen bigint, uses bigint"
    )
    return partial_counts.groupBy(*_SHARD_KEY).applyInArrow(merge_blocks, schema)


def score(
    docs: DataFrame, model: DataFrame, broadcast_rows: int = 1 << 21
) -> DataFrame:
    """Return each document's log10 probability (`score`), `bits_per_byte` and `n_bytes`.

    Texts are normalized to words separated by single spaces, with A to Z lowercased, followed by a
    terminator byte. An empty text consists of the terminator alone.

    A model with at most `broadcast_rows` rows is broadcast. Otherwise each group of texts looks up
    the odds it needs in the model's shards. This threshold only affects performance.
    """
    docs = deduplicate_by_id(docs)
    stored_model = store(model.select(_COUNT_COLUMNS))
    n_groups = max(
        count_chunks(docs), docs.sparkSession.sparkContext.defaultParallelism
    )
    grouped = docs.withColumn("group", pmod(xxhash64("doc_id"), lit(n_groups)))
    if stored_model.count <= broadcast_rows:
        scored = _score_with_broadcast(grouped.groupBy("group"), stored_model.rows)
    else:
        shards = max(n_groups, math.ceil(stored_model.count / _SHARD_ROWS), _MIN_SHARDS)
        scored = _score_with_shards(grouped.groupBy("group"), stored_model.rows, shards)
    return scored.select(
        "doc_id",
        "n_bytes",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        (col("bits") * -math.log10(2)).alias("score"),
    )


def _score_with_broadcast(groups: GroupedData, model: DataFrame) -> DataFrame:
    counts = model.sparkSession.sparkContext.broadcast(model.toArrow().combine_chunks())

    def score_group(texts: pa.Table) -> pa.Table:
        return _read(texts, lambda *pairs: bit_model.log_odds(counts.value, *pairs))

    return groups.applyInArrow(score_group, _BITS_SCHEMA)


def _score_with_shards(groups: GroupedData, model: DataFrame, shards: int) -> DataFrame:
    """Score each group with one lookup per (context, byte) pair used, regardless of model size."""

    def build_requests(texts: pa.Table) -> pa.Table:
        data, _, _ = bit_model.encode_texts(_sort_by_doc_id(texts)["text"])
        blocks = pa.concat_tables(
            _build_shard_blocks(predictor, shards, context=context, byte=byte)
            for predictor, context, byte in bit_model.iter_required_pairs(data)
        )
        return blocks.append_column("group", pa.repeat(texts["group"][0], len(blocks)))

    def serve_requests(
        key: tuple[pa.Scalar, ...], blocks: pa.Table, counts: pa.Table
    ) -> pa.Table:
        context = _decompress_column(blocks, "context")
        byte = _decompress_column(blocks, "byte")
        odds = bit_model.log_odds(counts, key[0].as_py(), context, byte)
        compressed = _compress_parts(odds, blocks["size"].to_numpy())
        return blocks.select([*_SHARD_KEY, "size", "group"]).append_column(
            "odds", compressed
        )

    def score_group(texts: pa.Table, blocks: pa.Table) -> pa.Table:
        def lookup_odds(
            predictor: int, context: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            predictor_blocks = blocks.filter(
                pc.equal(blocks["predictor"], predictor)
            ).sort_by("shard")
            odds = np.empty(len(context), np.uint64)
            odds[_sort_by_shard(context, shards)[1]] = _decompress_column(
                predictor_blocks, "odds"
            )
            return odds

        return _read(texts, lookup_odds)

    shard = pmod("context", lit(_SHARD_PRIME)) % shards
    sharded_model = model.withColumn("shard", shard).groupBy(*_SHARD_KEY)
    requests = groups.applyInArrow(
        build_requests, f"{_PAIRS_SCHEMA}, group bigint"
    ).groupBy(*_SHARD_KEY)
    schema = f"{_BLOCK_SCHEMA}, group bigint, odds binary"
    responses = requests.cogroup(sharded_model).applyInArrow(serve_requests, schema)
    return groups.cogroup(responses.groupBy("group")).applyInArrow(
        score_group, _BITS_SCHEMA
    )


def _read(group: pa.Table, lookup_odds: bit_model.OddsLookup) -> pa.Table:
    texts = _sort_by_doc_id(group)
    data, starts, lengths = bit_model.encode_texts(texts["text"])
    bits = bit_model.compute_bits_from_odds(lookup_odds, data, starts, lengths)
    # Python workers are reused across tasks and would otherwise hold on to their peak memory.
    pa.default_memory_pool().release_unused()
    return pa.table(
        {"doc_id": texts["doc_id"].cast(pa.int64()), "n_bytes": lengths, "bits": bits}
    )


def _sort_by_doc_id(texts: pa.Table) -> pa.RecordBatch:
    """Sort a group deterministically, since responses are matched to requests by position."""
    return pa.concat_batches(texts.sort_by("doc_id").to_batches())


def _sort_by_shard(context: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the contexts' shard ids in ascending order, and the indices that stably sort them."""
    shard = (context % _SHARD_PRIME % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard, kind="stable")
    return shard[order], order


def _build_shard_blocks(predictor: int, shards: int, **values: np.ndarray) -> pa.Table:
    """Partition the arrays by `context` and return one row of compressed slices per shard."""
    shard, order = _sort_by_shard(values["context"], shards)
    starts = np.flatnonzero(is_run_start(shard))
    sizes = np.diff(starts, append=len(order))
    compressed = {
        name: _compress_parts(
            array.astype(_PACKED_TYPES[name], copy=False)[order], sizes
        )
        for name, array in values.items()
    }
    predictors = np.full(len(starts), predictor, np.int8)
    shard_ids = shard[starts].astype(np.int64)
    return pa.table(
        {"predictor": predictors, "shard": shard_ids, "size": sizes, **compressed}
    )


def _compress_parts(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compress consecutive slices with zstd, as the shuffle codec would find no repeats in them."""
    parts = (values[start:stop] for start, stop in pairwise(counts_to_offsets(sizes)))
    return pa.array(
        [pa.compress(part, "zstd", asbytes=True) for part in parts], pa.binary()
    )


def _decompress_column(blocks: pa.Table, name: str) -> np.ndarray:
    dtype = np.dtype(_PACKED_TYPES[name])
    parts = zip(blocks[name].to_pylist(), blocks["size"].to_pylist())
    data = b"".join(
        pa.decompress(part, size * dtype.itemsize, "zstd") for part, size in parts
    )
    return np.frombuffer(data, dtype)
