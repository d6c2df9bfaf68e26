"""Text scoring with a smoothed unigram model, the baseline for more complex language models."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    octet_length,
    shiftright,
)

from ledgerlens.llm.arrays import (
    to_list_array,
    counts_to_group_ids,
    iter_chunks,
    split_words,
)
from ledgerlens.llm.corpus import count_chunks, deduplicate_by_id, store
from ledgerlens.plans.skew import skew_aware_join

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_MAX_FREQUENT_BYTES = 32
_MIN_SHARDS = 64
_PART_BITS = 26
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, logs double, rare array<string>"
)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the count (`seen`) of each token (`word`). The end-of-text token is the empty string.

    Words are hash-partitioned into shards, and each chunk's partial counts are shuffled as one
    row per shard, because shuffling one row per word would cost more than the counting itself.
    """
    texts = deduplicate_by_id(docs).select("text")
    count_by_shard = partial(
        _count_tokens_by_shard, shards=max(count_chunks(texts), _MIN_SHARDS)
    )
    partial_counts = texts.mapInArrow(
        count_by_shard, "shard bigint, word array<string>, seen array<bigint>"
    )
    return partial_counts.groupBy("shard").applyInArrow(
        _merge_counts, "word string, seen bigint"
    )


def compute_unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.1,
    frequent_words: int = 1 << 19,
) -> DataFrame:
    """Compute each document's log10 probability (`score`) under a unigram model of `train_docs`.

    Tokens are ASCII-lowercased words plus an end-of-text token, so an empty text has one token. A
    token with count c has probability (c + smoothing) / (N + smoothing * (V + 1)), where N is the
    number of training tokens and V is the vocabulary size. Also returns `n_tokens`, `n_known`
    (c > 0) and `train_tokens` (N).

    Counts for the `frequent_words` most frequent short words are broadcast; all other tokens are
    looked up with a join. `frequent_words` only affects performance.
    """
    token_counts = store(count_tokens(train_docs), total=F.sum("seen"))
    total_tokens = token_counts.metrics["total"] or 0
    short_words = token_counts.rows.filter(octet_length("word") <= _MAX_FREQUENT_BYTES)
    frequent_counts = short_words.orderBy(desc("seen")).limit(frequent_words).toArrow()
    score_frequent = partial(
        _score_frequent,
        frequent=docs.sparkSession.sparkContext.broadcast(frequent_counts),
        smoothing=smoothing,
    )
    partial_scores = store(
        deduplicate_by_id(docs).mapInArrow(score_frequent, _PARTIAL_SCORES_SCHEMA)
    ).rows

    rare_tokens = skew_aware_join(
        partial_scores.select("doc_id", explode("rare").alias("word")),
        token_counts.rows,
        ["word"],
    )
    # Sum gains in fixed point, split into high and low parts, so the total is order-independent.
    scaled_gain = log10(col("seen") / smoothing + 1) * (1 << 2 * _PART_BITS)
    rare_totals = (
        rare_tokens.select("doc_id", scaled_gain.cast("long").alias("gain"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_rare"),
            F.sum(shiftright("gain", _PART_BITS)).alias("high"),
            F.sum(col("gain").bitwiseAND((1 << _PART_BITS) - 1)).alias("low"),
        )
    )
    rare_gain = (col("high") + col("low") / (1 << _PART_BITS)) / (1 << _PART_BITS)
    oov_log_prob = math.log10(
        smoothing / (total_tokens + smoothing * (token_counts.count + 1))
    )
    total_gain = col("logs") + coalesce(rare_gain, lit(0.0))
    return partial_scores.join(rare_totals, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("n_tokens") * oov_log_prob + total_gain).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens (all words, then one end token per text) and each token's text index."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words, pa.repeat(_END_TOKEN, len(texts))])
    return tokens, np.concatenate(
        [counts_to_group_ids(word_counts), np.arange(len(texts))]
    )


def _count_tokens_by_shard(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for docs in iter_chunks(batches):
        tokens, _ = _tokenize(docs["text"])
        words, counts = tokens.value_counts().flatten()
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        shard_ids = (
            np.fromiter(map(zlib.crc32, word_bytes), np.uint32, len(words)) % shards
        )
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        shard_sizes = np.bincount(shard_ids)
        nonempty_shards = np.flatnonzero(shard_sizes)
        list_columns = (
            to_list_array(values.take(order), shard_sizes[nonempty_shards])
            for values in (words, counts)
        )
        yield pa.record_batch(
            [nonempty_shards, *list_columns], names=["shard", "word", "seen"]
        )


def _merge_counts(tallies: pa.Table) -> pa.Table:
    words, counts = (
        pc.list_flatten(tallies[name]).combine_chunks() for name in ("word", "seen")
    )
    encoded = words.dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(np.int64)
    return pa.table({"word": encoded.dictionary, "seen": totals})


def _lookup_token_indices(tokens: pa.Array, vocab: pa.ChunkedArray) -> np.ndarray:
    """Return each token's index in `vocab`, or -1 if it is out of vocabulary.

    The hash table is built on the distinct tokens, which are the smaller side.
    """
    encoded = tokens.dictionary_encode()
    token_codes = pc.index_in(vocab, encoded.dictionary).fill_null(-1).to_numpy()
    vocab_indices = np.full(len(encoded.dictionary), -1, np.int32)
    vocab_indices[token_codes[token_codes >= 0]] = np.flatnonzero(token_codes >= 0)
    return vocab_indices[encoded.indices.to_numpy()]


def _score_frequent(
    batches: Iterable[pa.RecordBatch], frequent: Broadcast, smoothing: float
) -> Iterator[pa.RecordBatch]:
    """Sum the log10 gains of each document's frequent tokens and collect its remaining tokens.

    A token's gain is its log10 probability minus that of an out-of-vocabulary token.
    """
    for docs in iter_chunks(batches):
        gains = np.append(
            np.log10(frequent.value["seen"].to_numpy() / smoothing + 1), 0
        )
        tokens, doc_indices = _tokenize(docs["text"])
        vocab_indices = _lookup_token_indices(tokens, frequent.value["word"])
        rare_indices = np.flatnonzero(vocab_indices < 0)
        rare_indices = rare_indices[
            np.argsort(doc_indices[rare_indices], kind="stable")
        ]
        n_tokens = np.bincount(doc_indices)
        n_rare = np.bincount(doc_indices[rare_indices], minlength=len(docs))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].cast(pa.int64()),
                "n_tokens": n_tokens,
                "n_known": n_tokens - n_rare,
                "logs": np.bincount(doc_indices, gains[vocab_indices]),
                "rare": to_list_array(tokens.take(rare_indices), n_rare),
            }
        )
