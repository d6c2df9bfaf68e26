"""Pack documents into fixed-length training sequences, ordered along a Hilbert curve.

Each document's tokens are feature-hashed into a vector and projected to a few dimensions. Documents
are range-partitioned and sorted by the Hilbert key of that point, concatenated, and split at every
multiple of the sequence length. As a result, similar documents share sequences and only the final
sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    broadcast,
    col,
    collect_list,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from tokenizers import Tokenizer

from ledgerlens.llm.arrays import (
    HASH_MULTIPLIER,
    counts_to_offsets,
    flatten_bytes,
    counts_to_group_ids,
    iter_chunks,
    concat_ranges,
    slice_texts,
)
from ledgerlens.llm.corpus import deduplicate_by_id, store
from ledgerlens.llm.hilbert import hilbert_keys
from ledgerlens.llm.tokenizing import Encoder

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_BUCKET_BITS = 8
_DIMENSIONS = 4
_AXIS_BITS = 15

_ENCODED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
_PIECES_SCHEMA = (
    "doc_id bigint, curve_key bigint, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 4096,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize documents and split them into pieces at sequence boundaries.

    Returns one row per piece with its `start`, `length`, `sequence_id` and `offset`. `ids` holds
    the piece's tokens as little-endian unsigned 32-bit integers. `end_id` is appended to every
    document, so an empty document yields only that token. Ties on the Hilbert key are broken by
    `doc_id`. The tokenizer is a `tokenizers` file on the driver, by default in `$TOKENIZER_DIR`.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.min_scalar_type(max_token_id).newbyteorder("<")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    encode = partial(
        _encode, definition=broadcast_definition, end_id=end_id, id_type=id_type
    )
    encoded = store(deduplicate_by_id(docs).mapInArrow(encode, _ENCODED_SCHEMA)).rows
    positioned = encoded.join(_compute_positions(encoded.drop("ids")), "doc_id")
    return positioned.mapInArrow(
        partial(_split_into_pieces, size=sequence_length, id_type=id_type),
        _PIECES_SCHEMA,
    )


def build_sequences(
    pieces: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into sequences with `ids`, unpadded `n_tokens` and piece `offsets`.

    A sequence is padded to `sequence_length` unless its length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    n_tokens = col("n_tokens")
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)
    padding = lit(pad_id.to_bytes(4, "little"))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(ids, (4 * padded_length).cast("int"), padding).alias("ids"),
    )


def _compute_positions(doc_sizes: DataFrame) -> DataFrame:
    """Compute each document's `position`, the exclusive prefix sum of tokens in curve order."""
    sort_keys = ["curve_key", "doc_id"]
    partitioned = store(
        doc_sizes.repartitionByRange(*sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    partition_offset = F.sum("total").over(Window.orderBy("range")) - col("total")
    # One row per partition, so the size is bounded by the session config and safe to broadcast.
    offsets = (
        partitioned.rows.groupBy("range")
        .agg(F.sum("doc_tokens").alias("total"))
        .select("range", partition_offset.alias("offset"))
    )
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    position = col("offset") + running_total - col("doc_tokens")
    with_offsets = partitioned.rows.join(broadcast(offsets), "range")
    return with_offsets.select("doc_id", position.alias("position"))


def _encode(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for docs in iter_chunks(batches):
        encoder = encoder or Encoder(definition.value)
        ids, counts = encoder.encode(docs["text"])
        ids = np.insert(ids.astype(id_type), counts_to_offsets(counts)[1:], end_id)
        counts = counts.astype(np.int64) + 1
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].cast(pa.int64()),
                "curve_key": hilbert_keys(_project_to_grid(ids, counts), _AXIS_BITS),
                "doc_tokens": counts,
                "ids": _to_binary_array(ids, counts),
            }
        )


def _project_to_grid(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Map each document to a grid point by a fixed random projection of its hashed token counts."""
    n_buckets = 1 << _BUCKET_BITS
    hashes = np.arange(int(ids.max()) + 1, dtype=np.uint64) * HASH_MULTIPLIER
    bucket_by_id = (hashes >> (64 - _BUCKET_BITS)).astype(np.uint8)
    flat_index = np.repeat(np.arange(len(counts)) * n_buckets, counts)
    flat_index += bucket_by_id[ids]
    frequencies = np.bincount(flat_index, minlength=len(counts) * n_buckets).reshape(
        -1, n_buckets
    )
    # Square roots of relative frequencies have unit L2 norm. Fixed-point integers make the sums
    # independent of summation order.
    vectors = np.rint(np.sqrt(frequencies / counts[:, None]) * 2**20).astype(np.int64)
    projection = np.random.RandomState(0).choice([-1, 1], (n_buckets, _DIMENSIONS))
    uniform_coords = 1 / (1 + np.exp(-1.7 * (vectors @ projection) / 2**20))
    return (uniform_coords * (2**_AXIS_BITS - 1)).astype(np.int64)


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], size: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice] for batch in batches for row_slice in slice_texts(batch["ids"])
    ):
        doc_start = docs["position"].to_numpy()
        doc_end = doc_start + docs["doc_tokens"].to_numpy()
        n_pieces = (doc_end - 1) // size - doc_start // size + 1
        doc_index, sequence_id = counts_to_group_ids(n_pieces), concat_ranges(
            doc_start // size, n_pieces
        )
        piece_start = np.maximum(doc_start[doc_index], sequence_id * size)
        length = np.minimum(doc_end[doc_index], (sequence_id + 1) * size) - piece_start
        ids = flatten_bytes(docs["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                **{
                    name: docs[name].take(doc_index)
                    for name in ("doc_id", "curve_key", "doc_tokens")
                },
                "start": piece_start - doc_start[doc_index],
                "length": length,
                "sequence_id": sequence_id,
                "offset": piece_start % size,
                "ids": _to_binary_array(ids, length),
            }
        )


def _to_binary_array(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )
