"""Selective semi-joins that filter a large table by key without shuffling all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from ledgerlens.plans.scratch import materialize
from ledgerlens.plans.sizing import fits_broadcast
from ledgerlens.plans.skew import skew_aware_join

# Caps the bitmap at 2**18 64-bit words, regardless of the number of keys.
_ADDRESS_BITS = 18


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi-join `df` with the materialized `keys_df`, using all its columns as join keys."""
    candidates_df = df if fits_broadcast(keys_df) else prefilter_by_bitmap(df, keys_df)
    return skew_aware_join(candidates_df, keys_df, keys_df.columns, "left_semi")


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` with a broadcast bitmap of key hashes.

    As with a Bloom filter, all matching rows are kept, but false positives are possible.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = shiftrightunsigned(key_hash, 64 - _ADDRESS_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = materialize(
        keys_df.groupBy(word_index).agg(bit_or(bit_mask)).toDF("_address", "_bits")
    )
    is_bit_set = (word_index == col("_address")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return df.join(broadcast(bitmap_df), is_bit_set, "left_semi")
