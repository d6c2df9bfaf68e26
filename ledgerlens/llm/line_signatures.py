"""Per-line signatures for the set-similarity join.

These are the only steps of line deduplication that process every word. Spark interprets
higher-order array functions one element at a time, so they are used sparingly and work on hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    posexplode,
    row_number,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from ledgerlens.llm.corpus import extract_distinct_words, has_words

# Above this word count, a single parity bitmap can't distinguish unrelated lines from similar ones.
_WORDS_PER_MAP = 56
_HASH_BITS = 32


@contextmanager
def splitting_once(docs: DataFrame) -> Iterator[None]:
    """Cache the hashed lines so `compute_rarity_levels` and `compute_signatures` share one scan.

    The word hashes are persisted on executor disks and recomputed if lost.
    """
    hashed_lines = _hash_lines(docs).persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        hashed_lines.unpersist(blocking=True)


def compute_rarity_levels(docs: DataFrame, counter_bits: int) -> DataFrame:
    """Return one row with an array of each hashed counter's level (its rank from rare to common).

    The leading bits of a word's hash select its counter, which is incremented once per line that
    contains the word. The array holds XOR masks that replace those bits with the level.
    """
    counters = docs.sparkSession.range(1 << counter_bits).select(col("id").cast("int"))
    words = _hash_lines(docs).select(explode("hashes").alias("word"))
    frequencies = words.groupBy(
        _counter_index(col("word"), counter_bits).alias("id")
    ).count()
    all_counts = counters.join(frequencies.hint("merge"), "id", "left")
    # Tokens are signed, so the rarer half of the levels is negative.
    level = row_number().over(Window.orderBy("count", "id")) - (
        (1 << counter_bits) // 2 + 1
    )
    xor_mask = shiftleft(level.bitwiseXOR(col("id")), _HASH_BITS - counter_bits)
    packed = shiftleft(col("id").cast("long"), _HASH_BITS) + xor_mask

    def unpack_mask(value: Column, counter: Column) -> Column:
        return (value - shiftleft(counter.cast("long"), _HASH_BITS)).cast("int")

    levels = transform(sort_array(collect_list("packed")), unpack_mask)
    levels_with_metadata = levels.alias(
        "levels", metadata={"counter_bits": counter_bits}
    )
    return all_counts.select(packed.alias("packed")).agg(levels_with_metadata)


def compute_signatures(
    docs: DataFrame, levels: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return each non-blank line's digests, distinct word count (`size`), `prefix` and parities.

    A token is a word's hash with the level in its leading bits, so tokens sort from rare to common.
    Token collisions only add candidates. Each word flips one bit of `parity`, and in longer lines
    half of the words also flip one bit of `half_parity`.
    """
    counter_bits = levels.schema["levels"].metadata["counter_bits"]
    size = F.size("hashes").cast("long")
    zero = lit(0).cast("long")

    def build_parity_bitmap(bit_fn: Callable[[Column], Column]) -> Column:
        def flip_bit(acc: Column, word: Column) -> Column:
            return acc.bitwiseXOR(
                call_function("shiftleft", bit_fn(word).cast("long"), word)
            )

        return aggregate("hashes", zero, flip_bit)

    def to_token(word: Column) -> Column:
        return coalesce(
            get("levels", _counter_index(word, counter_bits)), lit(0)
        ).bitwiseXOR(word)

    tokens = sort_array(transform("hashes", to_token))
    max_mismatches = floor(
        size * (1 - min_jaccard).numerator / (1 - min_jaccard).denominator
    )
    half_parity = build_parity_bitmap(lambda word: shiftrightunsigned(word, 31))
    # The explode keeps Spark from fusing the two steps, which would copy `levels` into every row.
    hashed_lines = _hash_lines(docs).withColumn("hashes", explode(array("hashes")))
    return hashed_lines.withColumn("levels", levels.scalar()).select(
        *hashed_lines.drop("hashes").columns,
        size.alias("size"),
        build_parity_bitmap(lambda word: lit(1)).alias("parity"),
        when(size > _WORDS_PER_MAP, half_parity).alias("half_parity"),
        F.slice(tokens, 1, max_mismatches.cast("int") + 1).alias("prefix"),
    )


def _counter_index(word: Column, counter_bits: int) -> Column:
    return shiftrightunsigned(word, _HASH_BITS - counter_bits)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's digests, position and the `hashes` of its distinct words."""
    line = col("line")
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(has_words(line)).select(
        xxhash64(line).alias("digest"),
        xxhash64(lit(1), line).alias("second_digest"),
        col("doc_id").cast("long"),
        "line_no",
        transform(extract_distinct_words(line), lambda word: F.hash(word)).alias(
            "hashes"
        ),
    )
