"""Corpus table readers, plus transformations and column expressions shared by the operators."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
)

from ledgerlens.llm.arrays import CHUNK_BYTES
from ledgerlens.plans.scratch import ScratchTable

# In Java regexes, whitespace is only the space and the characters from tab to carriage return.
WORD_CHARACTER = r"\S"
_NON_SPACE_WHITESPACE = "\t\n\v\f\r"

# Per-document overhead that counts toward the chunk size, in addition to the text.
_ROW_BYTES = 16

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}

# Clean up shuffle files once a step is materialized; otherwise they accumulate over the whole job.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Intermediate results hold hashes and texts, which don't benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 7 << 20
_SETTINGS_LOCK = threading.Lock()
_RUNNING_STEPS: Counter[tuple[SparkSession, str]] = Counter()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`. Benchmarks keep their stored schema, as id types vary."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `doc_id`, `text` and `extra_columns`, with one row per non-null id.

    The ids are checked first, so texts are shuffled only if there are duplicates.
    Also sets an Arrow batch size limit suited to text, unless the session already has one.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    docs = docs.select("doc_id", "text", *extra_columns).filter(
        col("doc_id").isNotNull()
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_row = F.max(struct("text", *extra_columns)).alias("row")
    return docs.groupBy("doc_id").agg(max_row).select("doc_id", "row.*")


def assign_fold(folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of `doc_id` as a string, modulo `folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def count_chunks(docs: DataFrame) -> int:
    """Return the number of chunks the texts fill, used to decide how to partition the work."""
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0
    )
    return math.ceil(total_bytes / CHUNK_BYTES)


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return array_remove(split_on_whitespace(text), "")


def extract_distinct_words(text: Column) -> Column:
    """Like `extract_words`, but with duplicates removed."""
    return array_except(split_on_whitespace(text), array(lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Like `extract_words`, but keep empty strings from leading, trailing or repeated spaces."""
    # Splitting on a literal space bypasses the regex engine, which is several times slower.
    normalized = text
    has_other_whitespace = lit(False)
    for char in _NON_SPACE_WHITESPACE:
        normalized = replace(normalized, lit(char), lit(" "))
        has_other_whitespace |= text.contains(char)
    return split(when(has_other_whitespace, normalized).otherwise(text), " ")


def has_words(text: Column) -> Column:
    """Check for any non-whitespace character. The first byte nearly always short-circuits this."""
    return (text >= "!") | text.rlike(WORD_CHARACTER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def store(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Materialize an intermediate result in the shared folder and clean up its shuffle files."""
    with _apply_step_settings(df.sparkSession):
        return ScratchTable(df, **metrics)


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the settings the session hasn't set, reference-counted across threads."""
    with _SETTINGS_LOCK:
        applied = [
            name
            for name in _STEP_SETTINGS
            if _RUNNING_STEPS[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in applied:
            _RUNNING_STEPS[spark, name] += 1
            spark.conf.set(name, _STEP_SETTINGS[name])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in applied:
                _RUNNING_STEPS[spark, name] -= 1
                if not _RUNNING_STEPS[spark, name]:
                    del _RUNNING_STEPS[spark, name]
                    spark.conf.unset(name)
