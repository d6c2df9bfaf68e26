"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last return the `documents` schema.
As elsewhere in `ledgerlens.llm`, rows are deduplicated by `doc_id`, null IDs are dropped, null text
is treated as empty, extra columns are ignored and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from ledgerlens.llm import decontamination, lines, packing, queries, simhash
from ledgerlens.llm.corpus import deduplicate_by_id, read_table, store
from ledgerlens.plans.scratch import discarding_intermediates

_METADATA_COLUMNS = ("lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    model = queries.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    is_non_toxic = model.probability(col("text")) < queries.TOXICITY_THRESHOLD
    return deduplicate_by_id(docs, *_METADATA_COLUMNS).filter(is_non_toxic)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line."""
    deduped_df = lines.dedup_lines(docs).filter("n_removed = 0 OR n_removed < n_lines")
    metadata_df = deduplicate_by_id(docs, *_METADATA_COLUMNS).drop("text")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    joined_df = deduped_df.join(metadata_df, "doc_id").withColumn("n_chars", n_chars)
    return joined_df.select("doc_id", "text", *_METADATA_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    duplicate_ids = (
        simhash.find_near_duplicates(docs)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(docs, *_METADATA_COLUMNS).join(
        store(duplicate_ids).rows, "doc_id", "left_anti"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.remove_contaminated(
        deduplicate_by_id(docs, *_METADATA_COLUMNS), benchmark
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each segment with its token `ids` and checksum."""
    return packing.pack(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        with discarding_intermediates() as retain:
            result = retain(store(stage(spark, docs, sf_dir)))
        if previous_result:
            previous_result.discard()
        docs, previous_result = result.rows, result
    return docs
