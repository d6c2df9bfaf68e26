"""Queries that run each operator with default settings on a folder of tables.

Each query is called as `query(spark, folder)`. Texts, spans and token ids are reported as digests
to keep results small and easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from ledgerlens.llm import (
    context_mixing,
    decontamination,
    lines,
    packing,
    quality,
    simhash,
    substrings,
    toxicity,
    unigrams,
)
from ledgerlens.llm.corpus import assign_fold, deduplicate_by_id, read_table
from ledgerlens.llm.pii import candidates, model, redaction

TOXICITY_THRESHOLD = 0.3


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return removal statistics for each document."""
    return substrings.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that have at least 80% word overlap with an earlier line."""
    return lines.dedup_lines(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with context-mixing and unigram models, holding out 10% from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = assign_fold(10) == 0
    train_docs = docs.filter(~is_held_out)
    unigram_scores = unigrams.compute_unigram_scores(
        docs, train_docs
    ).withColumnRenamed("score", "base_score")
    mixing_scores = context_mixing.score(docs, context_mixing.train(train_docs))
    return unigram_scores.join(mixing_scores, "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for evaluation."""
    return toxicity.train(docs, labels.filter(~_is_toxicity_holdout()))


def _is_toxicity_holdout() -> Column:
    return assign_fold(4) == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it reaches the threshold."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = train_toxicity_model(docs, labels).score(docs)
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def summarize_pieces(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with a CRC32 checksum."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the location of each piece."""
    return summarize_pieces(packing.pack(read_table(spark, folder, "documents")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's certified cutoffs."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return quality.evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "tolerance",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    components = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the `is_certain` spans."""
    docs = read_table(spark, folder, "documents")
    spans = redaction.find_spans(docs, model.default_model(spark))
    is_certain = col("is_certain")
    counted_kinds = candidates.PII_KINDS[:4]

    def serialize_spans(condition: Column) -> Column:
        rank = array_position(lit(list(candidates.PII_KINDS)), col("kind"))
        entry = struct(
            rank, "start", "end", concat_ws(":", "kind", "start", "end").alias("as")
        )
        return array_join(sort_array(collect_list(when(condition, entry)))["as"], ",")

    per_doc = spans.groupBy("doc_id").agg(
        *(
            count_if(is_certain & (col("kind") == kind)).alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        serialize_spans(is_certain).alias("base_sha256"),
        serialize_spans(lit(True)).alias("spans"),
    )
    all_docs = deduplicate_by_id(docs).select("doc_id").join(per_doc, "doc_id", "left")
    return (
        all_docs.fillna(0)
        .fillna("")
        .withColumn("base_sha256", sha2("base_sha256", 256))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
