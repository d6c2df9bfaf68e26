"""Detect PII spans in documents and mask them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    desc,
    encode,
    format_string,
    length,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from ledgerlens.llm.corpus import let, deduplicate_by_id, store
from ledgerlens.llm.pii.candidates import generate_candidates
from ledgerlens.llm.pii.model import SpanModel


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return one row per span: `doc_id`, `kind`, `start`, `end`, `is_certain` and `probability`.

    Spans that match a strict pattern and pass its validation (`is_certain`) are always kept. Other
    candidates are kept if they reach their threshold and are not contained in another span; among
    those with identical offsets, the most probable is kept. Spans may partially overlap. Empty or
    null texts produce no spans.
    """
    is_certain = col("is_certain")
    probability = when(is_certain, 1.0).otherwise(model.probability())
    scored = store(generate_candidates(deduplicate_by_id(docs))).rows.withColumn(
        "probability", probability
    )
    span_order = ["start", *map(desc, ("end", "is_certain", "probability")), "kind"]
    return (
        scored.drop("features")
        .filter(is_certain | (col("probability") >= model.threshold()))
        .withColumn("covered_until", _max_preceding_end(*span_order))
        .filter(is_certain | (col("end") > col("covered_until")))
        .drop("covered_until")
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace the spans in each document's `text` with a mask for their kind, such as `[EMAIL]`.

    Partially overlapping spans each produce their own mask. A null text stays null.
    """
    span_order = ["start", desc("end"), "kind"]
    span_struct = struct("start", "end", "kind", "covered_until")
    spans_by_doc = (
        spans.withColumn("covered_until", _max_preceding_end(*span_order))
        .filter(col("end") > col("covered_until"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(span_struct)).alias("cuts"),
            F.max("end").alias("last_end"),
        )
    )

    def apply_masks(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_byte = (4 * start + 1).cast("int")
            n_bytes = (4 * (end - start)).cast("int")
            return decode(concat(bom, utf32_text.substr(first_byte, n_bytes)), "UTF-32")

        def mask_with_prefix(span: Column) -> Column:
            mask = format_string("[%s]", upper(span["kind"]))
            return concat(slice_text(span["covered_until"], span["start"]), mask)

        bom = lit("﻿".encode("utf-32-be"))
        suffix = slice_text(col("last_end"), length("text"))
        return concat(array_join(transform("cuts", mask_with_prefix), ""), suffix)

    # UTF-32 is fixed-width, so a substring is located by byte offset without scanning the text.
    redacted_text = when(
        col("cuts").isNotNull(), let(encode("text", "UTF-32"), apply_masks)
    )
    joined = deduplicate_by_id(docs).join(spans_by_doc, "doc_id", "left")
    return joined.select("doc_id", coalesce(redacted_text, "text").alias("text"))


def _max_preceding_end(*order_by: Column | str) -> Column:
    """Return the maximum `end` of a document's preceding spans in the given order, or 0 if none."""
    doc_window = Window.partitionBy("doc_id").orderBy(*order_by)
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.max("end").over(preceding_rows), lit(0))
