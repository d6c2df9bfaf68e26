"""Evaluation of reconstructed laundering attempts against the ground truth in pattern files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, struct

from ledgerlens.model import TRANSFER_VALUE_COLUMNS
from ledgerlens.plans.scratch import materialize
from ledgerlens.plans.skew import skew_aware_join, with_group_totals

_BLOCK_KEY = ["file_name", "begin_line_no"]


def compare_attempts(
    transfers: DataFrame, reconstructed: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the true attempt, reconstructed attempt and overlap sizes for each listed transfer.

    The true attempt is the first block of `members` that lists the transfer. Sizes only count
    listed transfers. A transfer missing from `reconstructed` is treated as a singleton attempt.
    """
    first_block = members.groupBy(*TRANSFER_VALUE_COLUMNS).agg(
        F.min(struct(*_BLOCK_KEY)).alias("block")
    )
    assignments = (
        skew_aware_join(transfers, materialize(first_block), TRANSFER_VALUE_COLUMNS)
        .select("transaction_id", "block.*")
        .join(
            reconstructed.select("transaction_id", "attempt_id"),
            "transaction_id",
            "left",
        )
        .withColumn("attempt_id", coalesce("attempt_id", "transaction_id"))
    )
    row_count = count("*")
    for group_keys, aggregations in [
        (_BLOCK_KEY, {"true_size": row_count}),
        (
            ["attempt_id"],
            {"found_id": F.min("transaction_id"), "found_size": row_count},
        ),
        ([*_BLOCK_KEY, "attempt_id"], {"shared_size": row_count}),
    ]:
        assignments = with_group_totals(
            materialize(assignments), group_keys, **aggregations
        )
    size_cols = ["true_size", "found_size", "shared_size"]
    return materialize(
        assignments.select("transaction_id", *_BLOCK_KEY, "found_id", *size_cols)
    )


def compute_bcubed_metrics(comparison: DataFrame) -> DataFrame:
    """Return one row with the B-cubed `precision` and `recall` (Bagga and Baldwin, 1998)."""
    overlap_size = col("shared_size")
    return comparison.agg(
        avg(overlap_size / col("found_size")).alias("precision"),
        avg(overlap_size / col("true_size")).alias("recall"),
    )
