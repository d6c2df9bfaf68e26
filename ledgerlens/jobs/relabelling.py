"""Reconcile the labels of stored transfers with their pattern links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from ledgerlens.operators.quality.checks import find_stale_labels
from ledgerlens.plans.scratch import ScratchTable
from ledgerlens.sources.ledger_store import LedgerStore


def relabel(store: LedgerStore) -> DataFrame:
    """Update all stale labels in one commit, and return the previous and newly stored labels.

    Days containing a stale label are rewritten (copy-on-write), so later reads remain plain scans.
    Stale labels are recomputed on every run, which makes the job idempotent.
    """
    stale_labels = ScratchTable(find_stale_labels(store.snapshot()))

    def apply_new_labels(transfers_df: DataFrame) -> DataFrame:
        joined_df = transfers_df.join(stale_labels.rows, "transaction_id", "left")
        return joined_df.withColumn(
            "pattern_id", coalesce("new_pattern_id", "pattern_id")
        )

    if stale_labels.count:
        affected_df = store.transfers.read().join(
            stale_labels.rows, "transaction_id", "left_semi"
        )
        store.transfers.rewrite_days(
            f"relabel-{uuid.uuid4().hex}", affected_df, apply_new_labels
        )
    stored_labels_df = store.snapshot().transfers.select(
        "transaction_id", col("pattern_id").alias("new_pattern_id")
    )
    return stale_labels.rows.drop("new_pattern_id").join(
        stored_labels_df, "transaction_id"
    )
