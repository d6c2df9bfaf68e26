"""Detector evaluation, using the accounts implicated by labels as ground truth."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, try_divide

from ledgerlens.functions.labels import is_illicit
from ledgerlens.model import Ledger
from ledgerlens.operators.detectors import fans
from ledgerlens.operators.detectors.risk import ACCOUNT, DETECTORS
from ledgerlens.operators.flows import get_implicated_accounts, explode_legs
from ledgerlens.plans.frames import explode_structs, make_struct, union_all
from ledgerlens.plans.sizing import join_with_sized_partitions

_FAN_DETECTORS = {"fan_out": fans.fan_out, "smurfing": fans.smurfing}


def add_implicated_flag(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add an `is_implicated` column to a DataFrame that has an `account_id` column."""
    implicated = get_implicated_accounts(transfers).withColumn(
        "is_implicated", lit(True)
    )
    # The left side sets the partition count, so it scales with the ledger, not the narrow id rows.
    joined = join_with_sized_partitions(implicated, accounts, ACCOUNT, "right")
    return joined.select(*accounts.columns, "is_implicated").fillna(
        False, subset="is_implicated"
    )


def backtest(
    scores: DataFrame, transfers: DataFrame, thresholds: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Compute precision and recall for each flag in `scores` and each risk score threshold."""
    signals = {name: col(name) == 1 for name in DETECTORS}
    signals |= {
        f"score_{threshold}": col("risk_score") >= threshold for threshold in thresholds
    }
    is_implicated = col("is_implicated")
    true_positives = col("true_positives")
    confusion_counts = [
        make_struct(
            signal_name=lit(name),
            true_positives=count_if(is_flagged & is_implicated),
            false_positives=count_if(is_flagged & ~is_implicated),
            false_negatives=count_if(~is_flagged & is_implicated),
        )
        for name, is_flagged in signals.items()
    ]
    return (
        add_implicated_flag(scores, transfers)
        .agg(explode_structs(*confusion_counts))
        .withColumn(
            "precision_rate",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "recall_rate",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


def coverage_by_pattern(ledger: Ledger, scores: DataFrame) -> DataFrame:
    """Compute recall over each pattern's scored accounts, per detector and for 'any' detector.

    This exposes patterns that no detector covers well, which overall recall would hide.
    """
    flags = {name: col(name) for name in DETECTORS} | {"any": greatest(*DETECTORS)}
    detector_counts = [
        make_struct(
            detector=lit(name), accounts=count("*"), flagged_accounts=F.sum(flag)
        )
        for name, flag in flags.items()
    ]
    pattern_accounts = explode_legs(ledger.transfers.filter(is_illicit())).select(
        "pattern_id", "account_id"
    )
    recall_by_pattern = (
        join_with_sized_partitions(
            pattern_accounts.distinct(), scores, ACCOUNT, "inner"
        )
        .groupBy("pattern_id")
        .agg(explode_structs(*detector_counts))
        .withColumn("recall_rate", col("flagged_accounts") / col("accounts"))
    )
    return ledger.laundering_patterns.join(recall_by_pattern, "pattern_id", "right")


def fan_threshold_grid(
    transfers: DataFrame,
    window_hours: Sequence[int] = (6, 24, 72),
    thresholds: Sequence[int] = (4, 8, 16),
) -> DataFrame:
    """Count flagged accounts and true positives for fan-out and smurfing per window and threshold.

    Each detector runs once per window, at the lowest threshold. Results for higher thresholds are
    derived by filtering its peak counterparty counts.
    """
    runs = list(product(_FAN_DETECTORS, window_hours))
    peaks = union_all(
        _FAN_DETECTORS[name](transfers, hours, min(thresholds)).withColumn(
            "run", lit(run_id)
        )
        for run_id, (name, hours) in enumerate(runs)
    )

    def build_metrics(run_id: int, threshold: int) -> Column:
        name, hours = runs[run_id]
        is_flagged = (col("run") == run_id) & (col("peak_counterparties") >= threshold)
        return make_struct(
            detector=lit(name),
            span_hours=lit(hours),
            min_counterparties=lit(threshold),
            flagged_accounts=count_if(is_flagged),
            flagged_implicated=count_if(is_flagged & col("is_implicated")),
        )

    grid_metrics = [
        build_metrics(run_id, threshold)
        for run_id in range(len(runs))
        for threshold in thresholds
    ]
    return add_implicated_flag(peaks, transfers).agg(explode_structs(*grid_metrics))
