"""Ranking of accounts for analyst review."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from ledgerlens.operators.detectors.risk import DETECTORS
from ledgerlens.plans.frames import union_all


def compute_signal_strengths(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Sum the signal `strength` of the findings for each `detector` and flagged account."""
    signals = union_all(
        DETECTORS[name]
        .concerned(detector_findings)
        .select(lit(name), "account_id", DETECTORS[name].strength_column or lit(1))
        .toDF("detector", "account_id", "strength")
        for name, detector_findings in findings.items()
    )
    return signals.groupBy("detector", "account_id").agg(
        F.sum("strength").alias("strength")
    )


def top_accounts_per_detector(
    account_strengths: DataFrame, limit: int = 50
) -> DataFrame:
    """Return each detector's top `limit` accounts by positive `strength`, ranked in `position`.

    Spark applies the limit in each task before shuffling by detector.
    """
    rank_window = Window.partitionBy("detector").orderBy(desc("strength"), "account_id")
    return (
        account_strengths.filter(col("strength") > 0)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .select("detector", col("position").cast("bigint"), "account_id", "strength")
    )
