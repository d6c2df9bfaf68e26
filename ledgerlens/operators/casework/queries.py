"""Detector evaluation and case file queries over a ledger directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.casework import case_files, evaluation
from ledgerlens.sources.tables import open_ledger, open_transfers


def tune_fan_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts and true positives for fan-out and smurfing over a grid of thresholds."""
    return evaluation.fan_threshold_grid(open_transfers(spark, folder))
