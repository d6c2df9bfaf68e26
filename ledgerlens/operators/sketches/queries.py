"""Entry points that run the approximate queries on a stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.sketches import estimates
from ledgerlens.sources.tables import open_ledger, open_transfers


def approx_launderer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active and implicated accounts per country and period."""
    return estimates.estimate_launderer_counts(open_ledger(spark, folder))


def approx_fx_rate_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and the 5th and 95th percentiles of each currency pair's rate."""
    return estimates.estimate_fx_rate_bands(open_transfers(spark, folder))


def approx_large_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximately the largest 1% of transfers per currency and form of payment."""
    return estimates.find_large_transfers(open_transfers(spark, folder))


def approx_busiest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy-hitter accounts with their estimated transfer counts."""
    return estimates.find_heavy_hitter_accounts(open_transfers(spark, folder))
