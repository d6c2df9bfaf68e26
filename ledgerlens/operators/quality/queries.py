"""Entry points that run the data quality checks on a stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.quality import checks, profile
from ledgerlens.sources.tables import open_ledger, open_transfers


def check_ledger_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each primary and foreign key constraint."""
    return checks.count_key_violations(open_ledger(spark, folder))


def find_repeated_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate transfers."""
    return checks.find_duplicate_transfers(open_transfers(spark, folder))


def find_foreign_bank_use(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts used at a bank other than their home bank."""
    return checks.find_foreign_bank_usage(open_ledger(spark, folder))


def profile_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every ledger column for nulls, skew, and case or whitespace variants."""
    return profile.profile_columns(open_ledger(spark, folder))
