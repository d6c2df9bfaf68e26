"""Entry points that run the network analyses on a ledger stored in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ledgerlens.operators.network import (
    attempts,
    exposure,
    funding,
    groups,
    taint,
    tracing,
)
from ledgerlens.sources.tables import open_ledger, open_transfers


def laundering_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of accounts connected by illicit transfers."""
    return groups.find_laundering_rings(open_transfers(spark, folder))


def circular_flow_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find strongly connected groups of accounts in each calendar week."""
    return groups.find_circular_flow_groups(open_transfers(spark, folder))


def account_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect account communities and count the implicated accounts in each."""
    return groups.detect_communities(open_transfers(spark, folder))


def trace_illicit_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Find downstream transfers that may have carried illicit funds."""
    return tracing.trace_illicit_funds(open_transfers(spark, folder))


def distance_to_illicit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's distance to the nearest implicated account."""
    return tracing.distance_to_illicit(open_ledger(spark, folder))


def propagate_illicit_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score each account's exposure to implicated accounts using personalized PageRank."""
    return exposure.compute_illicit_exposure(open_transfers(spark, folder))


def tainted_balance_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each account's funds that originates from illicit transfers."""
    return taint.compute_tainted_balances(open_transfers(spark, folder))


def group_transfers_into_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Group flagged transfers into laundering attempts and classify each attempt's pattern."""
    return attempts.rebuild_attempts(open_ledger(spark, folder))


def match_source_of_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Match each payment to the earlier receipts that funded it, in FIFO order."""
    return funding.match_payments_to_receipts(open_transfers(spark, folder))
