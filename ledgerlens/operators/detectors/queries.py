"""Queries that run the detectors with default thresholds on the ledger in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.detectors import (
    layering,
    long_cycles,
)
from ledgerlens.sources.tables import open_ledger, open_transfers


def detect_scatter_gather(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that pay another account through four or more intermediaries."""
    return layering.find_scatter_gather(open_transfers(spark, folder))


def detect_bipartite(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of senders that share three or more recipients on the same day."""
    return layering.find_bipartite_pairs(open_transfers(spark, folder))


def detect_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of accounts that share both senders and recipients in the same week."""
    return layering.find_stack_pairs(open_transfers(spark, folder))


def detect_long_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find transfers whose money can return to the sender within three days and eight hops."""
    return long_cycles.find_long_cycles(open_transfers(spark, folder))


def similar_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of senders whose recipient sets have a Jaccard similarity of at least 0.5."""
    return layering.find_similar_senders(open_transfers(spark, folder))
