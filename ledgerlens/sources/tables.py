"""Readers for a directory of ledger tables. Schemas are always explicit, never inferred."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.model import SCHEMAS, Ledger
from ledgerlens.sources.folders import Folder
from ledgerlens.sources.ledger_store import LedgerStore


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def open_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Open a ledger written by the loader, or a directory with one `<table>.parquet` per table."""
    if Folder(spark, f"{folder}/transfers").exists():
        return LedgerStore(spark, folder).snapshot()
    return Ledger(partial(read_table, spark, folder))


def open_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfers table of the ledger in `folder`."""
    return open_ledger(spark, folder).transfers
