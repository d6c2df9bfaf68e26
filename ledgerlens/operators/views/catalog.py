"""The ledger for people who write SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlens.model import Ledger
from ledgerlens.operators.views.roles import VIEWS

# The names by which SQL users know the tables.
SQL_TABLES = {
    "BANK": "banks",
    "LAUNDERING_PATTERN": "laundering_patterns",
    "BANK_ACCOUNT": "bank_accounts",
    "FINANCIAL_TRANSACTION": "transfers",
    "TRANSACTION_PATTERN": "transfer_patterns",
}

# Short column names that existing SQL uses. They are offered beside the full ones.
SQL_ALIASES = {"timestamp": "txn_time", "name": "bank_name", "type": "account_type"}


def publish(ledger: Ledger, names: Iterable[str] = (*SQL_TABLES, *VIEWS)) -> None:
    """Register tables and role views as temporary views of the ledger's session."""
    for name in names:
        frame = VIEWS[name](ledger) if name in VIEWS else ledger.table(SQL_TABLES[name])
        _with_aliases(frame).createOrReplaceTempView(name)


def _with_aliases(frame: DataFrame) -> DataFrame:
    present = {
        short: col(full) for short, full in SQL_ALIASES.items() if full in frame.columns
    }
    return frame.withColumns(present)
