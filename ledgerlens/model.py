"""The ledger data model: tables, schemas and reference values."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame

NORMAL_PATTERN_ID = 10

# Maps each laundering pattern to its label code.
PATTERN_IDS = {
    "FAN-IN": 11,
    "FAN-OUT": 12,
    "GATHER-SCATTER": 13,
    "SCATTER-GATHER": 14,
    "RANDOM": 15,
    "STACK": 16,
    "BIPARTITE": 17,
    "CYCLE": 18,
}
FIRST_PATTERN_ID = min(PATTERN_IDS.values())
LAST_PATTERN_ID = max(PATTERN_IDS.values())

# Placeholder attributes for banks and accounts, since the source data only contains their ids.
BANK_NAMES = (
    "Chase",
    "Barclays",
    "Deutsche",
    "HSBC",
    "Citi",
    "Bank of America",
    "Mizuho",
    "Goldman Sachs",
)
COUNTRIES = (
    "USA",
    "France",
    "UK",
    "Germany",
    "Russia",
    "China",
    "Saudi Arabia",
    "Japan",
)
ACCOUNT_TYPES = ("Individual", "Corporate", "Government")

# Default training cutoff: models and baseline rates are fitted on transfers before this date.
HISTORY_END = date(2022, 9, 1)

AMOUNT_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(38,2)"

# All transfer columns except the id and the label.
TRANSFER_VALUE_COLUMNS = (
    "txn_time",
    "form_of_payment",
    "source_account",
    "source_bank",
    "dest_account",
    "dest_bank",
    "amount_sent",
    "currency_sent",
    "amount_received",
    "currency_received",
)

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "banks": "bank_id string, bank_name string, country string",
    "bank_accounts": "account_id string, account_type string, bank_id string",
    "laundering_patterns": "pattern_id bigint, pattern_name string",
    "transfers": (
        "transaction_id bigint, txn_time timestamp_ntz, form_of_payment string, "
        "source_account string, source_bank string, dest_account string, dest_bank string, "
        f"amount_sent {AMOUNT_TYPE}, currency_sent string, "
        f"amount_received {AMOUNT_TYPE}, currency_received string, pattern_id bigint"
    ),
    "transfer_patterns": "transaction_id bigint, pattern_id bigint",
    "transfer_lines": LINE_SCHEMA,
    "pattern_lines": LINE_SCHEMA,
}

PRIMARY_KEYS = {
    "banks": ("bank_id",),
    "bank_accounts": ("account_id",),
    "laundering_patterns": ("pattern_id",),
    "transfers": ("transaction_id",),
    "transfer_patterns": ("transaction_id", "pattern_id"),
}


class Ledger:
    """The five tables of a ledger, each loaded lazily on first access.

    Only primary keys are assumed to be valid. Any other column may be null, and referential
    integrity is not guaranteed.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Ledger:
        """Create a ledger from the given DataFrames. Unused tables can be omitted."""
        return cls(tables.__getitem__)

    def replace(self, **tables: DataFrame) -> Ledger:
        """Return a copy of this ledger with the given tables replaced."""
        return Ledger(lambda name: tables[name] if name in tables else self.table(name))

    @property
    def transfers(self) -> DataFrame:
        return self.table("transfers")

    @property
    def bank_accounts(self) -> DataFrame:
        return self.table("bank_accounts")

    @property
    def banks(self) -> DataFrame:
        return self.table("banks")

    @property
    def laundering_patterns(self) -> DataFrame:
        return self.table("laundering_patterns")

    @property
    def transfer_patterns(self) -> DataFrame:
        return self.table("transfer_patterns")
