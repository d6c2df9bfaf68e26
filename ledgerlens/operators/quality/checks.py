"""Read-only data quality checks for a ledger. Violations are reported, never raised as errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from ledgerlens.functions.labels import is_illicit
from ledgerlens.model import (
    NORMAL_PATTERN_ID,
    PRIMARY_KEYS,
    TRANSFER_VALUE_COLUMNS,
    Ledger,
)
from ledgerlens.operators.flows import explode_legs
from ledgerlens.plans.frames import explode_structs, make_struct, union_all
from ledgerlens.plans.skew import skew_aware_join, with_group_totals

# Maps (referencing table, referenced table) to the foreign key columns.
FOREIGN_KEYS = {
    ("bank_accounts", "banks"): ("bank_id",),
    ("transfers", "banks"): ("source_bank", "dest_bank"),
    ("transfers", "bank_accounts"): ("source_account", "dest_account"),
    ("transfers", "laundering_patterns"): ("pattern_id",),
    ("transfer_patterns", "laundering_patterns"): ("pattern_id",),
    ("transfer_patterns", "transfers"): ("transaction_id",),
}


def count_key_violations(ledger: Ledger) -> DataFrame:
    """Count the rows that violate each primary and foreign key constraint.

    Null foreign keys are valid, as is a transfer's normal label, which has no pattern row.
    """
    primary_key_checks = [_check_primary_key(ledger, table) for table in PRIMARY_KEYS]
    foreign_key_checks = [
        _check_foreign_keys(ledger, *table_pair) for table_pair in FOREIGN_KEYS
    ]
    return union_all(primary_key_checks + foreign_key_checks)


def _rows(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def _check_primary_key(ledger: Ledger, table: str) -> DataFrame:
    row_count = _rows(lit(True))
    return (
        ledger.table(table)
        .groupBy(*PRIMARY_KEYS[table])
        .count()
        .agg(
            lit(table).alias("check_name"),
            lit("primary_key").alias("kind"),
            row_count.alias("rows_checked"),
            (row_count - count("*")).alias("violations"),
        )
    )


def _check_foreign_keys(ledger: Ledger, table: str, referenced_table: str) -> DataFrame:
    """Count orphaned foreign keys, aggregating before the join so a hot key is looked up once."""
    columns = FOREIGN_KEYS[table, referenced_table]
    valid_keys = (
        ledger.table(referenced_table)
        .select(*PRIMARY_KEYS[referenced_table])
        .toDF("key")
        .distinct()
    )
    value = col("value")
    is_orphan = value.isNotNull() & col("key").isNull()
    if (table, referenced_table) == ("transfers", "laundering_patterns"):
        is_orphan &= value != NORMAL_PATTERN_ID
    results = [
        make_struct(
            check_name=lit(f"{table}.{name}"),
            kind=lit("foreign_key"),
            rows_checked=_rows(col("column") == index),
            violations=_rows((col("column") == index) & is_orphan),
        )
        for index, name in enumerate(columns)
    ]
    return (
        ledger.table(table)
        .select(posexplode(array(*columns)).alias("column", "value"))
        .groupBy("column", "value")
        .count()
        .join(valid_keys, value == col("key"), "left")
        .agg(explode_structs(*results))
    )


def find_duplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Return duplicates on all ten value columns, treating the smallest id as the original."""
    grouped = with_group_totals(
        transfers.select("transaction_id", *TRANSFER_VALUE_COLUMNS),
        TRANSFER_VALUE_COLUMNS,
        original_id=F.min("transaction_id"),
        copies=count("*"),
    )
    return grouped.filter(col("transaction_id") != col("original_id")).select(
        "transaction_id",
        "original_id",
        "copies",
        "txn_time",
        "amount_sent",
        "currency_sent",
    )


def find_foreign_bank_usage(ledger: Ledger) -> DataFrame:
    """Return accounts used at a bank other than their home bank, one row per account and bank.

    Accounts are keyed by id alone, so each row is either a data error or an id collision between
    customers of different banks, which every report and detector treats as a single account.
    """
    bank_usage = (
        explode_legs(ledger.transfers)
        .groupBy("account_id", col("bank").alias("used_bank"))
        .agg(
            count("*").alias("use_count"),
            count_if(is_illicit()).alias("illicit_count"),
            F.min("txn_time").alias("first_time"),
            F.max("txn_time").alias("last_time"),
        )
    )
    home_banks = ledger.bank_accounts.select(
        "account_id", col("bank_id").alias("home_bank")
    )
    return home_banks.join(bank_usage, "account_id").filter(
        col("used_bank") != col("home_bank")
    )


def find_stale_labels(ledger: Ledger) -> DataFrame:
    """Return transfers whose label differs from the smallest known pattern id linked to them."""
    known_patterns = ledger.laundering_patterns.select("pattern_id")
    expected_labels = (
        skew_aware_join(
            ledger.transfer_patterns, known_patterns, ["pattern_id"], "left_semi"
        )
        .groupBy("transaction_id")
        .agg(F.min("pattern_id").alias("new_pattern_id"))
    )
    stored_labels = ledger.transfers.select(
        "transaction_id", col("pattern_id").alias("old_pattern_id")
    )
    is_current = col("old_pattern_id").eqNullSafe(col("new_pattern_id"))
    return stored_labels.join(expected_labels, "transaction_id").filter(~is_current)
