"""Repair a ledger by deduplicating transfers and restoring referential integrity.

All changes are first planned and written to a write-ahead log. The log is then applied to each
table under one label, transfers last, so the next run can detect and finish an interrupted repair.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat_ws, explode, lit, when

from ledgerlens.model import NORMAL_PATTERN_ID, SCHEMAS, Ledger
from ledgerlens.operators.flows import explode_legs
from ledgerlens.operators.quality.checks import (
    count_key_violations,
    find_duplicate_transfers,
)
from ledgerlens.plans.frames import union_all
from ledgerlens.plans.scratch import ScratchTable, discarding_intermediates, materialize
from ledgerlens.plans.skew import skew_aware_join
from ledgerlens.sources.batches import BatchTable
from ledgerlens.sources.ledger_store import LedgerStore

_LOG_SCHEMA = "action string, row_key string, new_value string"


@discarding_intermediates()
def repair(store: LedgerStore) -> DataFrame:
    """Repair the ledger, validate its key constraints and return the full repair log.

    Later duplicates of a transfer are dropped and their links are repointed to the original.
    Unknown labels are cleared, orphaned links are dropped, and missing accounts and banks are
    inserted. The pre-repair rows are quarantined in `repairs/transfers` and
    `repairs/transfer_patterns` under the ledger's folder.
    """
    repair_log = BatchTable(store.spark, f"{store.folder}/repairs/log", _LOG_SCHEMA)
    for label in repair_log.labels()[-1:]:
        _apply_repairs(store, repair_log.read_batch(label), label)
    changes = ScratchTable(plan_repairs(store.snapshot()))
    if changes.count:
        label = f"repair-{uuid.uuid4().hex}"
        repair_log.commit(label, changes.rows)
        _apply_repairs(store, repair_log.read_batch(label), label)
    if (
        failed_checks := count_key_violations(store.snapshot())
        .filter("violations > 0")
        .collect()
    ):
        raise ValueError(
            f"keys that a repair can't mend: {[row.check_name for row in failed_checks]}"
        )
    return repair_log.read()


def plan_repairs(ledger: Ledger) -> DataFrame:
    """Return one row per planned change, with its `action`, `row_key` and optional `new_value`."""
    transfers_df = ledger.transfers
    null_value = lit(None)
    patterns_df = ledger.laundering_patterns.select(
        "pattern_id", lit(True).alias("has_pattern")
    )
    duplicates_df = materialize(
        find_duplicate_transfers(transfers_df).select("transaction_id", "original_id")
    )
    labelled_df = transfers_df.filter(col("pattern_id") != NORMAL_PATTERN_ID)
    mislabelled_df = skew_aware_join(
        labelled_df, patterns_df, ["pattern_id"], "left_anti"
    )
    transfer_ids_df = transfers_df.select(
        "transaction_id", lit(True).alias("has_transfer")
    )
    is_orphaned = col("has_pattern").isNull() | col("has_transfer").isNull()
    invalid_links_df = materialize(
        skew_aware_join(
            ledger.transfer_patterns.distinct(), patterns_df, ["pattern_id"], "left"
        )
        .join(transfer_ids_df, "transaction_id", "left")
        .join(duplicates_df, "transaction_id", "left")
        .filter(is_orphaned | col("original_id").isNotNull())
    )
    account_banks_df = materialize(
        explode_legs(transfers_df).select("account_id", "bank").distinct()
    )
    accounts_df = account_banks_df.groupBy("account_id").agg(
        F.min("bank").alias("home")
    )
    transfer_banks_df = transfers_df.select(
        explode(array("source_bank", "dest_bank")).alias("bank_id")
    )
    banks_df = (
        transfer_banks_df.union(ledger.bank_accounts.select("bank_id"))
        .dropna()
        .distinct()
    )

    def anti_join_with_key(
        left_df: DataFrame, right_df: DataFrame, join_key: str
    ) -> tuple[DataFrame, Column]:
        return left_df.join(right_df, join_key, "left_anti"), col(join_key)

    changes = {
        "drop_copy": (duplicates_df, col("transaction_id"), col("original_id")),
        "clear_label": (
            *anti_join_with_key(mislabelled_df, duplicates_df, "transaction_id"),
            null_value,
        ),
        "drop_link": (invalid_links_df.filter(is_orphaned), _link_key(), null_value),
        "move_link": (
            invalid_links_df.filter(~is_orphaned),
            _link_key(),
            col("original_id"),
        ),
        "add_account": (
            *anti_join_with_key(accounts_df, ledger.bank_accounts, "account_id"),
            col("home"),
        ),
        "add_bank": (
            *anti_join_with_key(banks_df, ledger.banks, "bank_id"),
            null_value,
        ),
    }
    return union_all(
        df.select(
            lit(action).alias("action"),
            key.cast("string").alias("row_key"),
            value.cast("string").alias("new_value"),
        )
        for action, (df, key, value) in changes.items()
    )


def _link_key() -> Column:
    return concat_ws(">", "transaction_id", "pattern_id")


def _apply_repairs(store: LedgerStore, log_df: DataFrame, label: str) -> None:
    if store.transfers.has(label):
        return
    action = col("action")
    null_value = lit(None)
    links_table = store.tables["transfer_patterns"]

    def join_changes(df: DataFrame, key: Column, *actions: str) -> DataFrame:
        changes_df = log_df.filter(action.isin(*actions))
        return df.withColumn("row_key", key.cast("string")).join(
            changes_df, "row_key", "left"
        )

    def join_transfer_changes(transfers_df: DataFrame) -> DataFrame:
        return join_changes(
            transfers_df, col("transaction_id"), "drop_copy", "clear_label"
        )

    def quarantine_rows(table_name: str, df: DataFrame) -> DataFrame:
        schema = f"{SCHEMAS[table_name]}, action string"
        table = BatchTable(store.spark, f"{store.folder}/repairs/{table_name}", schema)
        table.commit(label, df.filter(action.isNotNull()))
        return table.read_batch(label)

    def repair_transfers(transfers_df: DataFrame) -> DataFrame:
        deduplicated_df = join_transfer_changes(transfers_df).filter(
            ~action.eqNullSafe("drop_copy")
        )
        return deduplicated_df.withColumn(
            "pattern_id", when(action.isNull(), col("pattern_id"))
        )

    new_bank_columns = {
        "bank_id": col("row_key"),
        "bank_name": null_value,
        "country": null_value,
    }
    store.tables["banks"].commit(
        label, log_df.filter(action == "add_bank").withColumns(new_bank_columns)
    )
    new_accounts_df = log_df.filter(action == "add_account").toDF(
        "action", "account_id", "bank_id"
    )
    store.tables["bank_accounts"].commit(
        label, new_accounts_df.withColumn("account_type", null_value)
    )

    links_df = join_changes(links_table.read(), _link_key(), "drop_link", "move_link")
    quarantine_rows("transfer_patterns", links_df)
    target_id = coalesce(col("new_value").cast("bigint"), "transaction_id").alias(
        "transaction_id"
    )
    repaired_links_df = (
        links_df.filter(~action.eqNullSafe("drop_link"))
        .select(target_id, "pattern_id")
        .distinct()
    )
    links_table.commit(label, repaired_links_df, replacing=links_table.batches())

    affected_df = quarantine_rows(
        "transfers", join_transfer_changes(store.transfers.read())
    )
    store.transfers.rewrite_days(
        label, store.transfers.complete(affected_df), repair_transfers
    )
