"""Entry points that run each job end to end on a directory of tables without modifying it.

Archived lines are first restored to their original text files. Ledgers and results are written to
new directories under the shared checkpoint directory. Each job's output is read back and returned.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerlens.jobs import (
    archiving,
    compaction,
    publishing,
    relabelling,
    repairing,
)
from ledgerlens.model import PRIMARY_KEYS, TRANSFER_VALUE_COLUMNS, Ledger
from ledgerlens.operators import search
from ledgerlens.operators.casework import grouping
from ledgerlens.operators.ingest import lines
from ledgerlens.operators.ingest.archive import (
    read_archived_lines,
    read_archived_members,
    restored_delivery,
)
from ledgerlens.operators.network.attempts import rebuild_attempts
from ledgerlens.operators.reports.standard import VOLUME_FIRST_DAY, VOLUME_LAST_DAY
from ledgerlens.operators.views.role_reports import ACTIVITY_ACCOUNTS
from ledgerlens.plans.frames import run_concurrently, union_all
from ledgerlens.plans.scratch import new_scratch_path
from ledgerlens.sources.ledger_store import LedgerStore
from ledgerlens.sources.tables import open_ledger

logger = logging.getLogger(__name__)

_LOADED_TABLES = ("banks", "bank_accounts", "laundering_patterns", "transfers")
_NUM_SMALL_BATCHES = 16
_CLOSING_DAYS = (date(2022, 8, 1), date(2022, 9, 1))


def _create_store(spark: SparkSession, folder: str, *copied: str) -> LedgerStore:
    """Create a ledger store seeded with the tables named in `copied`, read from `folder`."""
    store = LedgerStore(spark, new_scratch_path(spark, "ledger"))
    if copied:
        store.import_tables(open_ledger(spark, folder), *copied)
    return store


def _prepare_store_and_files(
    spark: SparkSession, folder: str, *copied: str
) -> tuple[LedgerStore, str]:
    """Return a store from `_create_store` and the directory of transfer files to load into it."""
    results = run_concurrently(
        spark,
        {
            "store": partial(_create_store, spark, folder, *copied),
            "files": partial(restored_delivery, spark, folder, "transfer_lines"),
        },
    )
    return results["store"], results["files"]


def relabel_from_links(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel a copy of the ledger from its pattern links and return the changed labels."""
    table_names = ("transfers", "transfer_patterns", "laundering_patterns")
    return relabelling.relabel(_create_store(spark, folder, *table_names))


def store_ledger_for_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Store the transfers for fast lookups and run one lookup of each type on the stored copy."""
    transfers = _create_store(spark, folder, "transfers").snapshot().transfers
    account_id = ACTIVITY_ACCOUNTS[0]
    lookup_results = {
        "time": search.filter_between_days(
            transfers, VOLUME_FIRST_DAY, VOLUME_LAST_DAY
        ),
        "source": search.filter_by_sender(transfers, account_id),
        "dest": search.filter_by_recipient(transfers, account_id),
        "amount": search.filter_by_amount(transfers, at_least=9_000, below=10_000),
    }
    output_cols = [
        "txn_time",
        "source_account",
        "dest_account",
        "amount_sent",
        "currency_sent",
    ]
    return union_all(
        df.select(lit(name).alias("lookup"), "transaction_id", *output_cols)
        for name, df in lookup_results.items()
    )


def run_analysis_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ten standard reports and return a summary of their rows."""
    published_reports = publishing.publish_reports(
        open_ledger(spark, folder), new_scratch_path(spark, "reports")
    )
    return publishing.summarize_reports(published_reports)


def run_role_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three role views and their reports, and union the reports on common columns."""
    ledger = open_ledger(spark, folder)
    output_folder = new_scratch_path(spark, "role-reports")
    common_cols = [
        "position",
        "transaction_id",
        "txn_time",
        "amount_sent",
        "currency_sent",
    ]
    return union_all(
        df.select(
            lit(role).alias("role"),
            *common_cols,
            col("your_bank" if role == "customer" else "source_bank_name").alias(
                "bank_name"
            ),
        )
        for role, df in publishing.publish_role_reports(ledger, output_folder).items()
    )


def run_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the findings of all ten detectors and return the analysts' work list."""
    return publishing.publish_findings(
        open_ledger(spark, folder), new_scratch_path(spark, "findings")
    )


def _build_id_range_filters(boundaries: Iterable[int]) -> list[Column]:
    """Build filters that partition all transfers by ID, starting a new range at each boundary."""
    id_col, boundaries = col("transaction_id"), sorted(boundaries)
    if not boundaries:
        return [lit(True)]
    bounded_filters = [
        (id_col >= start) & (id_col < end) for start, end in pairwise(boundaries)
    ]
    return [
        id_col.isNull() | (id_col < boundaries[0]),
        *bounded_filters,
        id_col >= boundaries[-1],
    ]


def repair_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a copy of the ledger and return the change log."""
    return repairing.repair(_create_store(spark, folder, *PRIMARY_KEYS))


def archive_closed_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Close July, then August, in a copy of the ledger and return opening and current balances."""
    store = _create_store(spark, folder, "transfers", "transfer_patterns")
    archive_folder = new_scratch_path(spark, "archive")
    for cutoff_date in _CLOSING_DAYS:
        archiving.close_period(store, archive_folder, cutoff_date)
    return archiving.balances(store)
