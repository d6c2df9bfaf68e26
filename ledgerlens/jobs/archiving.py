"""Period close: archive a period's transfers and carry their balances forward.

Each close uses the same commit label in every table. Transfers are committed to the archive first
and deleted from the live ledger last, so the next run can detect and complete an interrupted close.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ledgerlens.functions.transfers import total
from ledgerlens.operators.flows import explode_legs
from ledgerlens.operators.search import filter_before_day
from ledgerlens.plans.frames import union_all
from ledgerlens.sources.ledger_store import LedgerStore

_BALANCE_KEY = ["account_id", "currency"]


def close_period(store: LedgerStore, archive_folder: str, cutoff_date: date) -> None:
    """Archive transfers dated before `cutoff_date`, along with their pattern links.

    Transfers with a null timestamp stay in the live ledger. An archive directory must not be
    shared between ledgers.
    """
    archive = LedgerStore(store.spark, archive_folder)
    archive.create()
    for label in archive.transfers.labels()[-1:]:
        _complete_archival(store, archive, label)
    to_archive_df = filter_before_day(store.transfers.read(), cutoff_date)
    if not to_archive_df.isEmpty():
        label = f"closed-{cutoff_date}-{uuid.uuid4().hex}"
        archive.transfers.commit(label, to_archive_df)
        _complete_archival(store, archive, label)


def balances(store: LedgerStore) -> DataFrame:
    """Return opening and current (opening plus live transfers) balances per account and currency."""
    opening_df = store.opening_balances.read().toDF(
        *_BALANCE_KEY, "archived_sides", "opening"
    )
    return (
        union_all([opening_df, _to_signed_entries(store.transfers.read())])
        .groupBy(*_BALANCE_KEY)
        .agg(
            coalesce(F.sum("archived_sides"), lit(0)).alias("archived_sides"),
            count("sides").alias("live_sides"),
            total("opening").alias("opening_balance"),
            total(coalesce("opening", "balance")).alias("current_balance"),
        )
    )


def _complete_archival(store: LedgerStore, archive: LedgerStore, label: str) -> None:
    if store.transfers.has(label):
        return
    archived_df = archive.transfers.read_batch(label)
    links_table = store.tables["transfer_patterns"]
    archived_ids = archived_df.select("transaction_id")

    def exclude_archived(df: DataFrame) -> DataFrame:
        return df.join(archived_ids, "transaction_id", "left_anti")

    archive.tables["transfer_patterns"].commit(
        label, links_table.read().join(archived_ids, "transaction_id")
    )
    balance_deltas = _aggregate_balances(_to_signed_entries(archived_df))
    prior_balances = store.opening_balances.read().join(
        balance_deltas, _BALANCE_KEY, "left_semi"
    )
    store.opening_balances.upsert(
        label, _aggregate_balances(balance_deltas.unionByName(prior_balances))
    )
    links_table.commit(
        label, exclude_archived(links_table.read()), replacing=links_table.batches()
    )
    store.transfers.rewrite_days(label, archived_df, exclude_archived)


def _to_signed_entries(transfers: DataFrame) -> DataFrame:
    signed_amount = when(col("is_sent"), -col("amount")).otherwise(col("amount"))
    valid_legs = explode_legs(transfers).dropna(subset=["amount", "currency"])
    return valid_legs.select(
        *_BALANCE_KEY, lit(1).alias("sides"), signed_amount.alias("balance")
    )


def _aggregate_balances(df: DataFrame) -> DataFrame:
    agg_exprs = F.sum("sides").alias("sides"), total("balance").alias("balance")
    return df.groupBy(*_BALANCE_KEY).agg(*agg_exprs)
