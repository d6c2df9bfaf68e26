"""Tests for compacting, repairing and archiving a stored ledger, including failure recovery."""

from datetime import date
from pathlib import Path

import pytest

from ledgerlens import LedgerStore, open_ledger
from ledgerlens.jobs import archiving, compaction, duckdb_sql, queries, repairing
from ledgerlens.plans.scratch import new_scratch_path
from tests.support import (
    AWKWARD,
    SUPPLIED,
    assert_rows_equal,
    parametrize_ledgers,
    collect_rows,
    make_transfer,
)


def make_failing_store(store: LedgerStore) -> LedgerStore:
    """Return a store for the same ledger that fails after writing transfers but before publishing them."""

    def fail():
        raise OSError("machine lost")

    failing_store = LedgerStore(store.spark, store.folder)
    original_commit = failing_store.transfers.commit
    failing_store.transfers.commit = lambda *args, **kwargs: original_commit(
        *args, check=fail, **kwargs
    )
    return failing_store


def copy_store(spark, folder: str) -> LedgerStore:
    store = LedgerStore(spark, new_scratch_path(spark, "ledger"))
    store.import_tables(open_ledger(spark, folder))
    return store


def test_compaction_recovers_from_failure_and_deletes_only_own_batches(
    spark, ledger_of, tmp_path
):
    transfers_df = ledger_of(
        transfers=[make_transfer(n, None, "A", "B") for n in range(3)]
    ).transfers
    earlier_store, store = (LedgerStore(spark, str(tmp_path)) for _ in range(2))
    for n, table in enumerate(
        [earlier_store.transfers, store.transfers, store.transfers]
    ):
        table.commit(
            f"load-{n}", table.complete(transfers_df.filter(f"transaction_id = {n}"))
        )
    with pytest.raises(OSError):
        compaction.compact(make_failing_store(store))
    assert store.transfers.read().count() == len(store.transfers.batches()) == 3

    (retained_path,) = compaction.compact(store)
    assert (
        retained_path.endswith("load-0")
        and len(list(Path(retained_path).parent.glob("batch=*"))) == 2
    )
    assert (
        compaction.compact(store) == [retained_path]
        and len(store.transfers.batches()) == 1
    )
    assert sorted(collect_rows(store.transfers.read(), "transaction_id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert store.transfers.has("load-2") and store.transfers.last_id() == 2


def repair_after_a_stop(spark, folder):
    store = copy_store(spark, folder)
    with pytest.raises(OSError):
        repairing.repair(make_failing_store(store))
    repair_log_df = repairing.repair(store)
    quarantined_df = spark.read.parquet(f"{store.folder}/repairs/transfers")
    total_rows = (
        store.transfers.read().count()
        + quarantined_df.filter("action = 'drop_copy'").count()
    )
    assert total_rows == open_ledger(spark, folder).transfers.count()
    return repair_log_df


@parametrize_ledgers(repair_after_a_stop, AWKWARD)
def test_interrupted_repair_completes_on_retry(run):
    assert_rows_equal(run.rows(), run.sql(duckdb_sql.REPAIR_LOG))


def close_after_a_stop(spark, folder):
    store = copy_store(spark, folder)
    archive_path = new_scratch_path(spark, "archive")
    with pytest.raises(OSError):
        archiving.close_period(
            make_failing_store(store), archive_path, date(2022, 7, 5)
        )
    archiving.close_period(store, archive_path, date(2022, 9, 1))
    for name in ("transfers", "transfer_patterns"):
        original_df = open_ledger(spark, folder).table(name)
        combined_df = (
            store.snapshot()
            .table(name)
            .union(open_ledger(spark, archive_path).table(name))
        )
        assert_rows_equal(
            collect_rows(combined_df, *original_df.columns), collect_rows(original_df)
        )
    return archiving.balances(store)


@parametrize_ledgers(close_after_a_stop, SUPPLIED)
def test_interrupted_period_close_completes_on_next_run(run):
    assert_rows_equal(run.rows(), run.sql(duckdb_sql.BALANCES_AFTER_CLOSING))
