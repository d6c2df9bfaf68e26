"""Tests for job outputs, restartability and idempotency. All input lines are synthetic."""

import json
from pathlib import Path

import pytest

from ledgerlens import LedgerStore, cli, open_ledger
from ledgerlens.jobs import relabelling
from ledgerlens.model import PRIMARY_KEYS
from ledgerlens.operators.quality.checks import count_key_violations
from ledgerlens.operators.reports import standard
from tests.awkward import HEADER, to_csv_line
from tests.support import (
    AWKWARD,
    get_physical_plan,
    collect_rows,
    make_transfer,
    write_table,
    write_tables,
)

CYCLE = [
    to_csv_line(make_transfer(0, hours, source, dest, "9000"), flag=1)
    for hours, (source, dest) in enumerate(["AB", "BC", "CA"], start=10)
]
REJECTED_LINE = "yesterday,777,LOST,001,A,1,Euro,1,Euro,Cash,0"


def write_file(path: Path, *lines: str) -> str:
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


@pytest.fixture
def files(tmp_path) -> str:
    deposit = to_csv_line(make_transfer(0, 9, "A", "A"))
    return write_file(tmp_path / "t.csv", HEADER, *CYCLE, REJECTED_LINE, deposit)


@pytest.fixture
def store(spark, tmp_path) -> LedgerStore:
    return LedgerStore(spark, str(tmp_path / "ledger"))


def read_all_tables(store: LedgerStore) -> dict:
    return {
        name: sorted(collect_rows(store.snapshot().table(name)))
        for name in PRIMARY_KEYS
    }


def test_cli_handles_overlapping_requests(spark, tmp_path):
    transfers = [
        make_transfer(1, 0, "A", "A", "1"),
        make_transfer(2, 24, "B", "B", "2"),
        make_transfer(3, 1, "A", "B"),
    ]
    request_lines = [
        "deposit_history,one,A,,",
        "deposit_history,both,A,,",
        "deposit_history,both,B,,",
    ]
    request_lines += [
        "customer_recent_activity,one,A,,",
        "currency_volume,day,,2022-09-03,2022-09-03",
    ]
    requests_path = write_file(
        tmp_path / "r.csv", "report,request_id,account_id,first,last", *request_lines
    )
    ledger_path = write_tables(tmp_path / "tables", transfers=transfers)
    output_path = tmp_path / "answers"
    assert cli.main(["requests", ledger_path, requests_path, str(output_path)]) == 0

    def read_report(report: str, column: str = "transaction_id") -> list[tuple]:
        report_df = spark.read.parquet(str(output_path / report))
        return sorted(collect_rows(report_df, "request_id", "position", column))

    assert read_report("deposit_history") == [
        ("both", 1, 2),
        ("both", 2, 1),
        ("one", 1, 1),
    ]
    assert read_report("customer_recent_activity") == [("one", 1, 3), ("one", 2, 1)]
    assert read_report("currency_volume", "total_currency_value") == [("day", 1, 101)]


def test_import_preserves_all_rows_and_relabel_is_idempotent(spark, folders, store):
    source = open_ledger(spark, folders[AWKWARD])
    store.import_tables(source)
    new_labels = {row[0]: row[2] for row in collect_rows(relabelling.relabel(store))}
    expected = {
        (*row[:-1], new_labels.get(row[0], row[-1]))
        for row in collect_rows(source.transfers)
    }
    actual = collect_rows(
        open_ledger(spark, store.folder).transfers, *source.transfers.columns
    )
    assert new_labels and len(actual) == len(expected) and set(actual) == expected
    assert collect_rows(relabelling.relabel(store)) == []
    plan = get_physical_plan(standard.top_payment_forms(store.snapshot()))
    assert "IsNotNull(pattern_id)" in plan and "Join" not in plan

    compacted_store = LedgerStore(spark, f"{store.folder}-compacted")
    compacted_store.import_tables(store.snapshot(), "transfers")
    assert (
        set(collect_rows(compacted_store.transfers.read(), *source.transfers.columns))
        == expected
    )


def test_cli_runs_streaming_job(spark, tmp_path, capsys):
    write_table(
        tmp_path / "inbox" / "1.parquet",
        "transfers",
        [make_transfer(1, 0, "A", "B", "12.34")],
    )
    cli.main(["stream", str(tmp_path / "inbox"), str(tmp_path / "out"), "daily-volume"])
    assert "12.34" in capsys.readouterr().out


def test_cli_reports_missing_delivery(spark, store, tmp_path, capsys):
    assert cli.main(["load", str(tmp_path / "missing"), store.folder]) == 1
    assert "no delivery" in capsys.readouterr().err
