"""Tests for late-arriving transfers and restart recovery in the streaming jobs."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlens.streaming import alerts, bursts, feeds, totals
from ledgerlens.streaming.inbox import read_inbox
from ledgerlens.streaming.loading import ContinuousLoad
from tests.awkward import to_csv_line
from tests.support import get_physical_plan, collect_rows, make_transfer, write_table


class StreamHarness:
    """Test harness that runs a streaming job against its own input directory."""

    def __init__(self, spark, base_dir: Path, kind, *args, **settings) -> None:
        self.job = kind(spark, str(base_dir / "job"), *args, **settings)
        self.inbox = base_dir / "inbox"
        self.files = 0

    def deliver(self, *rows) -> None:
        self.files += 1
        write_table(self.inbox / f"{self.files}.parquet", self.job.source_table, rows)
        stream_df = read_inbox(self.job.spark, str(self.inbox), self.job.source_table)
        self.job.start(stream_df).awaitTermination()

    def deliver_and_crash(self, *rows) -> None:
        """Deliver rows, then fail after the tables are written but before Spark commits the micro-batch."""
        original_absorb = self.job.absorb

        def absorb_then_fail(batch_df, label):
            original_absorb(batch_df, label)
            raise OSError("machine lost")

        self.job.absorb = absorb_then_fail
        with pytest.raises(StreamingQueryException, match="machine lost"):
            self.deliver(*rows)
        self.job.absorb = original_absorb

    def read(self, *columns: str) -> list[tuple]:
        return sorted(collect_rows(self.job.read(), *columns))


def test_late_inflows_add_replace_and_retract_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, alerts.RapidMovementAlerts)
    match_columns = ("in_transaction_id", "out_transaction_id")
    harness.deliver(make_transfer(1, 30, "M", "Z", "900"))
    harness.deliver_and_crash(make_transfer(2, 10, "A", "M", "1000"))
    assert harness.read(*match_columns) == [(2, 1)]
    harness.deliver(make_transfer(3, 20, "B", "M", "950"))
    assert harness.read(*match_columns) == [(3, 1)]
    harness.deliver(make_transfer(4, 23, "C", "M", "5"))
    assert harness.read(*match_columns) == []


def test_small_late_batch_reads_small_fraction_of_history(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, alerts.StructuringAlerts, min_count=2)
    harness.deliver(
        *(
            make_transfer(n, 24 * (n % 20), f"{n // 20}", "Z", "6000")
            for n in range(6000)
        )
    )
    harness.deliver(
        *(
            make_transfer(9000 + day, 24 * day, f"{day}", "Z", "6000")
            for day in range(20)
        )
    )
    assert len(harness.read("account_id")) == 20
    history_df, _ = harness.job.history_around("stream-1")
    assert "In(cell" in get_physical_plan(history_df) and history_df.count() < 6000 / 40


def test_late_transfers_merge_bursts_and_clear_dormancy_flag(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, bursts.ActivityBursts, min_burst=2)
    burst_columns = ("transfer_count", "after_dormancy")
    harness.deliver_and_crash(
        *(
            make_transfer(n, hour, "A", "A")
            for n, hour in enumerate([-720, 0, 1, 49, 50])
        )
    )
    assert harness.read(*burst_columns) == [(2, False), (2, True)]
    harness.deliver(make_transfer(8, 25, "A", "A"), make_transfer(9, -100, "A", "A"))
    assert harness.read(*burst_columns) == [(5, False)]


def test_replayed_micro_batch_is_counted_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, totals.DailyCurrencyVolume)
    harness.deliver_and_crash(
        make_transfer(1, 0, "A", "B", "1"), make_transfer(2, 1000, "A", "B", "10")
    )
    harness.deliver(make_transfer(3, 1, "A", "B", "100"))
    assert harness.read("transfer_count", "total_sent") == [(1, 10), (2, 101)]


def test_continuous_load_recovers_from_crash(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ContinuousLoad)
    line = to_csv_line(make_transfer(0, 0, "A", "B"))
    harness.deliver_and_crash(("f", 5, line), ("f", 1, line), ("f", 3, "too,short"))
    harness.deliver(("f", 2, line))
    assert harness.read("line_no", "transaction_id") == [(2, 2), (5, 1)]
    store = harness.job.store
    tables = (store.tables["banks"], store.tables["bank_accounts"], store.quarantine)
    assert [table.read().count() for table in tables] == [1, 2, 1]


def test_auditor_alerts_deduplicate_redelivered_transfer(spark, ledger_of, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, feeds.AuditorAlerts, ledger_of(banks=[("001", "Chase", "USA")])
    )
    illicit_fields = {"pattern_id": 11, "currency_received": "Euro"}
    harness.deliver(make_transfer(1, None, "A", "B", **illicit_fields))
    harness.deliver(
        make_transfer(2, None, "A", "B", **illicit_fields),
        make_transfer(3, None, "A", "C", **illicit_fields),
    )
    assert harness.read("transaction_id", "source_bank_name") == [
        (1, "Chase"),
        (3, "Chase"),
    ]
