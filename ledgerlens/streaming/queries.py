"""Entry points that backfill a streaming job from the tables in a folder and return its output.

The input table is replayed in waves. The job processes one wave, stops, and restarts from its
checkpoint for the next. All output is written under the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.model import HISTORY_END, Ledger
from ledgerlens.operators.search import filter_before_day
from ledgerlens.plans.scratch import new_scratch_path
from ledgerlens.sources.tables import open_ledger, open_transfers, read_table
from ledgerlens.streaming import alerts, bursts, feeds, loading, totals


def stream_load_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Load a stream of raw lines into a new ledger and return its transfers."""
    job = loading.ContinuousLoad(spark, new_scratch_path(spark, "ledger"))
    return job.backfill(read_table(spark, folder, "transfer_lines"), order="line_no")


def stream_daily_currency_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and illicit volume per day and currency."""
    job = totals.DailyCurrencyVolume(spark, new_scratch_path(spark, "daily-volume"))
    return job.backfill(open_transfers(spark, folder))


def stream_compliance_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return volumes and laundering flags per account and currency."""
    job = totals.ComplianceTotals(spark, new_scratch_path(spark, "compliance-totals"))
    return job.backfill(open_transfers(spark, folder))


def stream_auditor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the illicit cross-currency transfers, deduplicated."""
    ledger = open_ledger(spark, folder)
    job = feeds.AuditorAlerts(spark, new_scratch_path(spark, "auditor-alerts"), ledger)
    return job.backfill(ledger.transfers)


def stream_unusual_fx(spark: SparkSession, folder: str) -> DataFrame:
    """Return exchanges whose rate is an outlier against the baseline from before September 2022."""
    transfers = open_transfers(spark, folder)
    history = Ledger.of(transfers=filter_before_day(transfers, HISTORY_END))
    job = feeds.UnusualRateAlerts(
        spark, new_scratch_path(spark, "rate-alerts"), history
    )
    return job.backfill(transfers)


def stream_fan_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return fan-out and smurfing alerts over sliding one-day windows."""
    job = alerts.FanAlerts(spark, new_scratch_path(spark, "fan-alerts"))
    return job.backfill(open_transfers(spark, folder))


def stream_structuring_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return senders whose small payments in one day add up to the reporting threshold or more."""
    job = alerts.StructuringAlerts(spark, new_scratch_path(spark, "structuring-alerts"))
    return job.backfill(open_transfers(spark, folder))


def stream_rapid_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for funds that are forwarded almost in full within a day."""
    job = alerts.RapidMovementAlerts(
        spark, new_scratch_path(spark, "rapid-movement-alerts")
    )
    return job.backfill(open_transfers(spark, folder))


def stream_activity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's activity bursts, flagging those that follow a dormant month."""
    job = bursts.ActivityBursts(spark, new_scratch_path(spark, "bursts"))
    return job.backfill(open_transfers(spark, folder))
