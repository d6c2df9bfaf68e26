"""Running aggregates that are updated by late-arriving transfers, however old."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from ledgerlens.functions.labels import is_illicit
from ledgerlens.functions.transfers import total
from ledgerlens.model import Ledger
from ledgerlens.operators.views.roles import compliance_officer
from ledgerlens.streaming.jobs import RunningTotals


class DailyCurrencyVolume(RunningTotals):
    """Total and illicit amounts sent, per day and currency."""

    keys = ("txn_date", "currency_sent")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.dropna(subset=["txn_time", "amount_sent", "currency_sent"])
            .groupBy(col("txn_time").cast("date").alias("txn_date"), "currency_sent")
            .agg(
                count("*").alias("transfer_count"),
                total("amount_sent").alias("total_sent"),
                count_if(is_illicit()).alias("illicit_count"),
                total(when(is_illicit(), col("amount_sent"))).alias("illicit_sent"),
            )
        )


class ComplianceTotals(RunningTotals):
    """The compliance officer view of account volumes and flags."""

    keys = ("account_id", "currency")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return compliance_officer(Ledger.of(transfers=stream))
