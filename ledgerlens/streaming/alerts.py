"""Streaming alerts that depend on multiple transfers, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode, when

from ledgerlens.functions.clock import DAY, bucket_index, explode_buckets, from_micros
from ledgerlens.model import TOTAL_TYPE
from ledgerlens.operators.detectors import amounts, timing
from ledgerlens.operators.flows import get_movements, explode_legs
from ledgerlens.plans.skew import apply_per_group
from ledgerlens.streaming.jobs import RecomputedAlerts

_WINDOWS_PER_DAY = 4
_WINDOW_SLIDE = DAY // _WINDOWS_PER_DAY


class FanAlerts(RecomputedAlerts):
    """Flags accounts with high fan-out or fan-in in a 24-hour window sliding every six hours."""

    columns = ()
    group = ("account_id", "direction", "bucket")
    key_within_group = ("period_start",)

    def __init__(
        self, spark: SparkSession, folder: str, min_counterparties: int = 8
    ) -> None:
        self._min_counterparties = min_counterparties
        super().__init__(spark, folder)

    def entries(self, transfers_df: DataFrame) -> DataFrame:
        """Assign each transfer leg to every day on which a window containing it starts."""
        day_buckets = explode_buckets(
            col("tick") - (DAY - _WINDOW_SLIDE), col("tick"), DAY
        )
        return explode_legs(get_movements(transfers_df)).select(
            "account_id",
            when(col("is_sent"), "out").otherwise("in").alias("direction"),
            day_buckets.alias("bucket"),
            bucket_index("tick", _WINDOW_SLIDE).alias("slot"),
            "counterparty",
            "transaction_id",
        )

    def evaluate(self, entries_df: DataFrame) -> DataFrame:
        window_starts = [
            col("bucket") * _WINDOWS_PER_DAY + index
            for index in range(_WINDOWS_PER_DAY)
        ]
        in_window_flags = [
            F.max(col("slot").between(start, start + (_WINDOWS_PER_DAY - 1))).alias(
                f"seen{index}"
            )
            for index, start in enumerate(window_starts)
        ]
        window_counts = array(
            *(count_if(f"seen{index}") for index in range(_WINDOWS_PER_DAY))
        )

        def count_counterparties(df: DataFrame) -> DataFrame:
            counterparties_df = df.groupBy(*self.group, "counterparty").agg(
                *in_window_flags
            )
            return counterparties_df.groupBy(*self.group).agg(
                window_counts.alias("counts")
            )

        return (
            apply_per_group(entries_df, self.group, count_counterparties)
            .select(*self.group, posexplode("counts").alias("index", "counterparties"))
            .filter(col("counterparties") >= self._min_counterparties)
            .select(
                *self.group,
                from_micros((window_starts[0] + col("index")) * _WINDOW_SLIDE).alias(
                    "period_start"
                ),
                "counterparties",
            )
        )


class StructuringAlerts(RecomputedAlerts):
    """Flags senders whose unreported payments in one calendar day add up to the threshold or more.

    `crossed_at` is the earliest time at which both the count and amount thresholds were met.
    """

    columns = ("amount_sent", "currency_sent")
    group = ("account_id", "currency", "bucket")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: amounts.Threshold = amounts.REPORTING_THRESHOLD,
        min_count: int = 3,
    ) -> None:
        self._threshold = threshold
        self._min_count = min_count
        super().__init__(spark, folder)

    def entries(self, transfers_df: DataFrame) -> DataFrame:
        payments_df = amounts.unreported_payments(transfers_df, self._threshold)
        bucketed_df = payments_df.withColumn("bucket", bucket_index("tick", DAY))
        return bucketed_df.select(
            *self.group, "txn_time", "amount_sent", "transaction_id"
        )

    def evaluate(self, entries_df: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(*self.group).orderBy("txn_time")

        def find_threshold_crossings(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*self.group, "txn_time")
                .agg(count("*").alias("count"), F.sum("amount_sent").alias("sum"))
                .withColumns(
                    {
                        name: F.sum(name).over(running_window)
                        for name in ("count", "sum")
                    }
                )
                .filter(col("count") >= self._min_count)
                .filter(col("sum") >= amounts.threshold_of_currency(self._threshold))
                .groupBy(*self.group)
                .agg(
                    F.min("txn_time").cast("date").alias("txn_date"),
                    F.max("count").alias("transfer_count"),
                    F.max("sum").cast(TOTAL_TYPE).alias("total_sent"),
                    F.min("txn_time").alias("crossed_at"),
                )
            )

        return apply_per_group(entries_df, self.group, find_threshold_crossings)


class RapidMovementAlerts(RecomputedAlerts):
    """Rapid movement alerts. A late-arriving inflow can add, update or retract an alert."""

    columns = ("amount_sent", "currency_sent", "amount_received", "currency_received")
    group = timing.HOLDING_PERIOD
    key_within_group = ("out_transaction_id",)
    can_withdraw = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hours: float = 24,
        min_ratio: float = 0.8,
    ) -> None:
        self._hours, self._min_ratio = hours, min_ratio
        super().__init__(spark, folder)

    def entries(self, transfers_df: DataFrame) -> DataFrame:
        return timing.holding_entries(transfers_df, self._hours, spans_per_bucket=1)

    def evaluate(self, entries_df: DataFrame) -> DataFrame:
        return timing.match_outflows(entries_df, self._hours, self._min_ratio)

    def read(self) -> DataFrame:
        return super().read().drop("currency")
