"""Incremental sessionization of account activity into bursts, without storing raw transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, when

from ledgerlens.functions.clock import bucket_index, hours_to_micros, from_micros
from ledgerlens.operators.flows import get_account_activity
from ledgerlens.plans.scratch import materialize
from ledgerlens.sources.batches import KeyedTable
from ledgerlens.streaming.jobs import IdempotentTableJob, is_in, account_shard

_SCHEMA = "account_id string, first bigint, last bigint, transfer_count bigint, silence bigint"


class ActivityBursts(IdempotentTableJob):
    """Per-account sessions of transfers with no gap over `gap_hours`, including open sessions.

    The only state is the stored bursts, including those below `min_burst`. Each micro-batch is
    merged into them as intervals, so a late transfer can bridge two bursts. An account has at most
    one burst per `gap_hours` of event time, regardless of its transfer volume. A micro-batch reads
    only the shards that contain its accounts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_hours: float = 24,
        min_burst: int = 3,
        dormant_hours: float = 720,
    ) -> None:
        super().__init__(spark, folder)
        self._gap = hours_to_micros(gap_hours)
        self._dormant = hours_to_micros(dormant_hours)
        self._min_burst = min_burst
        keys = ["shard", "account_id", "first"]
        self._bursts = KeyedTable(
            spark, f"{folder}/bursts", f"shard bigint, {_SCHEMA}", keys
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_account_activity(stream_df).select("account_id", "tick")

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        if self._bursts.has(label):
            return
        new_intervals_df = materialize(
            batch_df.groupBy(
                "account_id", bucket_index("tick", self._gap).alias("bucket")
            ).agg(
                F.min("tick").alias("first"),
                F.max("tick").alias("last"),
                count("*").alias("transfer_count"),
            )
        ).drop("bucket")
        shards = new_intervals_df.agg(collect_set(account_shard())).first()[0]
        shard_bursts_df = self._bursts.read().filter(is_in("shard", shards))
        existing_df = shard_bursts_df.join(
            new_intervals_df.select("account_id"), "account_id", "left_semi"
        )
        merged_df = self._merge(
            existing_df.drop("shard", "silence").unionByName(new_intervals_df)
        )
        self._bursts.replace(
            label, existing_df, merged_df.withColumn("shard", account_shard())
        )

    def read(self) -> DataFrame:
        after_dormancy = coalesce(col("silence") >= self._dormant, lit(False))
        return (
            self._bursts.read()
            .filter(col("transfer_count") >= self._min_burst)
            .select(
                "account_id",
                from_micros(col("first")).alias("first_time"),
                from_micros(col("last")).alias("last_time"),
                "transfer_count",
                after_dormancy.alias("after_dormancy"),
            )
        )

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Merge overlapping or nearby intervals into bursts; `silence` is the gap before each."""
        account_window = Window.partitionBy("account_id").orderBy("first", "last")
        previous_end = F.max("last").over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = col("first") - previous_end
        return (
            intervals_df.withColumn("silence", when(gap > self._gap, gap))
            .withColumn("burst", count("silence").over(account_window))
            .groupBy("account_id", "burst")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("transfer_count").alias("transfer_count"),
                F.max("silence").alias("silence"),
            )
            .drop("burst")
        )
