"""Base classes for streaming jobs: append-only alerts, maintained tables and recomputed alerts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens.functions.clock import bucket_index
from ledgerlens.model import SCHEMAS
from ledgerlens.operators.flows import get_movements
from ledgerlens.plans.scratch import discarding_intermediates, materialize
from ledgerlens.plans.sieve import semi_join_keys
from ledgerlens.plans.skew import apply_per_group
from ledgerlens.sources.batches import BatchTable, KeyedTable
from ledgerlens.sources.folders import Folder
from ledgerlens.streaming.inbox import read_inbox, replay_in_waves

_BUCKETS_PER_FOLDER = 16
_NUM_SHARDS = 128


def to_schema_string(df: DataFrame) -> str:
    """Return the schema of a DataFrame as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


class StreamJob(ABC):
    """A streaming job that stores both its checkpoint and its output under `folder`."""

    source_table = "transfers"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every `interval`, such as '1 minute'; if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/_progress"
        )
        return writer.trigger(**trigger).start()

    def backfill(self, df: DataFrame, order: str = "transaction_id") -> DataFrame:
        """Replay `df` through a new job, roughly sorted by the `order` column, and return the result."""
        for inbox_path in replay_in_waves(df, order, f"{self.folder}/inbox"):
            self.start(
                read_inbox(self.spark, inbox_path, self.source_table)
            ).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output stored so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for the stream with its sink configured."""

    def _no_input(self) -> DataFrame:
        """Return an empty input DataFrame, used to derive output schemas."""
        return self.spark.read.schema(SCHEMAS[self.source_table]).parquet()


class AppendOnlyAlertJob(StreamJob):
    """A job whose alerts are immutable and appended exactly once by Spark's file sink."""

    @abstractmethod
    def alerts(self, transfers: DataFrame) -> DataFrame:
        """Return the alerts raised by a stream of transfers."""

    def read(self) -> DataFrame:
        paths = [self._feed] if Folder(self.spark, self._feed).exists() else []
        return self.spark.read.schema(self.alerts(self._no_input()).schema).parquet(
            *paths
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.alerts(stream).writeStream.format("parquet").option("path", self._feed)
        )

    @property
    def _feed(self) -> str:
        return f"{self.folder}/feed"


class IdempotentTableJob(StreamJob):
    """A job that commits each micro-batch to its tables under a label, making retries idempotent."""

    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `absorb`."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Update the tables with one prepared micro-batch."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        @discarding_intermediates()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.absorb(batch_df, f"stream-{batch_id}")

        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )


class RunningTotals(IdempotentTableJob):
    """A streaming aggregation, defined by `prepare`, whose changed rows are upserted by `keys`."""

    output_mode = "update"
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = to_schema_string(self.prepare(self._no_input()))
        self._totals = KeyedTable(spark, f"{folder}/totals", schema, self.keys)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        if self._totals.has(label):
            # Already committed, but Spark only updates its state store if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._totals.upsert(label, batch_df)

    def read(self) -> DataFrame:
        return self._totals.read()


def account_shard() -> Column:
    """Return the account's hash shard, the sort key that enables data skipping on stored state."""
    return pmod(xxhash64("account_id"), lit(_NUM_SHARDS))


class _HistoryStore(BatchTable):
    """Historical entries, stored in small row groups that each contain few cells.

    Parquet dictionary filtering skips row groups that contain none of the requested cells.
    """

    def read_except(self, label: str) -> DataFrame:
        """Return the entries of all batches except the one labeled `label`."""
        return self.scan().filter(~col("batch").endswith(f"-{label}")).drop("batch")

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "cell").sortWithinPartitions("era", "cell")

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.write.option("parquet.block.size", 4 << 20)
        writer.parquet(path, partitionBy="era", compression="zstd")


class RecomputedAlerts(IdempotentTableJob):
    """A job whose alerts can be inserted, updated or retracted by late-arriving transfers.

    An alert depends only on the `entries` of one `group`, which includes an `account_id` and a
    time `bucket`. Entries are stored in Parquet rather than in streaming state, which would grow
    without bound. They are clustered by `cell`: a time bucket and an account shard. Each micro-batch
    reads only the cells that it touches, recomputes the affected groups, and stores their alerts.
    """

    columns: Sequence[str]
    group: Sequence[str]
    key_within_group: Sequence[str] = ()
    can_withdraw = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        prepared_df = self.prepare(self._no_input())
        self._history = _HistoryStore(
            spark, f"{folder}/history", to_schema_string(self._located(prepared_df))
        )
        self._alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            to_schema_string(self.evaluate(self.entries(prepared_df))),
            keys=[*self.group, *self.key_within_group],
        )

    @abstractmethod
    def entries(self, transfers: DataFrame) -> DataFrame:
        """Return the rows that each transfer adds to its groups, including the `group` columns."""

    @abstractmethod
    def evaluate(self, entries: DataFrame) -> DataFrame:
        """Compute the alerts for complete groups, including the `group` columns."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        required_columns = [
            "transaction_id",
            "txn_time",
            "source_account",
            "dest_account",
            *self.columns,
        ]
        return get_movements(stream).select(*required_columns)

    def history_around(self, label: str) -> tuple[DataFrame, set[int]]:
        """Return the prior entries in the cells that a micro-batch touched, and the ids of those cells."""
        cells = _collect_cells(self._history.read_batch(label))
        return _filter_by_cells(self._history.read_except(label), cells), cells

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        if not self._history.commit(label, self._located(batch_df)) or self._alerts.has(
            label
        ):
            return
        entries, (prior_entries, _) = self._history.read_batch(
            label
        ), self.history_around(label)
        # Groups can only have existing entries or alerts in cells shared with earlier batches.
        if shared_cells := _collect_cells(prior_entries):
            # A plain `distinct` would hold all groups of a file split in the task that reads it.
            group_keys = _filter_by_cells(entries, shared_cells).select(*self.group)
            affected_groups = materialize(
                apply_per_group(group_keys, self.group, lambda df: df.distinct())
            )
            entries = entries.unionByName(
                materialize(semi_join_keys(prior_entries, affected_groups))
            )
        new_alerts = self.evaluate(entries.drop("era", "cell"))
        if self.can_withdraw and shared_cells:
            stored_alerts = self._alerts.read().filter(
                is_in("bucket", {c // _NUM_SHARDS for c in shared_cells})
            )
            stale_alerts = stored_alerts.join(
                affected_groups, list(self.group), "left_semi"
            )
            self._alerts.replace(label, stale_alerts, new_alerts)
        else:
            self._alerts.upsert(label, new_alerts)

    def read(self) -> DataFrame:
        return self._alerts.read().drop("bucket")

    def _located(self, transfers: DataFrame) -> DataFrame:
        cell = col("bucket") * _NUM_SHARDS + account_shard()
        era = bucket_index("bucket", _BUCKETS_PER_FOLDER)
        return self.entries(transfers).withColumns({"cell": cell, "era": era})


def _collect_cells(entries: DataFrame) -> set[int]:
    """Collect the distinct cell ids: at most one per shard and day, regardless of data volume."""
    return set(entries.agg(collect_set("cell")).first()[0])


def _filter_by_cells(entries: DataFrame, cells: Collection[int]) -> DataFrame:
    eras = {cell // _NUM_SHARDS // _BUCKETS_PER_FOLDER for cell in cells}
    return entries.filter(is_in("era", eras) & is_in("cell", cells))


def is_in(column: str, values: Collection[int]) -> Column:
    """Return an IN predicate over integers that is fast to build even for a long list."""
    literals = ", ".join(f"{value}L" for value in sorted(values))
    return expr(f"{column} IN ({literals})" if values else "false")
