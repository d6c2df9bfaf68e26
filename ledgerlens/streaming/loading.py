"""Streaming ingestion of raw transfer lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs.loading import load_lines
from ledgerlens.model import TRANSFER_VALUE_COLUMNS
from ledgerlens.operators.ingest import lines
from ledgerlens.plans.scratch import materialize
from ledgerlens.sources.ledger_store import LedgerStore
from ledgerlens.streaming.jobs import IdempotentTableJob


class ContinuousLoad(IdempotentTableJob):
    """Loads each micro-batch of lines into the ledger at `folder` as a separate delivery."""

    source_table = "transfer_lines"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = LedgerStore(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return lines.parse_for_loading(lines.drop_headers(stream))

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        load_lines(self.store, materialize(batch_df), label)

    def read(self) -> DataFrame:
        return self.store.snapshot().transfers.select(
            "file_name",
            "line_no",
            "transaction_id",
            *TRANSFER_VALUE_COLUMNS,
            "is_laundering",
        )
