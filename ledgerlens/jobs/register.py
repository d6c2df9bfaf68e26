"""Registry of delivered files, used to avoid loading a redelivered file twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerlens.operators.flows import explode_legs
from ledgerlens.operators.ingest.lookups import summarize
from ledgerlens.plans.frames import union_all
from ledgerlens.plans.scratch import ScratchTable
from ledgerlens.plans.skew import skew_aware_join
from ledgerlens.sources.batches import BatchTable
from ledgerlens.sources.delivery import Delivery
from ledgerlens.sources.ledger_store import LedgerStore

_COUNT_COLUMNS = (
    *(
        "input_rows",
        "rejected_rows",
        "transactions",
        "banks",
        "accounts",
        "payment_methods",
    ),
    *("new_banks", "new_accounts"),
)
_ID_RANGE_COLUMNS = ("first_id", "last_id")


class FileRegistry:
    """Tracks what each file contained and added to a ledger, keyed by file name and content digest.

    A load writes its registry entries last, so rerunning an interrupted load completes them.
    """

    def __init__(self, store: LedgerStore) -> None:
        metric_fields = ", ".join(
            f"{name} bigint" for name in _COUNT_COLUMNS + _ID_RANGE_COLUMNS
        )
        schema = f"file_name string, digest string, load string, {metric_fields}"
        self._entries = BatchTable(
            store.spark, f"{store.folder}/delivered_files", schema
        )
        self._store = store

    def read(self) -> DataFrame:
        """Return one row per file, with its `times_delivered` count and load metrics."""
        metrics = [
            F.max(name).alias(name) for name in _COUNT_COLUMNS + _ID_RANGE_COLUMNS
        ]
        by_file = self._entries.read().groupBy("file_name", "digest")
        return by_file.agg(count("*").alias("times_delivered"), *metrics).drop("digest")

    def without_loaded_files(
        self, parsed_df: DataFrame, delivery: Delivery, label: str
    ) -> DataFrame:
        """Filter out rows from files already ingested by a load other than `label`."""
        if not self._entries.batches():
            return parsed_df
        other_loads_df = self._entries.read().filter(col("load") != label)
        loaded_files = ScratchTable(
            delivery.files.join(other_loads_df, ["file_name", "digest"], "left_semi")
        )
        return (
            skew_aware_join(parsed_df, loaded_files.rows, ["file_name"], "left_anti")
            if loaded_files.count
            else parsed_df
        )

    def record(self, delivery: Delivery, parsed_df: DataFrame, label: str) -> None:
        """Register a delivery whose rows, `parsed_df`, have been committed under `label`."""
        transfers_by_file = self._store.transfers.read_batch(label).groupBy("file_name")
        id_ranges_df = transfers_by_file.agg(
            F.min("transaction_id"), F.max("transaction_id")
        ).toDF("file_name", *_ID_RANGE_COLUMNS)
        metric_dfs = [
            delivery.files,
            summarize(parsed_df, "file_name"),
            self._introduced(parsed_df, label, "banks", "bank", "new_banks"),
            self._introduced(
                parsed_df, label, "bank_accounts", "account_id", "new_accounts"
            ),
            id_ranges_df,
        ]
        metrics = [
            F.max(name).alias(name)
            for name in ("digest", *_COUNT_COLUMNS, *_ID_RANGE_COLUMNS)
        ]
        entries_df = (
            union_all(metric_dfs)
            .groupBy("file_name")
            .agg(lit(label).alias("load"), *metrics)
        )
        self._entries.commit(
            f"{label}-{delivery.staging}", entries_df.fillna(0, list(_COUNT_COLUMNS))
        )

    def _introduced(
        self,
        parsed_df: DataFrame,
        label: str,
        table_name: str,
        key_column: str,
        count_column: str,
    ) -> DataFrame:
        """Count the rows a load added to a lookup table, grouped by the first file to reference them."""
        added_df = self._store.tables[table_name].read_batch(label)
        return (
            explode_legs(parsed_df.filter("has_all_fields"))
            .select(key_column, "file_name")
            .distinct()
            .groupBy(key_column)
            .agg(F.min("file_name").alias("file_name"))
            .join(
                added_df.select(added_df[0].alias(key_column)), key_column, "left_semi"
            )
            .groupBy("file_name")
            .agg(count("*").alias(count_column))
        )
