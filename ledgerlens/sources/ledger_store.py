"""The ledger store: a directory of Parquet tables laid out for common query patterns."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, floor, lit, log10

from ledgerlens.model import LINE_SCHEMA, PRIMARY_KEYS, SCHEMAS, TOTAL_TYPE, Ledger
from ledgerlens.plans.frames import run_concurrently
from ledgerlens.sources.batches import BatchTable, KeyedTable, is_replacing

# Extra columns on ingested transfers: the laundering flag and the source file and line number.
_LINEAGE_COLUMNS = {
    "is_laundering": "boolean",
    "file_name": "string",
    "line_no": "bigint",
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Up to 4 MB per row group, which gives a 1% false positive rate at three million recipients.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#dest_account": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 << 20),
}


class TransferTable(BatchTable):
    """The transfers table, laid out for data skipping on each common filter.

    * Time: partitioned by `txn_date`; transfers with a null timestamp go to the null partition.
    * Amount: within a partition, rows are clustered by the order of magnitude of `amount_sent`.
    * Sender: within a cluster, rows are sorted by `source_account` for min/max skipping.
    * Recipient: every row group has either a dictionary or a bloom filter on `dest_account`.

    The sort key ends with `transaction_id`, so a high-volume day or account can span many files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        lineage_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _LINEAGE_COLUMNS.items()
        )
        super().__init__(
            spark, path, f"{SCHEMAS['transfers']}, {lineage_ddl}, txn_date date"
        )

    def last_id(self) -> int:
        """Return the highest ID ever stored, or 0. IDs increase across batches, so one is read."""
        for batch in reversed(self.batches()):
            if is_replacing(batch):
                return self._note(batch)["last_id"]
            max_id = self.scan([batch]).agg(F.max("transaction_id")).first()[0]
            if max_id is not None:
                return max_id
        return 0

    def rewrite_days(
        self,
        label: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the date partitions found in `affected_df`, applying `transform` to their rows."""
        if self.has(label):
            return
        partition_value = coalesce(col("txn_date").cast("string"), lit(_NULL_PARTITION))
        affected_dates = set(affected_df.agg(collect_set(partition_value)).first()[0])
        partition_dirs = [
            subdir for batch in self.batches() for subdir in self.partitions(batch)
        ]
        replaced_dirs = [
            subdir
            for subdir in partition_dirs
            if unquote(subdir.rpartition("=")[2]) in affected_dates
        ]
        self.commit(
            label,
            transform(self.read().filter(partition_value.isin(sorted(affected_dates)))),
            replacing=replaced_dirs,
        )

    def _facts_to_keep(self) -> dict:
        return {"last_id": self.last_id()}

    @staticmethod
    def complete(transfers_df: DataFrame) -> DataFrame:
        """Add the `txn_date` partition column and fill missing lineage columns with nulls."""
        missing_cols = {
            name: lit(None)
            for name in _LINEAGE_COLUMNS
            if name not in transfers_df.columns
        }
        return transfers_df.withColumns(
            {**missing_cols, "txn_date": col("txn_time").cast("date")}
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        amount_magnitude = floor(log10(col("amount_sent").cast("double")))
        sort_keys = ["txn_date", amount_magnitude, "source_account", "transaction_id"]
        return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.options(**_BLOOM_FILTER_OPTIONS).partitionBy("txn_date").parquet(path)


def open_quarantine_table(spark: SparkSession, folder: str) -> BatchTable:
    """Open the table of rejected input lines under `folder`."""
    return BatchTable(
        spark, f"{folder}/quarantine", f"{LINE_SCHEMA}, reject_reason string"
    )


class LedgerStore:
    """The writable tables of a ledger directory; `snapshot` returns the read-only view."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.transfers = TransferTable(spark, f"{folder}/transfers")
        self.tables = {
            **{
                name: BatchTable(spark, f"{folder}/{name}", SCHEMAS[name])
                for name in PRIMARY_KEYS
            },
            "transfers": self.transfers,
        }
        self.quarantine = open_quarantine_table(spark, folder)
        self.opening_balances = KeyedTable(
            spark,
            f"{folder}/opening_balances",
            f"account_id string, currency string, sides bigint, balance {TOTAL_TYPE}",
            keys=["account_id", "currency"],
        )

    def create(self) -> None:
        """Create an empty directory for each ledger table that doesn't exist yet."""
        for table in self.tables.values():
            table.folder.create()

    def import_tables(self, source: Ledger, *table_names: str) -> None:
        """Initialize this ledger by copying the given tables (default: all five) from `source`."""

        def copy_table(name: str) -> None:
            table = self.tables[name]
            source_df = source.table(name)
            if table.batches() and not table.has("import"):
                raise ValueError(f"{table.folder.path} already holds rows")
            table.commit(
                "import",
                TransferTable.complete(source_df) if name == "transfers" else source_df,
            )

        self.create()
        run_concurrently(
            self.spark,
            {name: partial(copy_table, name) for name in table_names or PRIMARY_KEYS},
        )

    def snapshot(self) -> Ledger:
        """Return a `Ledger` over the committed data."""
        return Ledger(lambda name: self.tables[name].read())
