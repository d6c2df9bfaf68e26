"""Parquet tables with atomic, idempotent batch commits, so that failed jobs are safe to rerun.

Each batch is written to a hidden staging directory and renamed to `batch=<number>-<label>`. Readers
never see a partial batch, and labels that are already committed are skipped. Data is never
overwritten: to update rows, a new batch lists the directories it replaces. A table supports one
writer at a time and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, row_number, struct

from ledgerlens.sources.folders import Folder

_BATCH_PREFIX = "batch="
_SNAPSHOT_LABEL = "snapshot"
# A replacement batch has this suffix after its number and lists what it replaces in this manifest.
_REPLACING, _NOTE = "r", "_replaces.json"


def _parse_batch_label(batch: str) -> str:
    return batch.split("-", 1)[1]


def is_replacing(batch: str) -> bool:
    """Return whether a batch replaces earlier batches or partitions."""
    return batch.split("-", 1)[0].endswith(_REPLACING)


class _OwnedBatch(Folder):
    """A batch directory written by the current run, which is therefore allowed to delete it."""

    def remove(self) -> None:
        self._system.delete(self._location, True)


class BatchTable:
    """A fixed-schema Parquet table written in atomic batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._written: dict[str, _OwnedBatch] = {}

    def batches(self) -> list[str]:
        """Return the names of committed batches that aren't fully replaced, oldest first."""
        batch_names, replaced = self._state()
        return [name for name in batch_names if name not in replaced]

    def labels(self) -> list[str]:
        """Return the labels of all batches ever committed, oldest first."""
        batch_names, replaced = self._state()
        return [
            _parse_batch_label(name)
            for name in sorted({*batch_names, *replaced})
            if "/" not in name
        ]

    def has(self, label: str) -> bool:
        """Return whether a batch with this label was committed, even if it was later replaced."""
        return label in self.labels()

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later commits."""
        return self.scan().drop("batch")

    def read_batch(self, label: str) -> DataFrame:
        """Return the rows committed under `label` that haven't been replaced."""
        return self.scan(
            [b for b in self.batches() if _parse_batch_label(b) == label]
        ).drop("batch")

    def scan(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows of the given batches (default: all) with a `batch` column."""
        batch_names, replaced = self._state()
        partially_replaced = {subdir.split("/")[0] for subdir in replaced} - replaced
        active_dirs = [
            subdir
            for batch in (batch_names if batches is None else batches)
            for subdir in (
                self.partitions(batch) if batch in partially_replaced else [batch]
            )
            if subdir not in replaced
        ]
        reader = self.spark.read.schema(f"{self.schema}, batch string")
        if active_dirs:
            reader = reader.option("basePath", self.folder.path)
        return reader.parquet(*map(self._path_of, active_dirs))

    def partitions(self, batch: str) -> list[str]:
        """List a batch's partition directories as `<batch>/<column>=<value>`."""
        names = Folder(self.spark, self._path_of(batch)).names()
        return [f"{batch}/{name}" for name in names if "=" in name]

    def commit(
        self,
        label: str,
        df: DataFrame,
        check: Callable[[], None] | None = None,
        replacing: Iterable[str] | None = None,
    ) -> int:
        """Append `df` unless `label` is already committed, and return the batch's row count.

        The batches or `partitions` in `replacing` are dropped from the table in the same commit.
        `check` runs between staging and publishing; if it raises, readers see no change.
        """
        if not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a batch label takes letters, digits, '-' and '_', not {label!r}"
            )
        if self.has(label):
            return self.read_batch(label).count()
        fields = self.scan([]).drop("batch").schema
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in fields)
        )
        batch_names, replaced = self._state()
        batch_number = int(batch_names[-1][:9]) + 1 if batch_names else 0
        batch_name = (
            f"{batch_number:09d}{'' if replacing is None else _REPLACING}-{label}"
        )
        observation = Observation()
        target_dir = _OwnedBatch(self.spark, self._path_of(batch_name))
        staging_dir = target_dir.pending_twin()
        self._write(
            self._arrange(typed_df).observe(observation, count("*").alias("rows")),
            staging_dir.path,
        )
        if replacing is not None:
            manifest = {
                "replaced": sorted(replaced.union(replacing)),
                **self._facts_to_keep(),
            }
            staging_dir.write_text(_NOTE, json.dumps(manifest))
        if check:
            check()
        staging_dir.publish_as(target_dir)
        self._written[batch_name] = target_dir
        return observation.get["rows"]

    def release_replaced(self) -> list[str]:
        """Delete replaced batches written by this instance; return the remaining replaced paths.

        Those are no longer part of the table; their owner can delete them once no reader is active.
        """
        _, replaced = self._state()
        for name in replaced.intersection(self._written):
            self._written.pop(name).remove()
        paths = map(self._path_of, sorted(replaced))
        return [path for path in paths if Folder(self.spark, path).exists()]

    def _state(self) -> tuple[list[str], set[str]]:
        """Return the batch names and the cumulative replaced set from the latest manifest."""
        entries = self.folder.names()
        batch_names = [
            name.removeprefix(_BATCH_PREFIX)
            for name in entries
            if name.startswith(_BATCH_PREFIX)
        ]
        latest_replacement = max(filter(is_replacing, batch_names), default=None)
        return batch_names, set(
            self._note(latest_replacement)["replaced"] if latest_replacement else ()
        )

    def _note(self, batch: str) -> dict:
        return json.loads(Folder(self.spark, self._path_of(batch)).read_text(_NOTE))

    def _path_of(self, subdir: str) -> str:
        return f"{self.folder.path}/{_BATCH_PREFIX}{subdir}"

    def _facts_to_keep(self) -> dict:
        return {}

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class _SortedBatchTable(BatchTable):
    """A batch table whose files are sorted by the first column to enable Parquet page skipping."""

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(df.columns[0])


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Each batch holds only changed rows, and readers take the latest version of each key. After
    `max_changes` batches, the current rows are compacted into a snapshot that readers start from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 24,
    ) -> None:
        self._log = _SortedBatchTable(spark, path, f"{schema}, withdrawn boolean")
        self._keys = list(keys)
        self._max_changes = max_changes

    def has(self, label: str) -> bool:
        """Return whether the changes with this label are committed."""
        return self._log.has(label)

    def is_untouched(self) -> bool:
        """Return whether the table has no commits."""
        return not self._log.batches()

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the Parquet scan."""
        batches = self._live_batches()
        versions_df = self._log.scan(batches)
        if len(batches) > 1:
            latest_first_window = Window.partitionBy(*self._keys).orderBy(desc("batch"))
            versions_df = versions_df.withColumn(
                "age", row_number().over(latest_first_window)
            )
            versions_df = versions_df.filter("age = 1")
        return versions_df.filter(~col("withdrawn")).drop("withdrawn", "batch", "age")

    def upsert(self, label: str, df: DataFrame) -> int:
        """Insert the rows of `df`, replacing existing rows that have the same key."""
        return self._commit(label, df.withColumn("withdrawn", lit(False)))

    def replace(self, label: str, old_df: DataFrame, new_df: DataFrame) -> int:
        """Replace the existing rows in `old_df` with `new_df`, writing only the diff."""
        value_cols = [name for name in old_df.columns if name not in self._keys]
        # Struct equality treats null fields as equal, which makes the join null-safe.
        join_key = struct(*self._keys).alias("key")
        before_df = old_df.select(join_key, struct(*value_cols).alias("before"))
        after_df = new_df.select(join_key, struct(*value_cols).alias("after"))
        changes_df = (
            before_df.join(after_df, "key", "full")
            .filter(~col("before").eqNullSafe(col("after")))
            .select("key.*", "after.*", col("after").isNull().alias("withdrawn"))
        )
        return self._commit(label, changes_df)

    def _commit(self, label: str, changes_df: DataFrame) -> int:
        row_count = self._log.commit(label, changes_df)
        if len(self._live_batches()) > self._max_changes:
            snapshot_df = self.read().withColumn("withdrawn", lit(False))
            self._log.commit(f"{_SNAPSHOT_LABEL}-{label}", snapshot_df)
        return row_count

    def _live_batches(self) -> list[str]:
        batches = self._log.batches()
        snapshot_indices = [
            i
            for i, b in enumerate(batches)
            if _parse_batch_label(b).startswith(f"{_SNAPSHOT_LABEL}-")
        ]
        return batches[max(snapshot_indices, default=0) :]
