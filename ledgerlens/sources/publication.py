"""Atomic publishing of an output directory of named results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.plans.frames import run_concurrently
from ledgerlens.sources.folders import Folder


class StagedOutput:
    """Stages results in a hidden sibling of `folder` until `publish` renames it into place.

    Failed jobs are therefore safe to rerun, and published results are never overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._final = Folder(spark, folder)
        if self._final.exists():
            raise FileExistsError(f"{folder} exists already")
        self._pending = self._final.pending_twin()
        self._schemas: dict[str, StructType] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Stage `df` in its own subdirectory and return the staged copy, valid until `publish`."""
        df.write.parquet((self._pending / name).path)
        self._schemas[name] = df.schema
        return self._read(self._pending, name)

    def write_each(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and `write` several results concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return run_concurrently(
            self._spark, {name: partial(build_and_write, name) for name in builders}
        )

    def publish(self) -> dict[str, DataFrame]:
        """Publish all results atomically and read them back from their final location."""
        self._pending.publish_as(self._final)
        return {name: self._read(self._final, name) for name in sorted(self._schemas)}

    def _read(self, folder: Folder, name: str) -> DataFrame:
        return self._spark.read.schema(self._schemas[name]).parquet(
            (folder / name).path
        )
