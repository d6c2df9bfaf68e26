"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, makes it resilient to executor loss, and gives the
optimizer accurate size statistics for broadcast decisions.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import cycle
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.folders import Folder

_ROOT_LOCK = threading.Lock()
_MAX_LEVEL_FOLDERS = 16
_MIN_REDUCTION_RATIO = 0.2
_SCOPED_TABLES: ContextVar[list[ScratchTable]] = ContextVar("made_in_block")
_ROW_COUNTS: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    with _ROOT_LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root:
            return root.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="ledgerlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


class _OwnedFolder(Folder):
    """A uniquely named directory created by this run, and therefore safe to delete."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "step"))

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


class ScratchTable:
    """A DataFrame stored in the scratch directory until it is discarded or the application exits.

    `rows` reads it back. `count` and the aggregates in `metrics` are collected during the write.
    """

    _codec: str | None = None

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        spark = df.sparkSession
        self._folder = _OwnedFolder(spark)
        self.path = self._folder.path
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = df.observe(observation, F.count("*").alias("count"), *metric_cols)
        observed_df.write.parquet(self.path, compression=self._codec)
        self._folder.remove_at_exit()
        self.rows = spark.read.schema(df.schema).parquet(self.path)
        self._observation = _ROW_COUNTS[self.rows] = observation
        _SCOPED_TABLES.get([]).append(self)

    @property
    def metrics(self) -> dict:
        return self._observation.get

    @property
    def count(self) -> int:
        return self.metrics["count"]

    def discard(self) -> None:
        """Delete the table's files. `rows` can't be read afterwards."""
        self._folder.remove()


class CompressedScratchTable(ScratchTable):
    """A zstd-compressed `ScratchTable`, for data large enough that storage outweighs CPU cost."""

    _codec = "zstd"


@contextmanager
def discarding_intermediates() -> Iterator[Callable[[ScratchTable], ScratchTable]]:
    """Discard the scratch tables created in this block on exit.

    Yields a function that keeps a table by moving it to the enclosing scope.
    """
    scoped_tables: list[ScratchTable] = []
    parent_tables = _SCOPED_TABLES.get([])

    def keep(table: ScratchTable) -> ScratchTable:
        scoped_tables.remove(table)
        parent_tables.append(table)
        return table

    token = _SCOPED_TABLES.set(scoped_tables)
    try:
        yield keep
    finally:
        _SCOPED_TABLES.reset(token)
        for table in scoped_tables:
            table.discard()


def read_scratch_tables(tables: list[ScratchTable]) -> DataFrame:
    """Read several scratch tables with the same schema in a single scan."""
    first = tables[0].rows
    return first.sparkSession.read.schema(first.schema).parquet(
        *(table.path for table in tables)
    )


class LevelTable:
    """An append-only table that stores any number of search levels, added one at a time."""

    def __init__(self, first: DataFrame) -> None:
        self._parts = [ScratchTable(first)]

    @property
    def newest(self) -> ScratchTable:
        return self._parts[-1]

    @property
    def rows(self) -> DataFrame:
        """All levels so far. Valid only for computing the next level, as `add` may compact them."""
        return read_scratch_tables(self._parts)

    def add(self, level_df: DataFrame) -> None:
        """Append the next level, periodically compacting older levels to limit the file count."""
        new_part = ScratchTable(level_df)
        if len(self._parts) >= _MAX_LEVEL_FOLDERS:
            compacted = ScratchTable(self.rows)
            for part in self._parts:
                part.discard()
            self._parts = [compacted]
        self._parts.append(new_part)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and return the stored copy."""
    return ScratchTable(df).rows


def prune_iteratively(
    df: DataFrame, *filters: Callable[[DataFrame], DataFrame]
) -> ScratchTable:
    """Apply `filters` round-robin until a pass removes less than `_MIN_REDUCTION_RATIO` of rows.

    The row count shrinks geometrically while iteration continues, so the total cost is a bounded
    multiple of the first pass.
    """
    filter_cycle = cycle(filters)
    current = ScratchTable(next(filter_cycle)(df))
    while current.count:
        previous = current
        current = ScratchTable(next(filter_cycle)(current.rows))
        previous.discard()
        if current.count > (1 - _MIN_REDUCTION_RATIO) * previous.count:
            break
    return current


def has_known_count_within(df: DataFrame, limit: int) -> bool:
    """Return whether `df` is a scratch table with a recorded row count of at most `limit`."""
    return df in _ROW_COUNTS and _ROW_COUNTS[df].get["count"] <= limit
