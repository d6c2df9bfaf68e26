"""Helpers for combining DataFrames, building structs and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

Key = TypeVar("Key")
Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def make_struct(**fields: Column | str) -> Column:
    """Build a struct with the given field names. String values are treated as column names."""
    columns = {name: col(v) if isinstance(v, str) else v for name, v in fields.items()}
    return struct(*(column.alias(name) for name, column in columns.items()))


def explode_structs(*structs: Column) -> Column:
    """Return a generator column that emits one row per struct, avoiding a union's extra scans."""
    return inline(array(*structs))


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark jobs concurrently and wait for all results, propagating any failure."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(job)) for job in jobs.values()
        ]
        return {key: future.result() for key, future in zip(jobs, futures)}
