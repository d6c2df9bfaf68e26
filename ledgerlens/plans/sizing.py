"""Partition sizing and broadcast checks based on plan statistics; none of them triggers a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MAX_GROUP_ROWS_CONF = "spark.ledgerlens.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Target input bytes per task for tables that hold mostly IDs, at only a few bytes per row.
ID_TASK_BYTES = 1 << 19

_STORED_BYTES_PER_ROW = 32
_MIN_BLOCK_ROWS = 12_000
_MIN_TASK_BYTES = 1 << 20
_GROUPING_TASK_BYTES = 8 << 20
_JOINING_TASK_BYTES = 16 << 20


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the approximate row count above which a key is split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest source table in the DataFrame's plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def estimate_cache_partitions(df: DataFrame) -> int:
    """Estimate a partition count for cached data, where Spark can't coalesce small partitions."""
    spark = df.sparkSession
    num_partitions = max(
        _input_bytes(df) // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return min(num_partitions, get_shuffle_partitions(spark))


def _estimate_task_count(df: DataFrame, task_bytes: int) -> int:
    """Return the task count at `task_bytes` of input per task, or 0 if the size is unknown."""
    size_bytes = _input_bytes(df)
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return size_bytes // task_bytes + 1 if size_bytes < default_size else 0


def repartition_by_input_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, scaling the partition count to keep the input per task constant.

    Spark sizes tasks by compressed shuffle bytes, which are very low for narrow rows. In a chain
    of aggregations and windows, those rows take about 30 times as much memory.
    """
    spark = df.sparkSession
    num_tasks = _estimate_task_count(df, _GROUPING_TASK_BYTES)
    if num_tasks > min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return df.repartition(num_tasks, *keys)
    return df.repartition(*keys)


def join_with_sized_partitions(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    task_bytes: int = _JOINING_TASK_BYTES,
) -> DataFrame:
    """Join on `keys`, repartitioning first if the input needs more shuffle partitions."""
    num_tasks = 0 if left_df.isStreaming else _estimate_task_count(left_df, task_bytes)
    if num_tasks > get_shuffle_partitions(left_df.sparkSession):
        left_df = left_df.repartition(num_tasks, *keys)
        right_df = right_df.repartition(num_tasks, *keys)
    return left_df.join(right_df, list(keys), how)


def estimate_block_rows(df: DataFrame) -> int:
    """Estimate how many consecutive lines per block give each shuffle partition several blocks."""
    spark = df.sparkSession
    target_rows = (
        _input_bytes(df) // _STORED_BYTES_PER_ROW // (4 * get_shuffle_partitions(spark))
    )
    return min(max(target_rows, _MIN_BLOCK_ROWS), get_max_group_rows(spark))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a DataFrame's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if _input_bytes(df) < cores * _MIN_TASK_BYTES else df


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance the output of a large, heavily filtered scan to avoid writing many small files."""
    return df.hint("rebalance")
