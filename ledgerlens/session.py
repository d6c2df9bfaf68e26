"""SparkSession configuration tuned for ledger workloads.

These settings only affect performance and memory usage, so any other session also works.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The risk score alone compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
}

CLUSTER_SETTINGS = {
    # Streaming totals keep one state row per account and currency, which may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session: local with `local_cores` cores, or on the `spark-submit` master."""
    builder = SparkSession.builder.appName("ledgerlens").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    else:
        builder = builder.config(map=CLUSTER_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
