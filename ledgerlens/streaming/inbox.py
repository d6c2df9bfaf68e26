"""The file source for all streams: an inbox directory that receives Parquet files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgerlens.model import SCHEMAS
from ledgerlens.plans.frames import run_concurrently
from ledgerlens.plans.sizing import ensure_min_parallelism
from ledgerlens.sources.folders import Folder

# Cap the file size so that all cores can read a wave in parallel, even if few tasks wrote it.
_WAVE_WRITE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": 250_000}


def read_inbox(
    spark: SparkSession,
    folder: str,
    table_name: str = "transfers",
    max_batch_bytes: int = 1 << 38,
) -> DataFrame:
    """Read the files under `folder` as a stream, using the declared schema of `table_name`."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.schema(SCHEMAS[table_name]).parquet(folder)


def replay_in_waves(
    df: DataFrame, order_column: str, folder: str, num_waves: int = 3
) -> Iterator[str]:
    """Replay a table into a new inbox in waves: ranges of a numeric column, of roughly equal size.

    Yields the inbox path after each wave is published. Live files can be added there afterwards.
    """
    spark = df.sparkSession
    staging = Folder(spark, f"{folder}-waiting")
    inbox = Folder(spark, folder)
    quantiles = df.approxQuantile(
        order_column, [index / num_waves for index in range(1, num_waves)], 0.01
    )
    bounds = [
        lit(quantile).cast(df.schema[order_column].dataType) for quantile in quantiles
    ]
    exceeds_bound = [
        lit(True),
        *(col(order_column) > bound for bound in bounds),
        lit(False),
    ]

    # Write each wave separately: one partitioned write would make every task sort its rows first.
    def write_wave(wave_id: int) -> int:
        wave_df = df.filter(exceeds_bound[wave_id] & ~exceeds_bound[wave_id + 1])
        observation = Observation()
        observed_df = ensure_min_parallelism(wave_df).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.options(**_WAVE_WRITE_OPTIONS).parquet(
            (staging / f"wave-{wave_id}").path
        )
        return observation.get["rows"]

    row_counts = run_concurrently(
        spark,
        {
            wave_id: partial(write_wave, wave_id)
            for wave_id in range(len(quantiles) + 1)
        },
    )
    inbox.create()
    for wave_id, row_count in row_counts.items():
        if row_count:
            (staging / f"wave-{wave_id}").publish_as(inbox / f"wave-{wave_id}")
            yield inbox.path
