"""Readers for deliveries archived in a folder as tables of raw lines instead of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.ingest import lines, patterns
from ledgerlens.plans.scratch import new_scratch_path, materialize
from ledgerlens.plans.sizing import ensure_min_parallelism
from ledgerlens.sources.delivery import restore_files
from ledgerlens.sources.tables import read_table


def read_archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `transfer_lines` table, dropping header lines."""
    return lines.drop_headers(
        ensure_min_parallelism(read_table(spark, folder, "transfer_lines"))
    )


def read_archived_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the archived transfer lines."""
    return lines.parse_for_loading(read_archived_lines(spark, folder))


def read_archived_members(spark: SparkSession, folder: str) -> DataFrame:
    """Read the member transfers of each laundering attempt in the `pattern_lines` table."""
    parsed = lines.parse_lines(read_table(spark, folder, "pattern_lines"))
    return materialize(patterns.extract_block_members(materialize(parsed)))


def restored_delivery(spark: SparkSession, folder: str, table: str) -> str:
    """Restore an archived table of lines to text files and return the output folder."""
    return restore_files(
        read_table(spark, folder, table), new_scratch_path(spark, table)
    )
