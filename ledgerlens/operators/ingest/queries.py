"""Individual ingest steps over a folder's archived `transfer_lines` and `pattern_lines` tables.

Steps that persist their result write it under the shared checkpoint folder and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.ingest import lines, patterns
from ledgerlens.operators.ingest.archive import (
    read_archived_lines,
    read_archived_members,
    read_archived_transfers,
    restored_delivery,
)
from ledgerlens.plans.scratch import new_scratch_path, materialize
from ledgerlens.sources.ledger_store import LedgerStore


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected lines and their reasons to a quarantine table and return its contents."""
    quarantine = LedgerStore(spark, new_scratch_path(spark, "ledger")).quarantine
    quarantine.commit(
        "validation", lines.filter_rejected(read_archived_transfers(spark, folder))
    )
    return quarantine.read()


def link_transfers_to_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Persist and return the links between delivered transfers and their matching patterns."""
    parsed = materialize(read_archived_transfers(spark, folder))
    links_table = LedgerStore(spark, new_scratch_path(spark, "ledger")).tables[
        "transfer_patterns"
    ]
    links_table.commit(
        "links", patterns.link_lines(parsed, read_archived_members(spark, folder))
    )
    return links_table.read()


def attempt_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each attempt's size, time range and number of members found in the transfer files."""
    transfers = lines.filter_accepted(
        materialize(read_archived_transfers(spark, folder))
    )
    return patterns.build_attempt_profiles(
        read_archived_members(spark, folder), transfers
    )
