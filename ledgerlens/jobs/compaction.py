"""Compact the small batches written by streaming ingestion into a few large ones."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from ledgerlens.sources.ledger_store import LedgerStore

DEFAULT_TARGET_ROWS = 1_000_000_000


def compact(store: LedgerStore, target_rows: int = DEFAULT_TARGET_ROWS) -> list[str]:
    """Merge small batches into batches of at least `target_rows` where possible, preserving all rows.

    Each merged batch replaces its sources atomically, so the job is safe to interrupt and rerun.
    Replaced batches that `store` wrote itself are deleted. The directories of the other replaced
    batches are returned for the ledger's owner to clean up.
    """
    table = store.transfers
    row_counts = dict(table.scan().groupBy("batch").count().collect())
    for group in _group_batches(
        ((batch, row_counts.get(batch, 0)) for batch in table.batches()), target_rows
    ):
        if len(group) > 1:
            table.commit(
                f"compact-{uuid.uuid4().hex}", table.scan(group), replacing=group
            )
    return table.release_replaced()


def _group_batches(
    batch_sizes: Iterable[tuple[str, int]], target_rows: int
) -> Iterator[list[str]]:
    group, group_rows = [], 0
    for batch, row_count in batch_sizes:
        if row_count < target_rows:
            group = [*group, batch]
            group_rows = group_rows + row_count
        if group_rows >= target_rows:
            yield group
            group, group_rows = [], 0
    yield group
