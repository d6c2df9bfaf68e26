"""Executor-side graph routines that process bounded batches of edges (columns `a` and `b`)."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def elect_leaders(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each vertex to the lowest-priority vertex in its task-local connected component."""
    for edges in _rebatch(batches, max_edges):
        vertices, a, b = _encode(edges)
        priority = np.empty(len(vertices), dtype=np.int64)
        priority[a], priority[b] = (
            edges["a_priority"].to_numpy(),
            edges["b_priority"].to_numpy(),
        )
        sort_order = np.argsort(priority)
        rank = np.argsort(sort_order)
        leader = sort_order[label_components(rank[a], rank[b], len(vertices))[rank]]
        yield pa.record_batch(
            {
                "vertex": vertices,
                "leader": vertices.take(leader),
                "priority": priority[leader],
            }
        )


def _rebatch(batches: Iterable[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= max_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _encode(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the endpoints, returning the distinct vertices and `a` and `b` indices."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    return endpoints.dictionary, a, b


def label_components(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Label each vertex in `range(size)` with the smallest vertex in its connected component."""
    root = np.arange(size)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
