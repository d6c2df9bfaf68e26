"""Multi-pattern search for equal-length patterns in integer sequences (Wu and Manber, 1994)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerlens.llm.arrays import HASH_MULTIPLIER, concat_ranges, slice_by_size

_BLOCK_SIZE = 3
_SEGMENT_LENGTH = 256
_MAX_COMPARISONS = 1 << 18


class PatternTables(NamedTuple):
    """The pattern matrix, the shift table keyed by block hash, and a pattern index by suffix hash."""

    patterns: np.ndarray
    shifts: np.ndarray
    suffix_hashes: np.ndarray
    by_suffix: np.ndarray

    @property
    def length(self) -> int:
        return self.patterns.shape[1]


def build_tables(patterns: np.ndarray) -> PatternTables:
    """Build the lookup tables from a matrix with one pattern per row."""
    n_patterns, length = patterns.shape
    block_size = min(_BLOCK_SIZE, length)
    max_shift = min(length - block_size + 1, 255)
    shifts = np.full(16 << n_patterns.bit_length(), max_shift, np.uint8)
    pattern_ends = np.arange(n_patterns) * length + length - 1
    for shift in reversed(range(max_shift)):
        hashes = _hash_blocks(
            patterns.ravel(), pattern_ends - shift, block_size, len(shifts)
        )
        shifts[hashes] = shift
    by_suffix = np.argsort(hashes)
    return PatternTables(patterns, shifts, hashes[by_suffix], by_suffix)


def search(tables: PatternTables, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern index of every match, including overlapping matches."""
    ends, hashes = _find_candidate_ends(tables, symbols)
    bucket_starts = np.searchsorted(tables.suffix_hashes, hashes)
    bucket_sizes = (
        np.searchsorted(tables.suffix_hashes, hashes, "right") - bucket_starts
    )
    match_starts = [np.empty(0, np.int64)]
    match_pattern_ids = [np.empty(0, np.int64)]
    for batch in slice_by_size(bucket_sizes, _MAX_COMPARISONS):
        pattern_ids = tables.by_suffix[
            concat_ranges(bucket_starts[batch], bucket_sizes[batch])
        ]
        starts = np.repeat(ends[batch], bucket_sizes[batch]) - tables.length + 1
        for offset in range(tables.length):
            is_match = symbols[starts + offset] == tables.patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        match_starts.append(starts)
        match_pattern_ids.append(pattern_ids)
    return np.concatenate(match_starts), np.concatenate(match_pattern_ids)


def _find_candidate_ends(
    tables: PatternTables, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offsets of candidate matches and their block hashes.

    The scan is vectorized: each segment has its own cursor, and all cursors advance together.
    """
    block_size = min(_BLOCK_SIZE, tables.length)
    cursors = np.arange(tables.length - 1, len(symbols), _SEGMENT_LENGTH)
    limits = np.minimum(cursors + _SEGMENT_LENGTH, len(symbols))
    candidate_ends = [np.empty(0, np.int64)]
    candidate_hashes = [np.empty(0, np.int64)]
    while len(cursors):
        hashes = _hash_blocks(symbols, cursors, block_size, len(tables.shifts))
        shifts = tables.shifts[hashes]
        candidate_ends.append(cursors[shifts == 0])
        candidate_hashes.append(hashes[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        cursors, limits = cursors[cursors < limits], limits[cursors < limits]
    return np.concatenate(candidate_ends), np.concatenate(candidate_hashes)


def _hash_blocks(
    symbols: np.ndarray, ends: np.ndarray, block_size: int, size: int
) -> np.ndarray:
    """Hash the blocks that end at `ends` into [0, `size`). `size` must be a power of two."""
    state = np.zeros(len(ends), np.uint64)
    for offset in range(block_size):
        state = (state + symbols[ends - offset].astype(np.uint64)) * HASH_MULTIPLIER
    return (state >> (65 - size.bit_length())).view(np.int64)
