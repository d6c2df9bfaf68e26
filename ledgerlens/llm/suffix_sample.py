"""Sample suffixes at minimizers and convert suffix matches into byte ranges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ledgerlens.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64_view,
    flatten_bytes,
    is_run_start,
    merge_intervals,
    iter_chunks,
    rebatch_by_key,
)

SUFFIXES_SCHEMA = "doc_id bigint, start int, first int, last int, rank bigint"
PAIRS_SCHEMA = (
    "doc_id bigint, start int, rank bigint, offset int, next_rank bigint, span int"
)
EDGES_SCHEMA = "doc_id bigint, first int, last int, rank bigint, is_open boolean"
SPANS_SCHEMA = "doc_id bigint, start int, end int"

_MAX_STRIDE = 40
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _CHUNK_SIZE - 1)


class SuffixSampler:
    """Samples suffixes so that identical windows of `min_length` bytes get identical samples.

    The minimizer of a position is the suffix, among the next `stride`, whose first eight bytes have
    the lowest hash. Its initial rank is a hash of its first `prefix` bytes, which all lie within
    `reach` bytes of the position.
    """

    def __init__(self, min_length: int) -> None:
        if min_length < 20:
            raise ValueError("min_length must be at least 20 bytes")
        self.min_length = min_length
        self.stride = min(min_length // 20 * 4, _MAX_STRIDE)
        self.prefix = 2 * self.stride
        self.reach = self.stride - 1 + self.prefix

    def offsets(self) -> Iterator[int]:
        """Yield, for each doubling round, the minimum bytes covered by a rank inside a repeat."""
        covered_bytes = self.prefix
        while covered_bytes < self.min_length:
            yield covered_bytes
            covered_bytes = 2 * covered_bytes - self.stride + 1

    def suffixes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each sampled suffix with the `first` and `last` position it is the minimizer of."""
        for docs in iter_chunks(batches, 2 << 20):
            data, doc_offsets = flatten_bytes(docs["text"])
            if len(data) < self.min_length:
                continue
            ngrams = sliding_uint64_view(data)
            first, start = self._choices(ngrams)
            doc_index = np.searchsorted(doc_offsets, start, "right") - 1
            doc_start, doc_end = doc_offsets[doc_index], doc_offsets[doc_index + 1]
            last = np.minimum(np.append(first[1:], len(data)) - 1, doc_end - self.reach)
            first = np.maximum(first, doc_start)
            is_valid = (first <= last) & (doc_end - doc_start >= self.min_length)
            positions = {"start": start, "first": first, "last": last}
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].cast(pa.int64()).take(doc_index[is_valid]),
                    **{
                        name: (pos - doc_start)[is_valid].astype(np.int32)
                        for name, pos in positions.items()
                    },
                    "rank": self._fingerprints(ngrams, start[is_valid]),
                }
            )

    def _choices(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where the minimizer changes and the start of each new minimizer."""
        positions = np.arange(_CHUNK_SIZE + self.stride, dtype=np.uint64)
        first_chunks, start_chunks = [], []
        for chunk_offset in range(0, len(ngrams) - self.stride + 1, _CHUNK_SIZE):
            min_hashes = (
                ngrams[chunk_offset : chunk_offset + _CHUNK_SIZE + self.stride - 1]
                * HASH_MULTIPLIER
            )
            min_hashes &= ~_POSITION_MASK
            min_hashes |= positions[: len(min_hashes)]
            width = 1
            while width < self.stride:
                step = min(width, self.stride - width)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            run_starts = np.flatnonzero(is_run_start(min_hashes))
            first_chunks.append(chunk_offset + run_starts)
            start_chunks.append(
                chunk_offset
                + (min_hashes[run_starts] & _POSITION_MASK).astype(np.int64)
            )
        first = np.concatenate(first_chunks)
        start = np.concatenate(start_chunks)
        is_new = is_run_start(start)
        return first[is_new], start[is_new]

    def _fingerprints(self, ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, self.prefix, 8):
            hashes ^= ngrams[starts + offset]
            for shift in (32, 29):
                hashes *= HASH_MULTIPLIER
                hashes ^= hashes >> np.uint64(shift)
        return hashes.view(np.int64)

    def edges(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's window ranges from shared suffixes (`span` 0) and confirmed spans.

        Ranges with a null `rank` cover confirmed repeats. The rest hold candidate windows, whose
        sampled suffixes are all shared. `is_open` marks candidates with any unconfirmed bytes.
        """
        for batch in _sort_by_position(batches):
            global_offsets = _GlobalOffsets(batch)
            span = batch["span"].to_numpy()
            is_confirmed = span > 0
            starts = global_offsets.places("start")[is_confirmed]
            merged_starts, merged_ends = merge_intervals(
                starts, starts + span[is_confirmed]
            )
            confirmed_ranges = global_offsets.columns(
                first=merged_starts, last=merged_ends - self.min_length
            )
            null_ranks = pa.nulls(len(merged_starts), pa.int64())
            yield pa.record_batch(
                {
                    **confirmed_ranges,
                    "rank": null_ranks,
                    "is_open": np.zeros(len(merged_ends), bool),
                }
            )

            first = global_offsets.places("first")[~is_confirmed]
            last = global_offsets.places("last")[~is_confirmed]
            shared_end = _find_interval_end(first, *merge_intervals(first, last + 1))
            last = np.minimum(last, shared_end - 1 - (self.min_length - self.reach))
            is_candidate = first <= last
            first = first[is_candidate]
            last = last[is_candidate]
            yield pa.record_batch(
                {
                    **global_offsets.columns(first=first, last=last),
                    "rank": batch["rank"].to_numpy()[~is_confirmed][is_candidate],
                    "is_open": _find_interval_end(first, merged_starts, merged_ends)
                    < last + self.min_length,
                }
            )

    def spans(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the maximal byte spans covered by windows whose votes sum to more than 0."""
        for batch in rebatch_by_key(batches, "doc_id"):
            global_offsets = _GlobalOffsets(batch)
            votes = batch["vote"].to_numpy()
            events = np.concatenate(
                [global_offsets.places("first"), global_offsets.places("last") + 1]
            )
            positions, position_indices = np.unique(events, return_inverse=True)
            net_votes = np.cumsum(
                np.bincount(position_indices, np.concatenate([votes, -votes]))
            )
            repeat_indices = np.flatnonzero(net_votes > 0)
            ends = positions[repeat_indices + 1] - 1 + self.min_length
            start, end = merge_intervals(positions[repeat_indices], ends)
            yield pa.record_batch(global_offsets.columns(start=start, end=end))


def rank_pairs(
    batches: Iterable[pa.RecordBatch], offset: int
) -> Iterator[pa.RecordBatch]:
    """Pair each suffix's rank with that of the last remaining suffix within `offset` bytes.

    The two spans overlap or are adjacent, and the pair includes their distance, so equal pairs
    imply equal bytes.
    """
    for batch in _sort_by_position(batches):
        start = _GlobalOffsets(batch).places("start")
        span = batch["span"].to_numpy()
        next_index = (
            np.searchsorted(start, start + np.minimum(span, offset), "right") - 1
        )
        distance = (start[next_index] - start).astype(np.int32)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "start", "rank")},
                "offset": distance,
                "next_rank": batch["rank"].take(next_index),
                "span": distance + span[next_index],
            }
        )


def _sort_by_position(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "doc_id"):
        yield batch.take(np.argsort(_GlobalOffsets(batch).places("start")))


class _GlobalOffsets:
    """Maps document positions in a sorted batch to global offsets.

    Documents are spaced 2**32 apart so that ranges from different documents never merge.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._rows = batch
        doc_ids = batch["doc_id"].to_numpy()
        is_doc_start = is_run_start(doc_ids)
        self._ids = doc_ids[is_doc_start]
        self._origins = (np.cumsum(is_doc_start) - 1) << 32

    def places(self, column: str) -> np.ndarray:
        return self._origins + self._rows[column].to_numpy()

    def columns(self, **offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Convert global offsets back to `doc_id` and document-relative positions."""
        doc_id = self._ids[next(iter(offsets.values())) >> 32]
        return {
            "doc_id": doc_id,
            **{name: values.astype(np.int32) for name, values in offsets.items()},
        }


def _find_interval_end(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the end of the last interval starting at or before each position, or -1 if none."""
    return np.append(ends, -1)[np.searchsorted(starts, positions, "right") - 1]
