"""Bit-level context-mixing model, vectorized across texts.

Three predictors count the bytes that follow a context: the previous two bytes (order 2), the
previous four (order 4), and the current word prefix (at most its last eight bytes). Contexts are
keyed by their raw bytes, so there are no collisions. All log odds refer to the observed bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import as_strided

from ledgerlens.llm.arrays import (
    HASH_MULTIPLIER,
    counts_to_offsets,
    sliding_uint64_view,
    flatten_bytes,
    translate_ascii,
)

# Each text is left-padded with eight spaces, so that no context crosses a text boundary.
_CONTEXT_PADDING = " " * 8
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()

# Large arrays are processed in chunks, so that intermediate results stay in the CPU cache.
_CHUNK_SIZE = 1 << 15

_PSEUDO_COUNT = 0.3
_ODDS_SCALE = 14
_RECENT_SLOT_BITS = 12

# Initial mixer weights for the three context predictors and the per-text match model.
_INITIAL_WEIGHTS = (0.15, 0.25, 0.6, 0.0)
_MIXER_LEARNING_RATE = 0.008
_REFINER_LEARNING_RATE = 0.0005
_REFINER_LEVELS = 12

# Texts are processed in parallel lanes in fixed-size steps, with a weight update after each step.
STEP_BYTES = 64
_LANES = 96
# Maximum number of steps per batched odds lookup. This only affects performance.
_MAX_SEGMENT_STEPS = 16

# Returns a predictor's `log_odds` for arrays of contexts and next bytes.
OddsLookup = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized, padded input bytes, with the start offset and length of each text."""
    trimmed = pc.ascii_trim_whitespace(translate_ascii(texts, _NORMALIZATION_TABLE))
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(_CONTEXT_PADDING, trimmed, "\n", "")
    )
    is_extra_space = data == _SPACE
    is_extra_space[1:] &= data[:-1] == _SPACE
    is_extra_space[offsets[:-1, None] + np.arange(len(_CONTEXT_PADDING))] = False
    offsets = offsets - np.flatnonzero(is_extra_space).searchsorted(offsets)
    return (
        data[~is_extra_space],
        offsets[:-1] + len(_CONTEXT_PADDING),
        np.diff(offsets) - len(_CONTEXT_PADDING),
    )


def count_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Table:
    """Count the occurrences (`seen`) of each `byte` by `predictor` and preceding `context`."""
    pairs = _extract_pairs(data)
    ends = (starts + lengths)[:-1] - len(_CONTEXT_PADDING)
    long_counts = _count_pairs(pairs.long)
    deep_counts = _count_pairs(pairs.deep)
    # Exclude padding from the counts. Only the first byte of each padding run can have a deep pair.
    np.subtract.at(
        long_counts,
        pairs.long.numbers[ends[:, None] + np.arange(len(_CONTEXT_PADDING))],
        1,
    )
    deep_offsets = counts_to_offsets(
        [np.count_nonzero(mask) for mask in np.split(pairs.is_deep, ends)]
    )[1:-1]
    np.subtract.at(
        deep_counts, pairs.deep.numbers[deep_offsets[pairs.is_deep[ends]]], 1
    )
    short_counts = np.bincount(pairs.short.numbers, long_counts)
    shallow_counts = np.bincount(pairs.shallow.numbers, long_counts[pairs.has_space])
    predictor_counts = zip(
        pairs.by_predictor(),
        (short_counts, long_counts, np.concatenate([shallow_counts, deep_counts])),
    )
    table = pa.concat_tables(
        _build_table(
            predictor, context, byte=byte.astype(np.int16), seen=seen.astype(np.int64)
        )
        for (predictor, context, byte), seen in predictor_counts
    )
    return table.filter(pc.greater(table["seen"], 0))


def merge_counts(
    predictor: int, context: np.ndarray, byte: np.ndarray, seen: np.ndarray
) -> pa.Table:
    """Sum partial counts by (context, byte), and add each context's total count as `uses`."""
    pairs = _deduplicate_pairs(context, byte)
    pair_totals = np.bincount(pairs.numbers, seen).astype(np.int64)
    _, context_ids = _distinct(pairs.context)
    context_totals = np.bincount(context_ids, pair_totals).astype(np.int64)[context_ids]
    byte = pairs.byte.astype(np.int16)
    return _build_table(
        predictor, pairs.context, byte=byte, seen=pair_totals, uses=context_totals
    )


def iter_required_pairs(
    data: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each predictor with the contexts and bytes that `compute_bits_from_odds` will look up."""
    return _extract_pairs(data).by_predictor()


def compute_bits_from_counts(
    counts: pa.Table, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the number of bits an arithmetic coder would need to encode each text."""
    return compute_bits_from_odds(partial(log_odds, counts), data, starts, lengths)


def compute_bits_from_odds(
    lookup_odds: OddsLookup, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Like `compute_bits_from_counts`, but using a log-odds lookup instead of raw counts."""
    pairs = _extract_pairs(data)
    short_odds, long_odds, word_odds = (
        lookup_odds(*query) for query in pairs.by_predictor()
    )
    odds_by_long_id = np.column_stack([short_odds.take(pairs.short.numbers), long_odds])
    odds_by_word_id = pairs.by_number_in_word(word_odds)
    long_ids = pairs.long.numbers
    word_ids = pairs.in_word()
    del pairs
    bits = 8.0 * lengths
    longest_first = np.argsort(-lengths)
    for batch_start in range(0, len(starts), _LANES):
        batch_ids = longest_first[batch_start : batch_start + _LANES]
        model = _AdaptiveModelState(len(batch_ids))
        for n_texts, offset, size in _iter_segments(lengths[batch_ids]):
            text_ids = batch_ids[:n_texts]
            segment_starts = starts[text_ids] + offset - len(_CONTEXT_PADDING)
            segment_long_ids, segment_word_ids = (
                _gather_columns(ids, segment_starts, size, np.intp)
                for ids in (long_ids, word_ids)
            )
            # Pack each byte into the low byte of a uint64, with the seven preceding bytes above it.
            byte_windows = _gather_columns(
                sliding_uint64_view(data)[1:].view(">u8"),
                segment_starts,
                size,
                np.uint64,
            )
            predictor_odds = [
                *odds_by_long_id.take(segment_long_ids, 0).transpose(2, 0, 1).copy(),
                odds_by_word_id.take(segment_word_ids),
            ]
            bits[text_ids] -= model.read(
                predictor_odds, byte_windows, lengths[text_ids] - offset
            )
    return bits


def _iter_segments(lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield (active text count, byte offset, size) per segment. `lengths` must be descending."""
    offset = 0
    while n_texts := np.count_nonzero(lengths > offset):
        n_steps = min(
            -((offset - lengths[n_texts - 1]) // STEP_BYTES), _MAX_SEGMENT_STEPS
        )
        yield n_texts, offset, n_steps * STEP_BYTES
        offset += n_steps * STEP_BYTES


def _gather_columns(
    values: np.ndarray, first: np.ndarray, size: int, kind: type
) -> np.ndarray:
    """Gather a column of `size` values from each start index in `first`, zero-padding past the end."""
    if first.max() + size <= len(values):
        rows = as_strided(values, (len(values) - size + 1, size), 2 * values.strides)[
            first
        ]
    else:
        rows = np.zeros((len(first), size), values.dtype)
        for row, start in zip(rows, first):
            row[: len(values) - start] = values[start : start + size]
    return rows.T.astype(kind, order="C")


class _DistinctPairs(NamedTuple):
    """Distinct (context, next byte) pairs. `numbers` maps each input pair to its distinct pair id."""

    context: np.ndarray
    byte: np.ndarray
    numbers: np.ndarray


class _TextPairs(NamedTuple):
    """The (context, next byte) pairs for all positions after the initial padding.

    `long` (order-4) pairs are extracted at every position. The `short` (order-2) pairs are derived
    from them, as are the word predictor's `shallow` pairs, whose order-4 context contains a space
    (`has_space`). Only that predictor's `deep` pairs need a second pass over the text, at positions
    at least four bytes into a word (`is_deep`).
    """

    long: _DistinctPairs
    short: _DistinctPairs
    has_space: np.ndarray
    shallow: _DistinctPairs
    is_deep: np.ndarray
    deep: _DistinctPairs

    def by_predictor(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each predictor id with its contexts and next bytes."""
        for predictor, pair_sets in enumerate(
            [[self.short], [self.long], [self.shallow, self.deep]]
        ):
            contexts, next_bytes, _ = zip(*pair_sets)
            yield predictor, np.concatenate(contexts), np.concatenate(next_bytes)

    def in_word(self) -> np.ndarray:
        """Return each position's deep pair id (offset past the long ids), or else its long pair id."""
        pair_ids, offset = self.long.numbers.copy(), 0
        for chunk in _chunk_slices(len(pair_ids)):
            positions = np.flatnonzero(self.is_deep[chunk])
            deep_ids = self.deep.numbers[offset : offset + len(positions)]
            pair_ids[chunk][positions] = deep_ids + len(self.long.byte)
            offset += len(positions)
        return pair_ids

    def by_number_in_word(self, values: np.ndarray) -> np.ndarray:
        """Reindex the word predictor's per-pair values for lookup by the ids from `in_word`."""
        values_by_long_id = np.zeros(len(self.long.byte), values.dtype)
        values_by_long_id[self.has_space] = values.take(self.shallow.numbers)
        return np.concatenate([values_by_long_id, values[len(self.shallow.byte) :]])


def _extract_pairs(data: np.ndarray) -> _TextPairs:
    byte = data[len(_CONTEXT_PADDING) :]
    history = sliding_uint64_view(data)[:-1].view(">u8")
    context_bytes = data[len(_CONTEXT_PADDING) - 4 : -1]
    order4_contexts = np.ndarray(len(byte), ">u4", context_bytes, strides=(1,))
    is_word_byte = context_bytes != _SPACE
    is_deep = (
        is_word_byte[:-3] & is_word_byte[1:-2] & is_word_byte[2:-1] & is_word_byte[3:]
    )

    def get_long_pairs(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        return order4_contexts[chunk].astype(np.uint32), byte[chunk]

    def get_deep_pairs(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(is_deep[chunk])
        return _current_word_prefix(
            history[chunk].astype(np.uint64).take(positions)
        ), byte[chunk].take(positions)

    size = len(byte)
    n_deep = np.count_nonzero(is_deep)
    long = _factorize_pairs(
        map(get_long_pairs, _chunk_slices(size)), np.uint32, size, size // 24
    )
    deep = _factorize_pairs(
        map(get_deep_pairs, _chunk_slices(size)), np.uint64, n_deep, n_deep // 2
    )
    short = _deduplicate_pairs(long.context & 0xFFFF, long.byte)
    has_space = _space_mask(long.context) != 0
    shallow = _deduplicate_pairs(
        _current_word_prefix(long.context[has_space]), long.byte[has_space]
    )
    return _TextPairs(long, short, has_space, shallow, is_deep, deep)


def _count_pairs(pairs: _DistinctPairs) -> np.ndarray:
    counts = np.zeros(len(pairs.byte), np.int32)
    np.add.at(counts, pairs.numbers, np.int32(1))
    return counts


def _space_mask(history: np.ndarray) -> np.ndarray:
    """Return uint64 masks in which each space byte is 1 and every other byte is 0."""
    return (history.view(np.uint8) == _SPACE).view(np.uint64)


def _current_word_prefix(history: np.ndarray) -> np.ndarray:
    """Zero the bytes before the last space in each 8-byte window (most recent byte lowest)."""
    spaces = _space_mask(history)
    return history.view(np.uint64) & ((spaces ^ (spaces - 1)) << 7 | 127)


def _deduplicate_pairs(context: np.ndarray, byte: np.ndarray) -> _DistinctPairs:
    context, byte = context.view(np.uint64), byte.astype(np.uint8, copy=False)
    chunks = ((context[chunk], byte[chunk]) for chunk in _chunk_slices(len(byte)))
    return _factorize_pairs(chunks, np.uint64, len(byte), len(byte))


def _factorize_pairs(
    pieces: Iterable[tuple[np.ndarray, np.ndarray]],
    kind: type,
    size: int,
    min_slots: int,
) -> _DistinctPairs:
    """Assign exact ids to `size` pairs, given as (context, byte) chunks.

    `kind` is the unsigned dtype of the contexts. Most pairs are resolved in a direct-mapped hash
    table of at least `min_slots` slots, which is several times faster than dictionary encoding.
    Only pairs with a hash collision fall back to dictionary encoding.
    """
    context_bits = np.iinfo(kind).bits
    slot_bits = max(int(min_slots).bit_length(), 8)
    multiplier = kind(HASH_MULTIPLIER >> (64 - context_bits))
    hash_table = np.full(1 << slot_bits, -1, np.int32)
    contexts = np.empty(len(hash_table), kind)
    next_bytes = np.empty(len(hash_table), np.uint8)
    pair_ids = np.empty(size, np.int32)
    n_distinct = 0
    offset = 0
    overflow = [(np.empty(0, np.intp), contexts[:0], next_bytes[:0])]
    for context, byte in pieces:
        # Pairs with the same context never share a slot, so comparing contexts detects collisions.
        slots = ((context * multiplier >> (context_bits - slot_bits)) ^ byte).astype(
            np.intp
        )
        chunk_ids = hash_table.take(slots)
        misses = np.flatnonzero(chunk_ids < 0)
        empty_slots = slots.take(misses)
        hash_table[empty_slots] = misses.astype(np.int32)
        inserted = misses.compress(hash_table.take(empty_slots) == misses)
        new_ids = slice(n_distinct, n_distinct + len(inserted))
        hash_table[slots.take(inserted)] = np.arange(
            new_ids.start, new_ids.stop, dtype=np.int32
        )
        contexts[new_ids], next_bytes[new_ids] = context.take(inserted), byte.take(
            inserted
        )
        chunk_ids[misses] = hash_table.take(empty_slots)
        pair_ids[offset : offset + len(chunk_ids)] = chunk_ids
        collisions = np.flatnonzero(contexts.take(chunk_ids) != context)
        overflow.append(
            (offset + collisions, context.take(collisions), byte.take(collisions))
        )
        n_distinct = new_ids.stop
        offset = offset + len(chunk_ids)
    overflow_rows, context, byte = map(np.concatenate, zip(*overflow))
    overflow_contexts, context_ids = _distinct(context.astype(np.int64))
    keys, key_ids = _distinct(_keys(context_ids, byte))
    pair_ids[overflow_rows] = n_distinct + key_ids
    return _DistinctPairs(
        np.concatenate(
            [contexts[:n_distinct].astype(np.int64), overflow_contexts[keys >> 8]]
        ),
        np.concatenate([next_bytes[:n_distinct], keys.astype(np.uint8)]),
        pair_ids,
    )


def _chunk_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_SIZE) for start in range(0, length, _CHUNK_SIZE)
    )


def log_odds(
    counts: pa.Table, predictor: int, context: np.ndarray, byte: np.ndarray
) -> np.ndarray:
    """Return the scaled log odds of each bit of each pair's byte, packed as eight signed bytes."""
    pairs = _deduplicate_pairs(context, byte)
    contexts, pair_context_ids = _distinct(pairs.context)
    row_context_ids, rows = _lookup_context_rows(counts, predictor, contexts)
    row_keys, row_order = _sort_with_indices(
        _keys(row_context_ids, rows["byte"].to_numpy())
    )
    query_keys, query_order = _sort_with_indices(_keys(pair_context_ids, pairs.byte))
    prefix_sums = counts_to_offsets(rows["seen"].to_numpy()[row_order])
    odds = np.empty((len(query_keys), 8), np.int8)
    # Each bit narrows the range to the context's rows whose byte matches the bit prefix so far.
    low = row_keys.searchsorted(query_keys & -256)
    high = row_keys.searchsorted(query_keys | 255, "right")
    for bit in range(8):
        bit_mask = 128 >> bit
        middle = row_keys.searchsorted(query_keys & -bit_mask | bit_mask)
        is_one = query_keys & bit_mask > 0
        n_zeros = prefix_sums[middle] - prefix_sums[low]
        n_ones = prefix_sums[high] - prefix_sums[middle]
        odds_of_one = _ODDS_SCALE * np.log(
            (n_ones + _PSEUDO_COUNT) / (n_zeros + _PSEUDO_COUNT)
        )
        odds[query_order, bit] = np.rint(
            np.where(is_one, odds_of_one, -odds_of_one)
        ).clip(-127, 127)
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
    return odds.view(np.uint64).ravel().take(pairs.numbers)


def _lookup_context_rows(
    counts: pa.Table, predictor: int, contexts: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    """Find the predictor's count rows for `contexts`, and return their context indices and the rows."""
    rows = counts.filter(pc.equal(counts["predictor"], pa.scalar(predictor, pa.int8())))
    context_ids = pc.index_in(rows["context"], pa.array(contexts))
    return context_ids.drop_null().to_numpy(), rows.filter(context_ids.is_valid())


def _keys(context_ids: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return context_ids.astype(np.int64) << 8 | byte


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], order


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode 64-bit values, returning the distinct values as int64 and the indices."""
    encoded = pa.array(values.view(np.int64)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _build_table(
    predictor: int, context: np.ndarray, **extra_columns: np.ndarray
) -> pa.Table:
    predictors = np.full(len(context), predictor, np.int8)
    return pa.table({"predictor": predictors, "context": context, **extra_columns})


def _reshape_to_steps(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, STEP_BYTES, rows.shape[1])


def _agreements() -> np.ndarray:
    """Build match-model log odds, indexed by predicted XOR actual byte; zero after a mismatched bit."""
    mismatches = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.int8
    )
    prefix_matches = np.cumsum(mismatches, axis=1) - mismatches == 0
    return (
        (2 * _ODDS_SCALE * (1 - 2 * mismatches) * prefix_matches)
        .astype(np.int8)
        .view(np.uint64)
        .ravel()
    )


class _AdaptiveModelState:
    """Per-text online learning state for a batch of texts.

    Arrays have one row per byte of the step and one column per (text, bit position). This matches
    the memory layout of the packed odds, and each column has its own weights.
    """

    def __init__(self, n_lanes: int) -> None:
        self._agreements = np.append(_agreements(), np.uint64(0))
        self._first_slot = np.arange(n_lanes) << _RECENT_SLOT_BITS
        self._recent = np.zeros(n_lanes << _RECENT_SLOT_BITS, np.uint64)
        # The gate selects a weight set by bit position and whether the match model has a prediction.
        initial_weights = np.float32(_INITIAL_WEIGHTS)[:, None] / _ODDS_SCALE
        self._with_guess = np.tile(initial_weights, 8 * n_lanes)
        self._without_guess = np.tile(initial_weights[:-1], 8 * n_lanes)
        self._first_level = np.repeat(
            np.arange(n_lanes, dtype=np.int16) * _REFINER_LEVELS, 8
        )
        self._trust = np.ones(n_lanes * _REFINER_LEVELS, np.float32)

    def read(
        self,
        predictor_odds: list[np.ndarray],
        byte_windows: np.ndarray,
        remaining_bytes: np.ndarray,
    ) -> np.ndarray:
        """Process the next segment and return the bits saved per text, relative to 8 bits per byte.

        The model is updated after each step. A text may only end in the segment's last step.
        """
        packed_odds = [*predictor_odds, self._recall(byte_windows)]
        is_in_bounds = (
            np.arange(len(byte_windows) - STEP_BYTES, len(byte_windows))[:, None]
            < remaining_bytes
        )
        for odds in packed_odds:
            odds[-STEP_BYTES:] *= is_in_bounds
        # Positions past the end of a text have zero log odds, so they save no bits.
        bits_saved = np.full(len(remaining_bytes), 8.0 * len(byte_windows))
        for step_odds in zip(
            *(_reshape_to_steps(odds.view(np.int8)) for odds in packed_odds)
        ):
            bits_per_byte = reduce(
                np.add, self._refine(self._mix(step_odds)).reshape(-1, 8).T
            )
            bits_saved -= bits_per_byte.reshape(STEP_BYTES, -1).sum(0, dtype=np.float64)
        return bits_saved

    def _recall(self, byte_windows: np.ndarray) -> np.ndarray:
        """Return match-model odds, predicting the byte seen after the same six bytes in an earlier step."""
        context = byte_windows << 8 >> 16
        slots = (context * HASH_MULTIPLIER >> (64 - _RECENT_SLOT_BITS)).view(np.int64)
        slots += self._first_slot[: slots.shape[1]]
        # Overwrite the oldest byte with a sentinel, so that an empty slot never matches.
        diffs = byte_windows | np.uint64(255 << 56)
        for step_slots, observed in zip(
            _reshape_to_steps(slots), _reshape_to_steps(diffs)
        ):
            predicted = self._recent.take(step_slots)
            self._recent[step_slots.ravel()] = observed.ravel()
            observed ^= predicted
        return self._agreements.take(np.minimum(diffs, 256).view(np.int64))

    def _mix(self, odds: tuple[np.ndarray, ...]) -> np.ndarray:
        inputs = np.array(odds, np.float32)
        n_columns = odds[0].shape[1]
        match_weights = self._with_guess[:, :n_columns]
        no_match_weights = self._without_guess[:, :n_columns]
        gate = (odds[-1] != 0).view(np.int8).astype(np.float32)
        logits = np.einsum("prc,pc->rc", inputs[:-1], no_match_weights)
        logits *= 1 - gate
        match_logits = np.einsum("prc,pc->rc", inputs, match_weights)
        match_logits *= gate
        logits += match_logits
        logits.clip(-20, 20, out=logits)
        error = np.exp(logits, out=match_logits)
        error += 1
        np.divide(np.float32(_MIXER_LEARNING_RATE / _ODDS_SCALE**2), error, out=error)
        gate *= error
        error -= gate
        match_weights += np.einsum("prc,rc->pc", inputs, gate)
        no_match_weights += np.einsum("prc,rc->pc", inputs[:-1], error)
        return logits

    def _refine(self, logits: np.ndarray) -> np.ndarray:
        """Return each bit's cost after calibrating its logit with a learned scale per confidence level."""
        level = np.abs(logits.astype(np.int16))
        level.clip(np.int16(0), np.int16(_REFINER_LEVELS - 1), out=level)
        level += self._first_level[: logits.shape[1]]
        level = level.astype(np.intp)
        odds_against = (-self._trust).take(level)
        odds_against *= logits
        inverse_prob = 1 + np.exp(odds_against, out=odds_against)
        gradient = np.multiply(logits, odds_against, out=odds_against)
        gradient /= inverse_prob
        self._trust += _REFINER_LEARNING_RATE * np.bincount(
            level.ravel(), gradient.ravel(), len(self._trust)
        )
        self._trust.clip(0.25, 2, out=self._trust)
        return np.log2(inverse_prob, out=inverse_prob)
