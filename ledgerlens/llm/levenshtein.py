"""Fuzzy matching of words against a lexicon.

The Levenshtein automata of all terms are intersected with the lexicon's trie (Schulz and Mihov,
2002). A state is the set of trie nodes reachable from the input so far, each with its minimum edit
count. States and transitions are built lazily.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.arrays import counts_to_offsets, flatten_bytes

# A term ending in this marker is a stem: it matches any word with that exact prefix.
STEM_MARKER = "…"
NO_MATCH = -1

_DEAD, _START = 0, 1
_LETTER_BITS = 21


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term, low enough to preserve most of its letters.

    Stems allow no edits, since fuzzy prefix matching would cause too many false positives.
    """
    return (
        0 if term.endswith(STEM_MARKER) or len(term) < 3 else 1 if len(term) < 9 else 2
    )


class LexiconAutomaton:
    """Automaton that accepts words within `allowed_edits` of a term, with edits at any position."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._edits_below = [0]
        self._edits_at_end: dict[int, int] = {}
        for term in terms:
            self._insert(term)
        self._states: list[frozenset[tuple[int, int]]] = []
        self._numbers: dict[frozenset[tuple[int, int]], int] = {}
        self._distance: list[int] = []
        self._moves: dict[int, int] = {}
        self._number_of({})
        self._number_of(self._with_omissions([(0, 0)]))

    def distances(self, words: pa.Array) -> np.ndarray:
        """Return each word's edit distance to its nearest term, or `NO_MATCH` (vectorized)."""
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = counts_to_offsets(pc.utf8_length(words).to_numpy())
        state = np.full(len(words), _START)
        position = offsets[:-1].copy()
        active = np.flatnonzero(position < offsets[1:])
        while len(active):
            transition_keys = (
                state[active] << _LETTER_BITS | code_points[position[active]]
            )
            unique_keys, inverse = np.unique(transition_keys, return_inverse=True)
            state[active] = np.array([self._move(key) for key in unique_keys.tolist()])[
                inverse
            ]
            position[active] += 1
            active = active[
                (state[active] != _DEAD) & (position[active] < offsets[active + 1])
            ]
        return np.array(self._distance)[state]

    def _insert(self, term: str) -> None:
        node, max_edits = 0, allowed_edits(term)
        self._edits_below[node] = max(self._edits_below[node], max_edits)
        for letter in term:
            if letter not in self._children[node]:
                self._children[node][letter] = len(self._children)
                self._children.append({})
                self._edits_below.append(0)
            node = self._children[node][letter]
            self._edits_below[node] = max(self._edits_below[node], max_edits)
        self._edits_at_end[node] = max_edits
        if term.endswith(STEM_MARKER):
            self._children[node][STEM_MARKER] = node

    def _move(self, transition_key: int) -> int:
        if transition_key not in self._moves:
            state, code_point = divmod(transition_key, 1 << _LETTER_BITS)
            self._moves[transition_key] = self._number_of(
                self._read(self._states[state], chr(code_point))
            )
        return self._moves[transition_key]

    def _read(self, state: Iterable[tuple[int, int]], letter: str) -> dict[int, int]:
        pending = []
        for node, edits in state:
            children = self._children[node]
            pending += [
                (children[key], edits)
                for key in (letter, STEM_MARKER)
                if key in children
            ]
            if edits < self._edits_below[node]:
                pending += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
        return self._with_omissions(pending)

    def _with_omissions(self, pending: list[tuple[int, int]]) -> dict[int, int]:
        """Return the minimum edit count for these nodes and any reachable by further deletions."""
        min_edits: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._edits_below[node] + 1):
                min_edits[node] = edits
                children = self._children[node]
                if STEM_MARKER in children:
                    pending.append((children[STEM_MARKER], edits))
                if edits < self._edits_below[node]:
                    pending += [(child, edits + 1) for child in children.values()]
        return min_edits

    def _number_of(self, min_edits: dict[int, int]) -> int:
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            accepted = [
                edits
                for node, edits in state
                if edits <= self._edits_at_end.get(node, -1)
            ]
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._distance.append(min(accepted, default=NO_MATCH))
        return self._numbers[state]
