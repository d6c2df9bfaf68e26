"""Score abusive language by weighting lexicon matches by edit distance and surrounding context."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    split_words,
    translate_ascii,
)
from ledgerlens.llm.levenshtein import NO_MATCH, LexiconAutomaton

# Cue words for direct address and reported speech in English, German, French and Spanish.
SECOND_PERSON_CUES = (
    """you your you're yourself u ur du dich dir dein euch tu toi vous tú eres
    usted ustedes""".split()
)
REPORTED_SPEECH_CUES = """said says wrote called calling quoted quote word term insult slur sagte schrieb
    nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra término""".split()

_QUOTES = '"“”„«»'
_EDGE_PUNCTUATION = _QUOTES + "'‘’`!*#%&^…¡¿"
_SEPARATORS = b",;:.?()[]{}<>/\\|_=+~-"
_SEPARATOR_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

_DECAY_PER_EDIT = 0.6
_IN_QUOTES, _REPORTED, _ADDRESSED = 0.25, 0.4, 2.0


def normalize_words(texts: pa.Array) -> pa.Array:
    """Tokenize each text and normalize its words to the form used in the lexicon."""
    tokens, token_counts = _tokenize(texts)
    return to_list_array(
        _normalize_tokens(tokens.dictionary).take(tokens.indices), token_counts
    )


class AbuseScorer:
    """Scores texts for abusive language. One exact match in a neutral context scores 1."""

    def __init__(
        self, terms: Iterable[str], harmless: Iterable[str], window: int
    ) -> None:
        self._automaton = LexiconAutomaton(terms)
        self._harmless = pa.array(harmless, pa.string())
        self._window = window

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's weighted match score.

        Repeats of the same spelling add logarithmically for exact matches and count once for
        fuzzy matches.
        """
        tokens, token_counts = _tokenize(texts)
        normalized = _normalize_tokens(tokens.dictionary).dictionary_encode()
        edit_distances = self._automaton.distances(normalized.dictionary)
        edit_distances[
            _to_numpy_mask(pc.is_in(normalized.dictionary, self._harmless))
        ] = NO_MATCH
        word_ids = normalized.indices.take(tokens.indices).to_numpy()
        match_positions = np.flatnonzero((edit_distances != NO_MATCH)[word_ids])
        text_ids = counts_to_group_ids(token_counts)[match_positions]
        weights = _DECAY_PER_EDIT ** edit_distances[
            word_ids[match_positions]
        ] * self._context(tokens, normalized, token_counts, match_positions, text_ids)

        text_word_keys, group_ids = np.unique(
            text_ids << 32 | word_ids[match_positions], return_inverse=True
        )
        match_counts = np.bincount(group_ids)
        is_exact = edit_distances[text_word_keys.astype(np.int32)] == 0
        word_scores = (
            np.bincount(group_ids, weights)
            / match_counts
            * (1 + is_exact * np.log(match_counts))
        )
        return np.bincount(text_word_keys >> 32, word_scores, len(texts)).astype(
            np.float64
        )

    def _context(
        self,
        tokens: pa.DictionaryArray,
        normalized: pa.DictionaryArray,
        token_counts: np.ndarray,
        match_positions: np.ndarray,
        text_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a multiplier per match: lower for quoted or reported speech, higher for direct address."""
        offsets = counts_to_offsets(token_counts)
        window_start = np.maximum(match_positions - self._window, offsets[text_ids])
        window_end = np.minimum(
            match_positions + self._window + 1, offsets[text_ids + 1]
        )
        token_ids = tokens.indices.to_numpy()

        def find_positions(vocab_mask: pa.Array) -> np.ndarray:
            return np.concatenate(
                [[-1], np.flatnonzero(_to_numpy_mask(vocab_mask)[token_ids])]
            )

        def find_last_before(
            positions: np.ndarray, upper_bounds: np.ndarray
        ) -> np.ndarray:
            return positions[np.searchsorted(positions, upper_bounds) - 1]

        def has_cue(cues: list[str]) -> np.ndarray:
            is_cue = pc.is_in(normalized.dictionary, pa.array(cues)).take(
                normalized.indices
            )
            return find_last_before(find_positions(is_cue), window_end) >= window_start

        opening_quotes = find_positions(
            pc.match_substring_regex(tokens.dictionary, f"^[{_QUOTES}'‘].|^[“„«]")
        )
        closing_quotes = find_positions(
            pc.match_substring_regex(tokens.dictionary, f".[{_QUOTES}'’]$|[\"”»]$")
        )
        quote_start = find_last_before(opening_quotes, match_positions + 1)
        is_quoted = (quote_start >= window_start) & (
            quote_start > find_last_before(closing_quotes, match_positions)
        )
        is_reported = has_cue(REPORTED_SPEECH_CUES)
        is_addressed = has_cue(SECOND_PERSON_CUES) & ~is_quoted & ~is_reported
        return _IN_QUOTES**is_quoted * _REPORTED**is_reported * _ADDRESSED**is_addressed


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    tokens, token_counts = split_words(translate_ascii(texts, _SEPARATOR_TABLE))
    return tokens.dictionary_encode(), token_counts


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    stripped = pc.utf8_rtrim(
        pc.utf8_ltrim(pc.utf8_lower(tokens), _EDGE_PUNCTUATION), _EDGE_PUNCTUATION + "$"
    )
    return translate_ascii(stripped, _LEETSPEAK_TABLE)


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
