"""Turning texts into token ids inside a task."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlens.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    split_words,
    slice_texts,
)

_PROBE_TEXT = "It's 12 o'clock,  they said.\n\tÉté <b> x_y !"
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"
_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_BYTES = 32 << 20


class Encoder:
    """Encodes texts exactly as its tokenizer does, without adding special tokens.

    A tokenizer that marks word ends, lowers case and drops white space encodes each word on its
    own. Words repeat, so for such a tokenizer every distinct word is encoded once and remembered.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        end_mark = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab().items() if end_mark else ()
        self._word_ends = np.array(
            [id_ for token, id_ in vocabulary if token.endswith(end_mark)]
        )
        self._is_word_based = bool(end_mark) and (
            self._encode(pa.array([_PROBE_TEXT])).flatten()
            == self._encode_words(pa.array(_PROBE_TEXT.split())).flatten()
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many of them each text has. Null is empty."""
        if not self._is_word_based:
            lists = self._encode(texts.fill_null(""))
            return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        words, n_words = split_words(texts)
        words = words.dictionary_encode()
        lists = self._ids_of(words.dictionary).take(words.indices)
        return lists.flatten().to_numpy(), np.diff(
            lists.offsets.to_numpy()[counts_to_offsets(n_words)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > _MAX_CACHED_BYTES
        ):
            self._forget()
        place = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = place < 0
        place[is_new] = len(self._words) + np.arange(is_new.sum())
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.filter(is_new))]
        )
        self._words = pa.concat_arrays([self._words, words.filter(is_new)])
        return self._ids.take(place)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = self._encode(self._words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Latin letters before punctuation need no normalizing, and so go straight to the model."""
        letters, marks = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        heads = pc.utf8_lower(letters).dictionary_encode()
        rests = pc.coalesce(marks, words).dictionary_encode()
        encoded = [
            self._encode(rests.dictionary),
            self._encode_letters(heads.dictionary),
        ]
        head_places = pc.add(heads.indices, len(encoded[0])).cast(pa.int32())
        places = pa.concat_arrays([head_places, rests.indices])
        in_turn = np.arange(len(places)).reshape(2, -1).T.ravel()
        parts = pa.concat_arrays(encoded).take(places.take(in_turn))
        return to_list_array(parts.flatten(), np.diff(parts.offsets.to_numpy()[::2]))

    def _encode_letters(self, runs: pa.Array) -> pa.Array:
        parts = [np.empty(0, np.uint32)]
        for part in slice_texts(runs, 1 << 11):
            some = [runs[part].to_numpy(zero_copy_only=False).tolist()]
            (encoding,) = self._bare.encode_batch_fast(some, is_pretokenized=True)
            parts.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(parts)
        ends = np.flatnonzero(np.isin(ids, self._word_ends))
        return to_list_array(pa.array(ids), np.diff(ends, prepend=-1))

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids, counts = [np.empty(0, np.uint32)], []
        for part in slice_texts(texts, 1 << 13):
            some = texts[part].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
            counts += map(len, lists)
        return to_list_array(pa.array(np.concatenate(ids)), np.array(counts, np.int64))
