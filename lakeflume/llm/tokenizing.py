"""Batch tokenization with a cache that avoids re-encoding repeated words."""

import os
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakeflume.llm.arrays import lengths_to_bounds, build_byte_lookup, get_text_buffers

# Leading UTF-8 bytes of all Unicode whitespace characters, and of control characters.
MAY_START_WHITE_SPACE = build_byte_lookup(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
BREAKS, STOPS = " \n", ".,"
IS_BREAK, IS_STOP, IS_LETTER = (
    build_byte_lookup(x.encode()) for x in (BREAKS, STOPS, ascii_letters)
)

MAX_KNOWN_WORDS = 1_500_000
WORDS_PER_CALL = 128


class BatchEncoder:
    """A faster, batched equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    A byte-level tokenizer always starts a token at a space or newline that is followed by a
    visible character, and at a period or comma after a letter. Texts are split into words at these
    boundaries and token ids are cached per word. Other tokenizers fall back to whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        # Added tokens are split off first, so whitespace before one acts as trailing whitespace.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        may_start_added = build_byte_lookup(
            bytes(token.content.encode()[0] for token in added_tokens)
        )
        self._is_visible = ~(MAY_START_WHITE_SPACE | may_start_added)
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text in it."""
        if not self._by_word:
            return self._encode(texts)
        data, bounds = get_text_buffers(texts)
        word_bounds = self._word_bounds(data, bounds)
        words = _to_string_array(data, word_bounds).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
        )

    def _word_bounds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(data[1:-1] <= ord(max(BREAKS + STOPS))) + 1
        before, current, after = (
            data.take(candidates + offset) for offset in (-1, 0, 1)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = self._starts_word(current, after) | IS_STOP.take(
            current
        ) & IS_LETTER.take(before)
        # Don't split at the last byte of a text: its lookahead byte belongs to the next text.
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _starts_word(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return a mask of the byte pairs that start a token regardless of the preceding text."""
        return IS_BREAK.take(first) & self._is_visible.take(second)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_KNOWN_WORDS:
            self._forget()
        # Build the hash table on the batch's words, which are far fewer than the cached words.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        data, bounds = get_text_buffers(words.take(misses))
        first = data[bounds[:-1]]
        second = data[np.minimum(bounds[:-1] + 1, bounds[1:] - 1)]
        can_concat = self._starts_word(first, second)
        for indices, words_per_call in (
            (misses[can_concat], WORDS_PER_CALL),
            (misses[~can_concat], 1),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._learn(words.take(indices), words_per_call)
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array, words_per_call: int) -> None:
        """Encode concatenated groups of words, then split the ids by byte count and cache them."""
        data, bounds = get_text_buffers(words)
        ids, _ = self._encode(
            _to_string_array(data, np.append(bounds[:-1:words_per_call], bounds[-1]))
        )
        id_bounds = np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.LargeListArray.from_arrays(id_bounds, ids)]
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_bounds(
            list(map(len, ids))
        )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii()
            and set(token.content).isdisjoint(BREAKS + STOPS)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )
