"""NumPy utilities shared by several operators.

A batch of texts is stored as a flat ``data`` array plus ``offsets``: text ``i`` is
``data[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# Intermediate arrays are many times larger than the text, so tasks process slices of this size.
MAX_SLICE_BYTES = 1 << 19
# Maximum number of symbols per vectorised comparison.
MAX_COMPARED_SYMBOLS = 1 << 21

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


NOT_WHITE_SPACE = ~build_byte_lookup(b" \t\n\v\f\r")


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``data`` (zero-copy) and ``offsets`` of a string or binary array without nulls."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buf, data_buf = texts.buffers()
    offsets = np.frombuffer(
        offset_buf, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_row_slices(
    offsets: np.ndarray, max_size: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices totalling at most ``max_size``, or a single oversized row."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    return row_idx, np.arange(len(row_idx)) - lengths_to_bounds(lengths)[row_idx]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def bucketize_lengths(lengths: np.ndarray, bits: int) -> np.ndarray:
    """Round lengths down, keeping only their ``bits`` most significant bits."""
    dropped_bits = np.maximum(np.frexp(lengths)[1] - bits, 0)
    return lengths >> dropped_bits << dropped_bits


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    return values


class RangeHasher:
    """Computes the polynomial hash of any range of an array in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        powers = np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(data) + 1))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[:-1] * data, out=self._sums[1:])
        self._shifts = powers[::-1]
        self._unshift = np.uint64(pow(int(HASH_MULTIPLIER), -len(data), 1 << 64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._shifts[starts]
        hashes *= self._unshift
        return hashes


class HashedWords(NamedTuple):
    """64-bit word hashes for a batch of texts, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_words(
    texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE
) -> HashedWords:
    """Hash the words of each text, where a word is a maximal run of ``word_bytes``."""
    data, offsets = get_text_buffers(texts)
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = mix64(RangeHasher(data)(starts, ends) + (ends - starts).astype(np.uint64))
    return HashedWords(hashes, np.searchsorted(starts, offsets))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset : offset + num_ngrams]
        ngram_hashes *= HASH_MULTIPLIER
    return ngram_hashes


class SubstringComparator:
    """Computes longest common prefix lengths for pairs of positions in one array."""

    WIDEST = 1024

    def __init__(self, data: np.ndarray) -> None:
        self.windows = sliding_window_view(np.pad(data, (0, self.WIDEST)), self.WIDEST)

    def __call__(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the match lengths starting at ``left`` and ``right``, capped at ``limit``."""
        match_len = np.zeros(len(left), np.int64)
        pending, width = np.flatnonzero(limit > 0), 16
        while pending.size:
            width = min(
                4 * width, self.WIDEST, max(MAX_COMPARED_SYMBOLS // pending.size, 16)
            )
            left_pos = left[pending] + match_len[pending]
            right_pos = right[pending] + match_len[pending]
            mismatches = (
                self.windows[left_pos, :width] != self.windows[right_pos, :width]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[np.arange(pending.size), first_mismatch]
            match_len[pending] += np.where(has_mismatch, first_mismatch, width)
            pending = pending[~has_mismatch & (match_len[pending] < limit[pending])]
        return np.minimum(match_len, np.maximum(limit, 0))
