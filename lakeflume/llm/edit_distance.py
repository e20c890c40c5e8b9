"""Exact Levenshtein distance algorithms over symbol arrays, each specialised for one operator."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeflume.llm.arrays import SubstringComparator

# Pairs that exceed the distance limit are pruned after each block of this many columns.
COLUMNS_PER_BLOCK = 12


class BandedVerifier:
    """Computes edit distances for batches of text pairs, exact up to ``limit`` (at most 15).

    Uses Hyyrö's bit-parallel banded algorithm: bit ``t`` of a pair's vectors represents the cell
    ``t - limit`` rows below the diagonal. Common prefixes and suffixes are skipped.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, limit: int) -> None:
        self._bounds, self._limit = offsets, limit
        self._forward = SubstringComparator(data)
        self._backward = SubstringComparator(data[::-1])
        width = COLUMNS_PER_BLOCK + 2 * limit
        self._blocks = sliding_window_view(np.pad(data, (limit, width + limit)), width)

    def __call__(self, source: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return the edit distance for each pair of text indices, capped at ``limit + 1``."""
        starts = self._bounds[[source, other]]
        ends = self._bounds[[source + 1, other + 1]]
        lengths = ends - starts
        min_len = lengths.min(axis=0)
        len_diff = lengths[0] - lengths[1]
        min_len[np.abs(len_diff) > self._limit] = 0
        prefix = self._forward(*starts, min_len)
        suffix = self._backward(*(self._bounds[-1] - ends), min_len - prefix)
        distances = self._distances(
            *(starts + prefix), lengths[1] - prefix - suffix, len_diff
        )
        return np.minimum(distances, self._limit + 1)

    def _distances(
        self,
        row_starts: np.ndarray,
        col_starts: np.ndarray,
        num_cols: np.ndarray,
        len_diff: np.ndarray,
    ) -> np.ndarray:
        """Accumulate distances along the final cell's diagonal, where they never decrease."""
        limit, one = self._limit, np.uint32(1)
        band_mask = np.uint32((2 << 2 * limit) - 1)
        upper_mask = np.uint32((1 << limit) - 1)
        distance = np.abs(len_diff)
        pairs = np.flatnonzero((distance <= limit) & (num_cols > 0))
        v_pos = np.full(len(pairs), band_mask & ~upper_mask)
        v_neg = np.full(len(pairs), upper_mask)
        offset = 0
        while pairs.size:
            target_diagonal = (limit + len_diff[pairs]).astype(np.uint32)
            remaining_cols = num_cols[pairs] - offset
            added_edits = np.zeros(len(pairs), np.uint32)
            for col, match_mask in enumerate(
                self._matches(row_starts[pairs], col_starts[pairs], offset)
            ):
                d_zero = (
                    (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
                ) & band_mask
                h_pos = v_neg | ~(d_zero | v_pos)
                h_neg = d_zero & v_pos
                v_pos = (h_neg | ~(d_zero >> one | h_pos)) & band_mask
                v_neg = d_zero >> one & h_pos
                added_edits += (~d_zero >> target_diagonal) & (col < remaining_cols)
            distance[pairs] += added_edits
            offset += COLUMNS_PER_BLOCK
            is_active = (distance[pairs] <= limit) & (num_cols[pairs] > offset)
            pairs = pairs[is_active]
            v_pos = v_pos[is_active]
            v_neg = v_neg[is_active]
        return distance

    def _matches(
        self, row_starts: np.ndarray, col_starts: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return a bitmask of matching rows for each pair and each column in the next block."""
        rows = np.ascontiguousarray(self._blocks[row_starts + offset].T)
        cols = self._blocks[
            col_starts + offset + self._limit, :COLUMNS_PER_BLOCK
        ].T.copy()
        match_masks = np.zeros(cols.shape, np.uint32)
        for bit in range(2 * self._limit + 1):
            match_masks |= (rows[bit : bit + COLUMNS_PER_BLOCK] == cols) << np.uint32(
                bit
            )
        return match_masks


def is_within_edit_distance(
    source: np.ndarray, other: np.ndarray, max_edits: int
) -> bool:
    """Return whether two long sequences are at most ``max_edits`` edits apart.

    Tracks the furthest row reached on each diagonal of the band with 0, 1, 2, ... edits (Ukkonen),
    so the cost scales with the actual edit distance rather than the threshold.
    """
    compare = SubstringComparator(np.concatenate([source, other]))
    target = len(other) - len(source)
    furthest = np.full(2 * max_edits + 3, -2)
    furthest[max_edits + 1] = -1
    for edits in range(max_edits + 1):
        remaining = max_edits - edits
        low = max(-edits, target - remaining, -len(source))
        high = min(edits, target + remaining, len(other))
        diagonal = np.arange(low, high + 1)
        idx = diagonal + max_edits + 1
        last_row = np.minimum(len(source), len(other) - diagonal)
        row = np.maximum(
            np.maximum(furthest[idx], furthest[idx + 1]) + 1, furthest[idx - 1]
        )
        row = np.minimum(row, last_row)
        furthest[idx] = row + compare(row, len(source) + row + diagonal, last_row - row)
        if low <= target <= high and furthest[target + max_edits + 1] == len(source):
            return True
    return False


def substring_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm.
    """
    symbol_masks: dict[int, int] = {}
    for idx, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << idx
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        d_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(d_zero | v_pos)
        h_neg = d_zero & v_pos
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(d_zero | h_pos << 1)) & full_mask
        v_neg = d_zero & h_pos << 1 & full_mask
        min_distance = min(min_distance, distance)
    return min_distance
