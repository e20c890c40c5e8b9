"""Deep-shallow suffix sorting, based on Manzini and Ferragina.

Multikey quicksort orders the suffixes by their leading bytes. Suffixes that still tie share a long
prefix, and a blind trie sorts each such group with one string comparison per suffix.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeflume.llm.arrays import ragged_indices

# A sort key packs up to seven bytes of a suffix; its eighth byte stores the number of valid bytes.
BYTES_PER_KEY = 7
NUM_PREFIX_KEYS = 4


def sort_suffixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the indices that sort the byte strings ``data[start:end]`` in ascending order."""
    order, ties = _multikey_quicksort(_build_prefix_keys(data, starts, ends))
    raw_bytes = data.tobytes()
    deep_starts = (starts + NUM_PREFIX_KEYS * BYTES_PER_KEY).tolist()
    deep_ends = ends.tolist()
    for low, high in ties:
        group = order[low:high]
        tails = [raw_bytes[deep_starts[i] : deep_ends[i]] for i in group.tolist()]
        order[low:high] = group[_blind_trie_order(tails)]
    return order


def _build_prefix_keys(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    offsets = np.minimum(
        starts[:, None] + BYTES_PER_KEY * np.arange(NUM_PREFIX_KEYS), ends[:, None]
    )
    byte_counts = np.minimum(ends[:, None] - offsets, BYTES_PER_KEY).astype(np.uint64)
    raw_keys = sliding_window_view(np.pad(data, (0, 8)), 8)[offsets].view(">u8")[..., 0]
    return raw_keys & ~(~np.uint64(0) >> (8 * byte_counts)) | byte_counts


def _multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the sort order of the rows of ``keys`` and the ranges of tied rows within it.

    All pending ranges are three-way partitioned around their pivots in one vectorized pass. Rows
    equal to the pivot are then compared on the next key.
    """
    order, ties = np.arange(len(keys)), []
    low, high, depth = np.array([0]), np.array([len(keys)]), np.array([0])
    rng = np.random.default_rng(0)
    while (unsorted := high - low > 1).any():
        tied = unsorted & (depth == keys.shape[1])
        ties += zip(low[tied].tolist(), high[tied].tolist())
        low, high, depth = (values[unsorted & ~tied] for values in (low, high, depth))

        range_ids, offsets = ragged_indices(high - low)
        rows = order[low[range_ids] + offsets]
        key = keys[rows, depth[range_ids]]
        pivot = keys[order[rng.integers(low, high)], depth][range_ids]
        buckets = 3 * range_ids + (key >= pivot) + (key > pivot)
        order[low[range_ids] + offsets] = rows[np.argsort(buckets, kind="stable")]

        sizes = np.bincount(buckets, minlength=3 * len(low)).reshape(-1, 3)
        high = (low[:, None] + sizes.cumsum(axis=1)).ravel()
        low, depth = high - sizes.ravel(), (depth[:, None] + [0, 1, 0]).ravel()
    return order, ties


class _Branch(NamedTuple):
    """An internal blind trie node. Stores the offset where its strings diverge, not their prefix.

    Each child is either another branch or a leaf, which lists the indices of identical strings.
    """

    depth: int
    children: dict[bytes, "_Branch | list[int]"]


def _blind_trie_order(strings: list[bytes]) -> list[int]:
    trie = {b"": [0]}
    for index, string in enumerate(strings[1:], 1):
        node = trie[b""]
        while isinstance(node, _Branch):
            depth, children = node
            node = children.get(string[depth : depth + 1]) or next(
                iter(children.values())
            )
        closest = strings[node[0]]
        if closest == string:
            node.append(index)
            continue

        prefix_len = _common_prefix_length(closest, string)
        children, label = trie, b""
        while isinstance(node := children[label], _Branch) and node.depth < prefix_len:
            children, label = node.children, string[node.depth : node.depth + 1]
        if not (isinstance(node, _Branch) and node.depth == prefix_len):
            node = children[label] = _Branch(
                prefix_len, {closest[prefix_len : prefix_len + 1]: node}
            )
        node.children[string[prefix_len : prefix_len + 1]] = [index]

    order, stack = [], [trie[b""]]
    while stack:
        if isinstance(node := stack.pop(), _Branch):
            stack += (
                node.children[label] for label in sorted(node.children, reverse=True)
            )
        else:
            order += node
    return order


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8
