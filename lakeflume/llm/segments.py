"""Index and probe keys for a partition-based edit-distance join on lines.

Each line is split into ``max_edits + 1`` segments, so a near duplicate contains at least one of
them unchanged. Segments are indexed by segment number and the line's length bucket. Each line
probes the index with the substrings at the few offsets to which edits could have shifted a segment.

Lines generated from the same template share their fixed segments, which causes key skew. These hot
buckets are re-segmented (``recut``): their lines are split again, at split points learned so that
every new segment includes some variable content. The choice of split points affects only bucket
sizes, never the result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeflume.llm.arrays import (
    RangeHasher,
    lengths_to_bounds,
    bucketize_lengths,
    mix64,
    run_start_mask,
    iter_row_slices,
    get_text_buffers,
)

# Parallel arrays: line index, join key, and whether the key is indexed or probe-only.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def to_code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lines as a flat array of code points and the offsets of the line boundaries."""
    utf32_bytes = get_text_buffers(lines)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), lengths_to_bounds(
        pc.utf8_length(lines).to_numpy()
    )


@dataclass(frozen=True)
class Segmenter:
    """Generates join keys for lines.

    ``recut_keys`` holds the sorted hot keys, and ``cuts`` has one row of split points for each.
    """

    max_edits: int
    min_length: int
    recut_keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    cuts: np.ndarray | None = None

    def entries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map batches of ``(line_id, line)`` to batches of ``(key, line_id, indexed)``."""
        for batch in batches:
            distinct = batch.take(
                np.unique(batch["line_id"].to_numpy(), return_index=True)[1]
            )
            for row_slice in iter_row_slices(get_text_buffers(distinct["line"])[1]):
                data, bounds = to_code_points(distinct["line"][row_slice])
                hasher = RangeHasher(data)
                line_idx, key, indexed = self._recut(
                    hasher, bounds, self._even(hasher, bounds)
                )
                line_id = distinct["line_id"][row_slice].take(line_idx)
                yield pa.record_batch(
                    {"key": key, "line_id": line_id, "indexed": indexed}
                )

    def learn_cuts(self, samples: pa.RecordBatch) -> pa.RecordBatch:
        """Learn split points per ``key`` that evenly divide the mismatches between its sample lines."""
        data, bounds = to_code_points(samples["line"])
        lines = np.split(data, bounds[1:-1])
        is_group_start = run_start_mask(samples["key"].to_numpy())
        quantiles = np.arange(1, self.max_edits + 1) / (self.max_edits + 1)
        split_points = []
        for start, end in pairwise([*np.flatnonzero(is_group_start), len(lines)]):
            mismatches = np.concatenate(
                [[0], *starmap(_find_mismatches, pairwise(lines[start:end]))]
            )
            split_points.append(
                np.ceil(np.quantile(mismatches, quantiles)).astype(np.int64)
            )
        cuts_array = pa.array(split_points, pa.list_(pa.int64()))
        return pa.record_batch(
            {"key": samples["key"].filter(is_group_start), "cuts": cuts_array}
        )

    def _even(self, hasher: RangeHasher, bounds: np.ndarray) -> Entries:
        """Build equal-width segment entries for the length buckets of a line and its possible matches.

        Half of the segments are offset from each end of the line, which halves the shifts to probe.
        """
        front = _shifts(self.max_edits // 2 + 1)
        back = _shifts((self.max_edits + 1) // 2)
        segment_idx, shift = np.concatenate([front, back], axis=1)
        from_end = np.arange(len(segment_idx)) >= front.shape[1]

        lengths = np.diff(bounds)
        candidate_lengths = lengths[:, None] + np.arange(
            self.max_edits, -self.max_edits - 1, -1
        )
        length_buckets = bucketize_lengths(candidate_lengths, bits=2)
        is_new_bucket = np.diff(length_buckets, axis=1, prepend=-1) != 0
        meets_min_length = (
            np.minimum(candidate_lengths, lengths[:, None]) >= self.min_length
        )
        line_idx, candidate_idx = np.array(
            np.nonzero(is_new_bucket & meets_min_length)
        )[..., None]

        bucket_min_length = length_buckets[line_idx, candidate_idx]
        width = bucket_min_length // (self.max_edits + 1)
        offset = segment_idx * width + shift
        start = np.where(
            from_end, bounds[line_idx + 1] - offset - width, bounds[line_idx] + offset
        )
        salt = (bucket_min_length << 6 | segment_idx << 1 | from_end).astype(np.uint64)
        keys = hasher(start, start + width) + mix64(salt)
        is_own_bucket = bucket_min_length == length_buckets[line_idx, self.max_edits]
        return _broadcast_and_flatten(
            line_idx, keys.view(np.int64), is_own_bucket & (shift == 0)
        )

    def _recut(
        self, hasher: RangeHasher, bounds: np.ndarray, entries: Entries
    ) -> Entries:
        """Replace the entries of hot buckets with one entry per new segment and shift.

        Buckets with identical split points, typically from the same template, share their new keys.
        """
        if not self.recut_keys.size:
            return entries
        key_idx = np.searchsorted(self.recut_keys, entries[1])
        is_hot = self.recut_keys.take(key_idx, mode="clip") == entries[1]
        layouts, layout_idx = np.unique(
            self.cuts[key_idx[is_hot]], axis=0, return_inverse=True
        )
        hot_entries = [entries[0][is_hot], layout_idx, entries[2][is_hot]]
        line_idx, layout_idx, indexed = np.unique(hot_entries, axis=1)[..., None]

        segment_idx, shift = _shifts(self.max_edits + 1)
        end_sentinel = bounds[-1] + self.max_edits
        segment_bounds = np.pad(
            layouts, [(0, 0), (1, 1)], constant_values=(0, end_sentinel)
        )
        start, end = (
            (bounds[line_idx] + segment_bounds[layout_idx, i] + shift).clip(
                bounds[line_idx], bounds[line_idx + 1]
            )
            for i in (segment_idx, segment_idx + 1)
        )
        salt = mix64(layouts.view(np.uint64)).sum(axis=1)[
            layout_idx
        ] + segment_idx.view(np.uint64)
        keys = hasher(start, end) + mix64(salt)
        new_entries = _broadcast_and_flatten(
            line_idx, keys.view(np.int64), (indexed > 0) & (shift == 0)
        )
        return tuple(
            np.concatenate([old[~is_hot], new])
            for old, new in zip(entries, new_entries)
        )


def _shifts(num_segments: int) -> np.ndarray:
    """Return the (segment index, shift) pairs to probe, as a two-row array.

    With more segments than edits, some segment ``i`` is unchanged and preceded by at most ``i``
    edits, which bounds its shift.
    """
    pairs = [(i, shift) for i in range(num_segments) for shift in range(-i, i + 1)]
    return np.array(pairs, np.int64).reshape(-1, 2).T


def _find_mismatches(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return positions where the shorter line differs from the longer, both left- and right-aligned."""
    shorter, longer = sorted([one, other], key=len)
    return np.flatnonzero(
        (shorter != longer[: len(shorter)]) & (shorter != longer[-len(shorter) :])
    )


def _broadcast_and_flatten(*columns: np.ndarray) -> Entries:
    return tuple(column.ravel() for column in np.broadcast_arrays(*columns))
