"""Exact substring deduplication with a sparse, distributed suffix array.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position of its
minimizer (the substring with the smallest hash), and that hash is its *key*, so identical windows
have their anchors at the same offset. Only suffixes that start at an anchor are sorted, about one
in 130. Each is truncated to its *anchor span* (or ``stretch``): the bytes covered by the
consecutive windows that share the anchor.

1. Count the keys, and extract only the anchor spans whose key occurs more than once.
2. Shuffle those spans by key and suffix-sort them in both directions from the anchor. Comparing
   adjacent entries in the two sort orders identifies the duplicate windows.
3. For hot keys, which are too frequent for one task, deduplicate the spans by content and search
   them recursively with longer keys, up to the window length.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.llm.arrays import (
    MAX_SLICE_BYTES,
    SubstringComparator,
    RangeHasher,
    run_start_mask,
    iter_row_slices,
    get_text_buffers,
)
from lakeflume.llm.frames import (
    document_key,
    join_aggregates,
    map_groups,
    spread,
    text_or_empty,
    get_column_type,
)
from lakeflume.llm.suffix_sort import sort_suffixes
from lakeflume.scratch import materialize

MIN_LENGTH = 400
# A key is hot if it has more anchor spans than this. The threshold is raised as needed so that
# at most MAX_HOT_KEYS keys (32 MiB) are broadcast.
SPANS_PER_BUCKET = 1000
MAX_HOT_KEYS = 1 << 22

# Windows anchored per chunk. Small enough that packing a position into a hash keeps most hash bits.
CHUNK_BYTES = 2 * MAX_SLICE_BYTES


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    spans_per_bucket: int = SPANS_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within the same document. Each
    output row has ``doc_id``, ``n_bytes``, the merged ``removed`` spans (``start``, ``end``) and the
    ``kept`` bytes, which may begin or end in the middle of a multi-byte character.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows match each other.
    Rows with a null or non-unique ID are treated as separate documents. Empty input produces empty
    output, and other columns are ignored.
    """
    content = text_or_empty().cast("binary").alias("bytes")
    texts_df = spread(docs.select(document_key().alias("owner"), content))
    spans_df = (
        _find_duplicate_spans(
            texts_df, min_length, max(min_length // 3, 1), spans_per_bucket
        )
        .groupBy("owner")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    starts, ends = (
        F.sort_array(F.coalesce(f"spans.{endpoint}", F.array())).alias(f"{endpoint}s")
        for endpoint in ("start", "end")
    )
    return (
        texts_df.join(spans_df.hint("shuffle_hash"), "owner", "left")
        .select("owner.doc_id", "bytes", starts, ends)
        .withColumn("removed", _merge_spans(F.col("starts"), F.col("ends")))
        .select(
            "doc_id",
            F.length("bytes").cast("long").alias("n_bytes"),
            "removed",
            _remove_spans(F.col("bytes"), F.col("removed")).alias("kept"),
        )
    )


def _find_duplicate_spans(
    texts_df: DataFrame, length: int, key_length: int, spans_per_bucket: int
) -> DataFrame:
    """Return spans (``owner``, ``start``, ``end``) whose union is exactly the duplicate windows."""
    owner_ddl = f"owner {get_column_type(texts_df, 'owner')}"
    anchor_fn = partial(_iter_anchor_batches, length=length, key_length=key_length)
    anchor_ddl = "key long, start int, anchor int, end int, run_end int"
    anchors_df = materialize(
        texts_df.mapInArrow(anchor_fn, f"{owner_ddl}, {anchor_ddl}"), "anchors"
    )
    key_counts_df = materialize(
        anchors_df.groupBy("key").count().filter(F.col("count") > 1), "keys"
    )
    is_hot = F.col("count") > max(spans_per_bucket, anchors_df.count() // MAX_HOT_KEYS)

    candidates_df = (
        anchors_df.join(
            key_counts_df.filter(~is_hot).hint("shuffle_hash"), "key", "left_semi"
        )
        .groupBy("owner")
        .agg(F.collect_set(F.struct("key", "start", "anchor", "end")).alias("wanted"))
    )
    anchor_spans_df = (
        texts_df.join(candidates_df.hint("shuffle_hash"), "owner")
        .select("owner", F.inline(F.transform("wanted", _with_bytes)))
        .drop("end")
    )
    match_fn = partial(_find_matching_spans, length=length, key_length=key_length)
    spans_df = map_groups(
        anchor_spans_df, ["key"], match_fn, f"{owner_ddl}, start int, end int"
    ).union(
        anchors_df.filter(F.col("run_end") > F.col("end")).select(
            "owner", "start", "run_end"
        )
    )

    hot_keys = key_counts_df.filter(is_hot).toArrow()["key"].to_numpy()
    if hot_keys.size:
        spans_df = spans_df.union(
            _find_hot_key_spans(
                texts_df, hot_keys, length, key_length, spans_per_bucket
            )
        )
    return spans_df


def _find_hot_key_spans(
    texts_df: DataFrame,
    hot_keys: np.ndarray,
    length: int,
    key_length: int,
    spans_per_bucket: int,
) -> DataFrame:
    """Find the duplicate windows with a hot key, returning at most one span per anchor span."""
    broadcast_keys = texts_df.sparkSession.sparkContext.broadcast(np.sort(hot_keys))

    def extract_hot_spans(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = broadcast_keys.value
        for batch in batches:
            content, bounds = get_text_buffers(batch["bytes"])
            for row_idx, anchors in _iter_anchors(content, bounds, length, key_length):
                is_hot = (
                    keys.take(np.searchsorted(keys, anchors["key"]), mode="clip")
                    == anchors["key"]
                )
                row_idx = row_idx[is_hot]
                start = anchors["start"][is_hot]
                end = anchors["end"][is_hot]
                byte_ranges = zip(bounds[row_idx] + start, bounds[row_idx] + end)
                span_bytes = pa.array(
                    [content[low:high].tobytes() for low, high in byte_ranges],
                    pa.binary(),
                )
                yield pa.record_batch(
                    [batch["owner"].take(row_idx), start, span_bytes], column_names
                )

    column_names = ["owner", "origin", "bytes"]
    hot_spans_df = texts_df.mapInArrow(
        extract_hot_spans,
        f"owner {get_column_type(texts_df, 'owner')}, origin int, bytes binary",
    )
    hot_spans_df = materialize(
        hot_spans_df.withColumn("digest", F.unhex(F.sha2("bytes", 256))), "hot"
    )
    distinct_df = materialize(
        hot_spans_df.groupBy(F.col("digest").alias("owner"), "bytes").count(),
        "hot-texts",
    )
    duplicates_df = distinct_df.filter(F.col("count") > 1).select(
        "owner", F.lit(0), F.length("bytes")
    )
    if key_length < length:
        next_key_length = length - (length - key_length) // 16
        duplicates_df = duplicates_df.union(
            _find_duplicate_spans(
                distinct_df.drop("count"), length, next_key_length, spans_per_bucket
            )
        )
    # Every window in an anchor span contains its key, so its duplicates overlap and form one span.
    merged_df = (
        duplicates_df.toDF("digest", "start", "end")
        .groupBy("digest")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return join_aggregates(hot_spans_df, merged_df, "digest").select(
        "owner", F.col("origin") + F.col("start"), F.col("origin") + F.col("end")
    )


def _with_bytes(stretch: Column) -> Column:
    size = stretch["end"] - stretch["start"]
    return stretch.withField("bytes", F.substring("bytes", stretch["start"] + 1, size))


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    def slice_content(start: Column, end: Column) -> Column:
        return F.substring(content, start + 1, end - start).cast("string")

    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], F.length(content))
    return F.array_join(F.zip_with(gap_starts, gap_ends, slice_content), "").cast(
        "binary"
    )


def _iter_anchor_batches(
    batches: Iterable[pa.RecordBatch], length: int, key_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, anchors in _iter_anchors(
            *get_text_buffers(batch["bytes"]), length, key_length
        ):
            yield pa.record_batch({"owner": batch["owner"].take(row_idx), **anchors})


def _iter_anchors(
    content: np.ndarray, bounds: np.ndarray, length: int, key_length: int
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Yield the row indices, keys and row-relative offsets of the anchor spans in a batch of texts."""
    for row_slice in iter_row_slices(bounds):
        slice_end = bounds[row_slice.stop]
        for chunk_start in range(
            bounds[row_slice.start], slice_end - length + 1, CHUNK_BYTES
        ):
            data = content[
                chunk_start : min(chunk_start + CHUNK_BYTES + length - 1, slice_end)
            ]
            row_bounds = bounds[row_slice.start : row_slice.stop + 1] - chunk_start
            row_idx, key, positions = _compute_anchor_spans(
                data, row_bounds, length, key_length
            )
            offsets = {
                name: (pos - row_bounds[row_idx]).astype(np.int32)
                for name, pos in positions.items()
            }
            yield row_slice.start + row_idx, {"key": key.view(np.int64), **offsets}


def _compute_anchor_spans(
    data: np.ndarray, row_bounds: np.ndarray, length: int, key_length: int
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    hasher = RangeHasher(data)
    keys = hasher(slice(None, -key_length), slice(key_length, None))
    position_mask = np.uint64((1 << (CHUNK_BYTES + length).bit_length()) - 1)
    packed_keys = keys & ~position_mask | np.arange(len(keys), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_keys, length - key_length + 1)

    split_points = np.concatenate(
        [
            np.flatnonzero(run_start_mask(minimizers)),
            row_bounds,
            row_bounds - length + 1,
        ]
    )
    split_points = np.unique(split_points.clip(0, len(minimizers)))
    start, end = split_points[:-1], split_points[1:] + length - 1
    row_idx = np.searchsorted(row_bounds, start, "right") - 1
    row_idx, start, end = (
        values[end <= row_bounds[row_idx + 1]] for values in (row_idx, start, end)
    )

    # Periodic text yields one identical anchor span per period. Keep the first to represent the run.
    is_run_start = run_start_mask(hasher(start, end), end - start, row_idx)
    repeat_idx = np.flatnonzero(~is_run_start)
    size = (end - start)[repeat_idx]
    is_run_start[repeat_idx] = (
        SubstringComparator(data)(start[repeat_idx - 1], start[repeat_idx], size) < size
    )
    anchor = (minimizers[start[is_run_start]] & position_mask).astype(np.int64)
    run_end = end[np.roll(is_run_start, -1)]
    positions = {
        "start": start[is_run_start],
        "anchor": anchor,
        "end": end[is_run_start],
        "run_end": run_end,
    }
    return row_idx[is_run_start], keys[anchor], positions


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _find_matching_spans(
    stretches: pa.RecordBatch, length: int, key_length: int
) -> pa.RecordBatch:
    """For each anchor span, return the range of its windows that also occur in another anchor span.

    The suffix array is repeatedly split into groups with an increasing longest common prefix (LCP).
    Within a group, the longest match before the anchor is with an adjacent entry in the backward
    sort order.
    """
    data, bounds = get_text_buffers(stretches["bytes"])
    anchor = stretches["anchor"].to_numpy()
    prefix_len = anchor - stretches["start"].to_numpy()
    forward_pos = bounds[:-1] + prefix_len
    reversed_data = data[::-1].copy()
    backward_pos = len(data) - forward_pos
    suffix_len = bounds[1:] - forward_pos

    suffix_order = sort_suffixes(data, forward_pos, bounds[1:])
    backward_rank = np.argsort(
        sort_suffixes(reversed_data, backward_pos, backward_pos + prefix_len)
    )
    left, right = suffix_order[:-1], suffix_order[1:]
    max_len = np.minimum(suffix_len[left], suffix_len[right])
    match_len = SubstringComparator(data)(
        forward_pos[left], forward_pos[right], max_len
    )
    lcp = np.append(0, np.where(match_len >= key_length, match_len, 0))

    compare_backward = SubstringComparator(reversed_data)
    max_backward, max_forward = np.zeros((2, len(suffix_order)), np.int32)
    while (in_group := (lcp > 0) | np.roll(lcp > 0, -1)).any():
        suffix_order = suffix_order[in_group]
        lcp = lcp[in_group]
        is_group_start = lcp == 0
        group_id = np.cumsum(is_group_start) - 1
        group_lcp = np.minimum.reduceat(
            np.where(is_group_start, length, lcp), np.flatnonzero(is_group_start)
        )[group_id]

        backward_order = suffix_order[
            np.argsort(group_id * len(anchor) + backward_rank[suffix_order])
        ]
        pair_idx = np.flatnonzero(~is_group_start)
        left = backward_order[pair_idx - 1]
        right = backward_order[pair_idx]
        forward_len = group_lcp[pair_idx]
        max_len = np.minimum(prefix_len[left], prefix_len[right])
        backward_len = compare_backward(
            backward_pos[left], backward_pos[right], max_len
        )
        is_duplicate = backward_len + forward_len >= length
        for span_idx in (left[is_duplicate], right[is_duplicate]):
            max_backward[span_idx] = np.maximum(
                max_backward[span_idx], backward_len[is_duplicate]
            )
            max_forward[span_idx] = np.maximum(
                max_forward[span_idx], forward_len[is_duplicate]
            )
        lcp = np.where(lcp > group_lcp, lcp, 0)

    spans = {
        "owner": stretches["owner"],
        "start": anchor - max_backward,
        "end": anchor + max_forward,
    }
    return pa.record_batch(spans).filter(max_forward > 0)
