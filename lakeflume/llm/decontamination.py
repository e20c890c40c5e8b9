"""Detect benchmark contamination in documents using approximate matching.

Item-sized windows of each document are embedded by random walks and hashed by bit sampling (see
``walk_embedding``). A window that shares a key with an item is verified by exact edit distance.
Windows with too few of the benchmark's word trigrams cannot match and are pruned before embedding.

The corpus is scanned once per benchmark block, and is not shuffled if there is only one block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.llm.arrays import (
    HashedWords,
    build_byte_lookup,
    hash_ngrams,
    bucketize_lengths,
    ragged_indices,
    hash_words,
)
from lakeflume.llm.edit_distance import substring_distance
from lakeflume.llm.frames import (
    bind_once,
    document_key,
    apply_text_udf,
    spread,
    get_column_type,
    unique_column_name,
)
from lakeflume.llm.walk_embedding import WalkKeySampler
from lakeflume.scratch import materialize

WORD_BYTES = build_byte_lookup(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
)
# Non-ASCII spaces, quotes and dashes, which separate words like their ASCII equivalents.
WIDE_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

WINDOW_BATCH_SIZE = 1024
# The benchmark n-gram table has 64 slots per n-gram, capped at 2 ** MAX_TABLE_BITS slots in total.
MAX_TABLE_BITS = 24


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching thresholds and index settings for leak detection.

    A passage leaks if a document contains it with at most ``max_edit_share`` of its words edited.
    An item's passages are its full text, split evenly if longer than ``max_words``, and each line
    with at least ``line_words`` words. Items shorter than ``min_words`` are skipped because they
    would match by chance. Exact copies are always found; copies with the maximum number of edits at
    random positions are found with probability ``recall``. The benchmark is indexed in blocks of
    about ``block_bytes``.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 8
    line_words: int = 13
    max_words: int = 64
    block_bytes: int = 4 << 20

    def max_edits(self, words: int) -> int:
        """Return the maximum number of edits allowed for a passage of this length."""
        return int(self.max_edit_share * words + 1e-9)

    def whole_grams(self, words: int, ngram_size: int) -> int:
        """Return a lower bound on the number of n-grams left intact by the allowed edits."""
        return words - ngram_size + 1 - ngram_size * self.max_edits(words)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add ``leaks``, a sorted array of each matched ``item_id`` and its minimum word ``edits``.

    Matching ignores case and punctuation. Null and empty texts have no leaks, and long texts are
    searched in full. Duplicate documents are each searched. Items with null text are ignored, and
    items with the same ID (including null) are reported as one. Either input may be empty. An
    existing ``leaks`` column is replaced; all other columns pass through.
    """
    return _with_leaks(spread(docs_df), benchmark_df, config, "leaks")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, leaving the columns unchanged."""
    leaks_col = unique_column_name(docs_df, "leaks")
    return (
        _with_leaks(docs_df, benchmark_df, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig,
    leaks_col: str,
) -> DataFrame:
    text = F.make_valid_utf8("text").alias("text")
    items_df = benchmark_df.filter(F.col("text") != "").select("item_id", text)
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    if num_blocks == 1:
        return docs_df.withColumn(
            leaks_col, _min_edits_per_item(_find_block_leaks(items_df, config))
        )

    def search_block(block: int) -> DataFrame:
        block_df = items_df.distinct().filter(
            F.pmod(F.hash("item_id", "text"), F.lit(num_blocks)) == block
        )
        leak = F.explode(_find_block_leaks(block_df, config)).alias(leaks_col)
        return materialize(
            docs_df.select(document_key().alias(join_key), leak), "leaks"
        )

    join_key = unique_column_name(docs_df, "owner")
    leaks_df = reduce(DataFrame.union, map(search_block, range(num_blocks)))
    doc_leaks_df = leaks_df.groupBy(join_key).agg(
        F.collect_set(leaks_col).alias(leaks_col)
    )
    joined_df = (
        docs_df.drop(leaks_col)
        .withColumn(join_key, document_key())
        .join(doc_leaks_df, join_key, "left")
    )
    return joined_df.withColumn(
        leaks_col, _min_edits_per_item(F.coalesce(leaks_col, F.array()))
    ).drop(join_key)


def _find_block_leaks(items_df: DataFrame, config: LeakSearchConfig) -> Column:
    """Index one size-bounded benchmark block and return a column of its matches in ``text``."""
    return_type = (
        f"array<struct<item_id: {get_column_type(items_df, 'item_id')}, edits: int>>"
    )
    return apply_text_udf(
        PassageIndex(items_df.toArrow(), config).find, return_type, slice_bytes=2 << 20
    )


def _min_edits_per_item(leaks: Column) -> Column:
    def deduplicate(sorted_leaks: Column) -> Column:
        def is_first_for_item(leak: Column, idx: Column) -> Column:
            return (idx == 0) | ~leak["item_id"].eqNullSafe(
                F.get(sorted_leaks, idx - 1)["item_id"]
            )

        return F.filter(sorted_leaks, is_first_for_item)

    return bind_once(F.sort_array(leaks), deduplicate)


class PassageIndex:
    """An index of the passages in one benchmark block, bucketed by length."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        item_passages = list(_passages(items["text"].combine_chunks(), config))
        self._search = config
        self._passages = [words for _, words in item_passages]
        item_indices = np.array([item_idx for item_idx, _ in item_passages], int)
        self._item_ids = items["item_id"].combine_chunks().take(item_indices)

        lengths = np.array([len(words) for words in self._passages], int)
        self._gram = max(
            size
            for size in (1, 2, 3)
            if all(config.whole_grams(n, size) > 0 for n in set(lengths))
        )
        table_bits = min(int(lengths.sum()).bit_length() + 6, MAX_TABLE_BITS)
        self._slot_shift = np.uint64(64 - table_bits)
        self._classes_by_slot = np.zeros(1 << table_bits, np.uint16)
        self._classes = []
        widths = bucketize_lengths(lengths, bits=3)
        for bucket_idx, width in enumerate(np.unique(widths).tolist()):
            passage_ids = np.flatnonzero(widths == width)
            bit = np.uint16(1 << bucket_idx % 16)
            self._classes.append(
                (bit, _LengthBucketIndex(width, passage_ids, self._passages, config))
            )
            for passage_id in passage_ids:
                self._classes_by_slot[self._slots(self._passages[passage_id])] |= bit

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the ``item_id`` and ``edits`` of every matching passage for each text."""
        words = _hash_normalized_words(texts)
        # Zero-pad before each text so that windows cannot span two texts.
        padding = 2 * self._search.max_words
        hashes = np.zeros(len(words.hashes) + padding * (len(texts) + 1), np.uint64)
        hashes[np.arange(len(words.hashes)) + padding * (words.owners() + 1)] = (
            words.hashes
        )
        text_ends = words.bounds[1:] + padding * np.arange(1, len(texts) + 1)

        min_edits: dict[tuple[int, int], int] = {}
        for passage_id, first_start, last_start in self._candidates(hashes):
            pattern = self._passages[passage_id].tolist()
            max_edits = self._search.max_edits(len(pattern))
            text_idx = int(np.searchsorted(text_ends, first_start, "right"))
            end = min(last_start + len(pattern) + max_edits, text_ends[text_idx])
            edits = substring_distance(
                pattern, hashes[first_start - len(pattern) // 2 : end].tolist()
            )
            if edits <= min_edits.get((text_idx, passage_id), max_edits):
                min_edits[text_idx, passage_id] = edits

        rows = sorted((*key, edits) for key, edits in min_edits.items())
        text_idx, passage_id, edits = np.array(rows, np.int32).reshape(-1, 3).T
        item_ids = self._item_ids.take(passage_id)
        leaks = pa.StructArray.from_arrays([item_ids, edits], ["item_id", "edits"])
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), leaks
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hash_ngrams(hashes, self._gram) >> self._slot_shift).view(np.int64)

    def _candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        bucket_masks = self._classes_by_slot.take(self._slots(hashes))
        ngram_hits = np.flatnonzero(bucket_masks)
        for bit, bucket in self._classes:
            starts = bucket.windows(
                ngram_hits[bucket_masks[ngram_hits] & bit != 0], self._gram
            )
            for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
                yield from bucket.collisions(
                    hashes, starts[offset : offset + WINDOW_BATCH_SIZE]
                )


class _LengthBucketIndex:
    """LSH tables for one length bucket, built by embedding each passage's first ``width`` words."""

    def __init__(
        self,
        width: int,
        passage_ids: np.ndarray,
        passages: list[np.ndarray],
        config: LeakSearchConfig,
    ) -> None:
        self._search = config
        self._lengths = {len(passages[i]) for i in passage_ids}
        max_len = max(self._lengths)
        self._sampler = WalkKeySampler.for_recall(
            width, max_len, config.max_edits(max_len), config.recall
        )
        prefixes = np.concatenate([passages[i][:width] for i in passage_ids])
        num_batches = math.ceil(len(passage_ids) / WINDOW_BATCH_SIZE)
        start_batches = np.array_split(np.arange(0, len(prefixes), width), num_batches)
        keys = np.concatenate(
            [self._sampler.keys(prefixes, starts) for starts in start_batches]
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._owners = passage_ids.astype(np.int32)[order // keys.shape[1]]

    def windows(self, ngram_hits: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return the start positions of windows with enough n-gram hits for a possible match."""
        min_hits = min(
            self._search.whole_grams(length, ngram_size) for length in self._lengths
        )
        max_offset = (
            max(length + self._search.max_edits(length) for length in self._lengths)
            - ngram_size
        )
        min_starts = ngram_hits[min_hits - 1 :] - max_offset
        range_idx, offset = ragged_indices(
            np.maximum(ngram_hits[: len(min_starts)] - min_starts + 1, 0)
        )
        return np.unique(min_starts[range_idx] + offset)

    def collisions(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(passage_id, first_start, last_start)`` per group of nearby colliding windows."""
        keys = self._sampler.keys(hashes, starts)
        low = np.searchsorted(self._keys, keys)
        window, repetition = np.nonzero(self._keys.take(low, mode="clip") == keys)
        low = low[window, repetition]
        hit, offset = ragged_indices(
            np.searchsorted(self._keys, keys[window, repetition], "right") - low
        )
        passage_ids = self._owners[low[hit] + offset].astype(np.int64)
        pairs = np.unique(passage_ids << 32 | starts[window[hit]])
        for group in np.split(
            pairs, np.flatnonzero(np.diff(pairs) > self._sampler.width // 2) + 1
        ):
            if group.size:
                yield int(group[0] >> 32), int(group[0] & 0xFFFFFFFF), int(
                    group[-1] & 0xFFFFFFFF
                )


def _hash_normalized_words(texts: pa.Array) -> HashedWords:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), WIDE_SEPARATORS, " ")
    return hash_words(normalized, WORD_BYTES)


def _passages(
    texts: pa.Array, config: LeakSearchConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Split items into passages, yielding the item index and word hashes of each passage."""
    lines = pc.split_pattern(texts, "\n")
    words = _hash_normalized_words(lines.flatten())
    line_offsets = lines.offsets.to_numpy()
    for item_idx, (start_line, end_line) in enumerate(pairwise(line_offsets)):
        word_offsets = words.bounds[start_line : end_line + 1].tolist()
        spans = {
            (a, b) for a, b in pairwise(word_offsets) if b - a >= config.line_words
        }
        for start, end in sorted(spans | {(word_offsets[0], word_offsets[-1])}):
            if end - start >= config.min_words:
                num_chunks = math.ceil((end - start) / config.max_words)
                yield from (
                    (item_idx, chunk)
                    for chunk in np.array_split(words.hashes[start:end], num_chunks)
                )
