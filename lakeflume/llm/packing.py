"""Pack documents into training sequences using sum-of-squares bin packing.

The heuristic counts open sequences by remaining capacity (gap) and places each piece so as to
minimize the sum of the squared counts. This keeps gaps of all sizes available, so most pieces get
an exact fit. Only lengths are shuffled for packing; token ids are joined to the placements later.
"""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume.llm.arrays import (
    lengths_to_bounds,
    ragged_indices,
    iter_row_slices,
    get_text_buffers,
)
from lakeflume.llm.frames import (
    spread,
    text_or_empty,
    get_column_type,
    unique_column_name,
)
from lakeflume.llm.tokenizing import BatchEncoder
from lakeflume.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
TOKEN_ID_DTYPE = np.dtype("<u4")

# Pieces are hash-partitioned into shards of about this size, and each shard is packed by one task.
PIECES_PER_SHARD = 50_000
ENCODE_BATCH_BYTES = 4 << 20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Only a
    document's first piece can be shorter than ``capacity``. A null or empty text yields just the
    EOS token. Rows with a null or duplicate id are processed normally. Extra columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so the encoder's word cache persists.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = BatchEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encode = tokenizer_broadcast.value["encoder"]
        for batch in batches:
            for chunk in iter_row_slices(
                get_text_buffers(batch["text"])[1], ENCODE_BATCH_BYTES
            ):
                token_ids, bounds = encode(batch["text"][chunk])
                ids_with_eos = np.insert(token_ids, bounds[1:], eos_token_id).astype(
                    TOKEN_ID_DTYPE, copy=False
                )
                yield _build_piece_batch(
                    batch["doc_id"][chunk], ids_with_eos, np.diff(bounds) + 1, capacity
                )

    texts = spread(
        docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    )
    fields = "piece int, start long, length long, ids binary"
    return texts.mapInArrow(
        tokenize_batches, f"doc_id {get_column_type(texts, 'doc_id')}, {fields}"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Each sequence is filled contiguously from offset 0. Pieces of equal length are placed in input
    order, duplicate rows are placed separately, and empty input gives empty output. Other columns
    pass through unless their name collides with an added column.
    """
    id_column = unique_column_name(pieces, "number")
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            id_column, F.monotonically_increasing_id()
        ),
        "pieces",
    )
    n_shards = max(math.ceil(keyed_pieces.count() / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), (id_column, "ascending")])
        bin_ids, offsets = _place(shard["length"].to_numpy(), capacity)
        row_ids = shard[id_column]
        return pa.table(
            {
                id_column: row_ids,
                "sequence_id": row_ids.take(bin_ids),
                "offset": offsets,
            }
        )

    placements = (
        keyed_pieces.select(
            id_column,
            "length",
            F.pmod(F.xxhash64(id_column), F.lit(n_shards)).alias("shard"),
        )
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, f"{id_column} long, sequence_id long, offset long")
    )
    return keyed_pieces.join(placements.hint("shuffle_hash"), id_column).drop(id_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int, frugal: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin id and offset within the bin.

    A bin's id is the index of its first item. Ties go to the fullest bin. If ``frugal`` is set, a
    new bin is opened only when the item fits in no existing bin.
    """
    bin_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Per gap size, how much the sum of squares increases when a bin is added and decreases when one
    # is removed. Full bins (gap 0) and unopened bins (gap ``capacity``) are not counted.
    increase = np.ones(capacity + 1)
    decrease = np.full(capacity + 1, -np.inf)
    increase[0], decrease[capacity] = 0, -4 * len(lengths) if frugal else 0

    def update_deltas(gap: int) -> None:
        count = len(bins_by_gap[gap])
        increase[gap], decrease[gap] = 2 * count + 1, (
            2 * count - 1 if count else -np.inf
        )

    for i, length in enumerate(lengths):
        new_gap = int((increase[: capacity + 1 - length] - decrease[length:]).argmin())
        if (gap := new_gap + length) < capacity:
            bin_ids[i], offsets[i] = bins_by_gap[gap].pop(), capacity - gap
            update_deltas(gap)
        if new_gap:
            bins_by_gap[new_gap].append(bin_ids[i])
            update_deltas(new_gap)
    return bin_ids, offsets


def _place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack a shard, then repack the items in partially filled bins with ``frugal=True``.

    The heuristic reserves gaps for future items, which wastes space at the end of the input.
    """
    bin_ids, offsets = pack_by_sum_of_squares(lengths.tolist(), capacity)
    repack_idx = np.flatnonzero(np.bincount(bin_ids, lengths)[bin_ids] < capacity)
    repacked_bin_ids, offsets[repack_idx] = pack_by_sum_of_squares(
        lengths[repack_idx].tolist(), capacity, frugal=True
    )
    bin_ids[repack_idx] = repack_idx[repacked_bin_ids]
    return bin_ids, offsets


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx, piece_idx = ragged_indices(piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_bounds(lengths) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )
