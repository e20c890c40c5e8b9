"""Near-duplicate detection with Order MinHash (Marçais et al., 2019).

Each word shingle is labelled with its occurrence number within the text. A sketch holds the few
labelled shingles with the smallest hashes *in text order*, so two sketches match only if the texts
share both content and order. Documents with a matching sketch are candidates, and are linked if
they pass both a banded alignment and an exact shingle overlap check.

Candidate pairs are never materialized. Exact duplicates are first collapsed into one node. Each
bucket is verified in a single task that emits a spanning forest, and oversized buckets are split
into blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume.llm.arrays import (
    HashedWords,
    lengths_to_bounds,
    hash_ngrams,
    mix64,
    ragged_indices,
    run_start_mask,
    iter_row_slices,
    hash_words,
    get_text_buffers,
)
from lakeflume.llm.edit_distance import is_within_edit_distance
from lakeflume.llm.frames import (
    document_key,
    join_aggregates,
    map_groups,
    apply_text_udf,
    spread,
    unique_column_name,
    with_struct_fields,
)
from lakeflume.operators.components import connected_components
from lakeflume.scratch import materialize

# Expected number of shingles per text and sketch that pass the hash threshold used to prefilter
# the search for the smallest hashes.
SHORTLIST_SIZE = 12
# Maximum number of incidence matrix cells processed at once when counting a block's overlaps.
MAX_MATRIX_CELLS = 1 << 22
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Settings for Order MinHash near-duplicate detection.

    Two texts are linked if both their word-level edit similarity and the Jaccard similarity of
    their labelled shingles are at least ``similarity``.

    Each of the ``sketches`` holds ``picks`` shingles, so the false negative rate at the threshold
    is about ``(1 - similarity ** picks) ** sketches``: 1 in 38,000 by default. Buckets are split
    into blocks of about ``block_docs`` documents and at most about ``block_bytes`` bytes.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    picks: int = 4
    sketches: int = 20
    block_docs: int = 512
    block_bytes: int = 4 << 20


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_first`` for each input row.

    A cluster is a connected component of linked documents. ``class_id`` is its minimum id, and
    ``is_first`` marks its first document. Words are split on whitespace. Texts with the same word
    sequence are always linked, so null and empty texts form one cluster. A text shorter than a
    shingle is linked only to such exact matches. Long texts are not truncated.

    Null ids sort first, and texts with the same id are ordered by hash. Rows with the same id and
    text count as one document and all get the same result. Empty input gives empty output, and
    extra columns are ignored.
    """
    return _classes(docs, method).select(
        "owner.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("owner") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row for the first document in each cluster, with its columns unchanged."""
    key_column = unique_column_name(docs, "owner")
    canonical_keys = (
        _classes(docs, method).select(F.col("first").alias(key_column)).distinct()
    )
    # Cast to the stored key's exact type so that the join reuses the dropDuplicates shuffle.
    doc_key = document_key().cast(canonical_keys.schema[key_column].dataType)
    keyed_docs = docs.withColumn(key_column, doc_key).dropDuplicates([key_column])
    return keyed_docs.join(canonical_keys.hint("shuffle_hash"), key_column).drop(
        key_column
    )


def _classes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each row's ``owner`` key with the ``first`` key and ``class_size`` of its cluster."""
    texts = spread(docs.select(document_key().alias("owner"), "text"))
    sketch_struct = apply_text_udf(
        partial(_compute_sketches, method=method), "digest binary, keys array<bigint>"
    )
    sketches = materialize(
        with_struct_fields(texts, sketch_struct).drop("text"), "sketches"
    )
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(F.min("owner").alias("least"), F.count_distinct("owner").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )

    node_sketches = sketches.dropDuplicates(["digest"]).join(nodes, "digest")
    members = _merge_buckets(
        node_sketches.select("node", F.explode("keys").alias("key"))
    )
    candidate_nodes = (
        members.groupBy("node")
        .agg(F.collect_list("key").alias("keys"))
        .join(nodes, "node")
    )
    candidates = materialize(
        texts.join(
            candidate_nodes.hint("shuffle_hash"), F.col("owner") == F.col("least")
        )
        .select("node", "keys", F.make_valid_utf8("text").alias("text"))
        .dropDuplicates(["node"])
        .withColumn("bytes", F.octet_length("text")),
        "candidates",
    )

    labelled_nodes = nodes.join(
        _find_components(candidates, method), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    clusters = labelled_nodes.groupBy("component").agg(
        F.min("least").alias("first"), F.sum("copies").alias("class_size")
    )
    return sketches.join(
        join_aggregates(labelled_nodes, clusters, "component"), "digest"
    ).select("owner", "first", "class_size")


def _merge_buckets(entries: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, re-keyed by the bucket's minimum node (its hub).

    A group of near-duplicates produces a bucket per sketch. Most of these share a hub and are
    merged, which avoids shuffling and verifying the same texts repeatedly.
    """
    hubs = entries.groupBy("key").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    candidate_buckets = hubs.filter(F.col("size") > 1).drop("size").hint("shuffle_hash")
    return (
        join_aggregates(entries, candidate_buckets, "key")
        .select(F.col("hub").alias("key"), "node")
        .distinct()
    )


def _find_components(candidates: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the connected ``component`` of each candidate ``node``."""
    members = candidates.withColumn("key", F.explode("keys")).drop("keys")
    load_factor = F.greatest(
        F.count("*") / method.block_docs, F.sum("bytes") / method.block_bytes
    )
    oversized_buckets = materialize(
        members.groupBy("key")
        .agg(F.least(F.ceil(load_factor), F.count("*") - 1).alias("blocks"))
        .filter(F.col("blocks") > 1),
        "crowded",
    )
    nodes = candidates.select("node")
    if oversized_buckets.isEmpty():
        return connected_components(
            nodes, _find_verified_edges(members.withColumn("block", F.lit(0)), method)
        )

    # Replicate a split bucket's hub to all its blocks so that a dense bucket connects in one pass.
    primary_block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    target_blocks = F.when(F.col("node") == F.col("key"), all_blocks).otherwise(
        F.array(primary_block)
    )
    with_block_counts = members.join(oversized_buckets, "key", "left").fillna(
        {"blocks": 1}
    )
    edges = _find_verified_edges(
        with_block_counts.withColumn("block", F.explode(target_blocks)), method
    )
    components = materialize(connected_components(nodes, edges), "components")

    split_members = members.join(oversized_buckets, "key").join(components, "node")
    linkable_members = materialize(
        _filter_linkable_members(split_members, method), "open-members"
    )
    if linkable_members.isEmpty():
        return components
    return connected_components(
        nodes,
        edges.union(
            _find_verified_edges(_assign_comparison_blocks(linkable_members), method)
        ),
    )


def _filter_linkable_members(
    split_members: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the members of split buckets that could still link to a node in another block.

    Texts that share too few shingles with other split-bucket texts are pruned, which eliminates
    buckets caused by shared boilerplate. Buckets that already form one component are also pruned.
    """
    count_shingles = partial(_iter_shingle_counts, words=method.shingle_words)
    texts = split_members.select("node", "text").dropDuplicates(["node"])
    low_overlap_nodes = (
        texts.mapInArrow(count_shingles, "shingle long, node long, size long, n long")
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter(F.col("n") == 1)
        .groupBy("node", "size")
        .count()
        .filter(
            F.col("count") > (1 - method.similarity + FLOAT_TOLERANCE) * F.col("size")
        )
    )
    linkable = split_members.join(
        materialize(low_overlap_nodes.select("node"), "loners"), "node", "left_anti"
    )
    bucket_stats = (
        linkable.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            (1 - F.max("count") / F.sum("count")).alias("stray_share"),
        )
        .filter(F.col("stray_share") > 0)
    )
    return join_aggregates(linkable, bucket_stats, "key")


def _assign_comparison_blocks(members: DataFrame) -> DataFrame:
    """Assign blocks so members outside a bucket's largest component are compared with all others.

    The blocks form a grid: rows partition the members outside that component, and columns partition
    all members.
    """
    n_columns = F.col("blocks")
    n_rows = F.ceil(F.col("blocks") * F.col("stray_share"))
    row, column = (F.pmod(F.xxhash64("node"), count) for count in (n_rows, n_columns))
    column_blocks = F.sequence(column, column + (n_rows - 1) * n_columns, n_columns)
    row_blocks = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    target_blocks = F.when(
        F.col("component") == F.col("main"), column_blocks
    ).otherwise(F.array_union(column_blocks, row_blocks))
    return members.withColumn("block", F.explode(target_blocks))


def _find_verified_edges(block_members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each block's verified edges, skipping pairs already in the same ``component``."""
    component = F.col(
        "component" if "component" in block_members.columns else "node"
    ).alias("component")
    rows = block_members.select("key", "block", "node", component, "text")
    verify = partial(_verify_blocks, method=method)
    edges = map_groups(rows, ["key", "block"], verify, "source long, target long")
    return materialize(edges, "links")


def _hash_labelled_shingles(words: HashedWords, shingle_size: int) -> HashedWords:
    """Hash each shingle together with its occurrence number, preserving text order."""
    counts = np.maximum(np.diff(words.bounds) - shingle_size + 1, 0)
    text_idx, positions = ragged_indices(counts)
    shingles = hash_ngrams(words.hashes, shingle_size)[
        words.bounds[text_idx] + positions
    ]
    shingle_keys = shingles + text_idx.view(np.uint64)
    order = np.argsort(shingle_keys)
    is_run_start = run_start_mask(shingle_keys[order])
    repeat_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    repeat_idx = repeat_idx[np.lexsort((repeat_idx, shingle_keys[repeat_idx]))]
    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(shingle_keys[repeat_idx])), append=len(repeat_idx)
    )
    shingles[repeat_idx] += ragged_indices(run_lengths)[1].view(np.uint64)
    return HashedWords(mix64(shingles), lengths_to_bounds(counts))


def _compute_sketches(texts: pa.Array, method: OrderMinHash) -> pa.Array:
    """Return a digest of each text's words and, if it has any shingles, one key per sketch."""
    words = hash_words(texts)
    shingles = _hash_labelled_shingles(words, method.shingle_words)
    counts = np.diff(shingles.bounds)
    text_idx = shingles.owners()
    sketch_sizes = np.minimum(counts, method.picks)
    slot_text_idx, slots = ragged_indices(sketch_sizes)
    hashes32 = (shingles.hashes >> np.uint64(32)).astype(np.uint32)
    max_hash = np.iinfo(np.uint32).max
    threshold = (
        max_hash * (SHORTLIST_SIZE / np.maximum(counts, SHORTLIST_SIZE))
    ).astype(np.uint32)[text_idx]

    seeds = mix64(np.arange(1, method.sketches + 1, dtype=np.uint64))
    keys = np.tile(seeds, (len(texts), 1))
    for sketch_idx, multiplier in enumerate(
        (seeds >> np.uint64(32)).astype(np.uint32) | 1
    ):
        ranks = hashes32 * multiplier
        shortlist = np.flatnonzero(ranks <= threshold)
        if (
            needs_full_scan := np.bincount(text_idx[shortlist], minlength=len(texts))
            < sketch_sizes
        ).any():
            shortlist = np.flatnonzero((ranks <= threshold) | needs_full_scan[text_idx])
        shortlist = shortlist[
            np.argsort(text_idx[shortlist] << 32 | ranks[shortlist], kind="stable")
        ]
        selected_idx = np.sort(
            shortlist[np.searchsorted(text_idx[shortlist], slot_text_idx) + slots]
        )
        positional_hashes = mix64(shingles.hashes[selected_idx] + slots.view(np.uint64))
        np.add.at(keys[:, sketch_idx], slot_text_idx, positional_hashes)

    digests = [
        xxhash.xxh3_128_digest(hashes)
        for hashes in np.split(words.hashes, words.bounds[1:-1])
    ]
    offsets = lengths_to_bounds((counts > 0) * method.sketches)
    key_lists = pa.ListArray.from_arrays(
        offsets, keys[counts > 0].ravel().view(np.int64)
    )
    return pa.StructArray.from_arrays(
        [pa.array(digests, pa.binary()), key_lists], ["digest", "keys"]
    )


def _iter_shingle_counts(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shingles in each batch slice.

    Each row has the shingle's count ``n``, one ``node`` containing it, and that node's ``size`` in
    shingles.
    """
    for batch in batches:
        for chunk in iter_row_slices(get_text_buffers(batch["text"])[1]):
            shingles = _hash_labelled_shingles(hash_words(batch["text"][chunk]), words)
            unique_hashes, first_idx, counts = np.unique(
                shingles.hashes, return_index=True, return_counts=True
            )
            text_idx = shingles.owners()[first_idx]
            nodes = batch["node"][chunk].take(text_idx)
            sizes = np.diff(shingles.bounds)[text_idx]
            yield pa.record_batch(
                {
                    "shingle": unique_hashes.view(np.int64),
                    "node": nodes,
                    "size": sizes,
                    "n": counts,
                }
            )


def _verify_blocks(rows: pa.RecordBatch, method: OrderMinHash) -> pa.RecordBatch:
    words, shingles = [], []
    for chunk in iter_row_slices(get_text_buffers(rows["text"])[1]):
        chunk_words = hash_words(rows["text"][chunk])
        chunk_shingles = _hash_labelled_shingles(chunk_words, method.shingle_words)
        words += np.split(chunk_words.hashes, chunk_words.bounds[1:-1])
        shingles += np.split(chunk_shingles.hashes, chunk_shingles.bounds[1:-1])

    nodes = rows["node"].to_numpy()
    components = rows["component"].to_numpy()
    block_starts = np.flatnonzero(
        run_start_mask(rows["key"].to_numpy(), rows["block"].to_numpy())
    )
    edges = [
        nodes[block][pair]
        for block in map(slice, block_starts, [*block_starts[1:], None])
        for pair in _build_spanning_forest(
            words[block], shingles[block], components[block], method.similarity
        )
    ]
    source, target = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"source": source, "target": target})


def _build_spanning_forest(
    words: list[np.ndarray],
    shingles: list[np.ndarray],
    initial_components: np.ndarray,
    similarity: float,
) -> Iterator[list[int]]:
    """Yield the verified pairs that form a spanning forest over a block's initial components."""
    sizes = np.array([len(s) for s in shingles])
    overlaps = _count_shared_shingles(shingles)
    passes_jaccard = overlaps >= (similarity - FLOAT_TOLERANCE) * (
        sizes + sizes[:, None] - overlaps
    )
    components = initial_components.copy()
    for i in range(len(words)):
        for j in np.flatnonzero(
            passes_jaccard[i, :i] & (components[:i] != components[i])
        ):
            if components[j] == components[i]:
                continue
            max_edits = int(
                (1 - similarity + FLOAT_TOLERANCE) * max(len(words[i]), len(words[j]))
            )
            if is_within_edit_distance(words[i], words[j], max_edits):
                components[components == components[i]] = components[j]
                yield [i, j]


def _count_shared_shingles(shingles: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of shared shingle counts for each pair of distinct texts."""
    text_idx = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    hashes = np.concatenate(shingles)
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    text_idx = text_idx[order[is_shared]]
    column_idx = np.cumsum(is_run_start[is_shared]) - 1

    overlaps = np.zeros((len(shingles),) * 2)
    chunk_width = max(MAX_MATRIX_CELLS // len(shingles), 1)
    for start in range(0, column_idx.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(column_idx, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(shingles), column_idx[chunk][-1] - start + 1), np.float32
        )
        incidence[text_idx[chunk], column_idx[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
