"""Exact and near-duplicate line removal using a partition-based edit distance join (Pass-Join).

Lines are indexed and probed by their segment keys (see ``segments``). Only these hashes are
shuffled to find buckets with at least two distinct lines. The text of those candidates is then
fetched and verified with a banded bit-parallel edit distance. Pairs are never materialized.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflume.llm.arrays import (
    lengths_to_bounds,
    ragged_indices,
    run_start_mask,
    iter_row_slices,
)
from lakeflume.llm.edit_distance import BandedVerifier
from lakeflume.llm.frames import (
    bind_once,
    document_key,
    map_groups,
    spread,
    get_column_type,
)
from lakeflume.llm.segments import Segmenter, to_code_points
from lakeflume.operators.ordered import top_n_per_group
from lakeflume.scratch import materialize

# Approximate number of lines sampled per block to decide which buckets to split. This only affects
# partitioning, never the result.
SAMPLES_PER_BLOCK = 16
MAX_HOT_KEYS = 200_000
# The number of blocks probed in a split bucket grows by this factor with each pass.
PROBE_GROWTH_FACTOR = 32
VERIFY_BATCH_SIZE = 1 << 15

LINE_POSITION_COLUMNS = ("owner", "number")


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for line matching.

    Lines of at least ``min_length`` characters match within ``max_edits``; shorter lines must be
    equal. A bucket's index is split into blocks of about ``block_lines`` lines. Buckets that would
    need ``recut_blocks`` or more blocks are re-segmented first.
    """

    max_edits: int = 3
    min_length: int = 32
    block_lines: int = 512
    recut_blocks: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= min(15, self.min_length // 4):
            raise ValueError(
                "max_edits must be at most 15, and at most a quarter of min_length"
            )


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig(), counted: bool = True
) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line, ordered by doc id and line number.

    Matching runs against the input, so a line can be removed for matching one that is also removed.
    If ``counted`` is set, the removal counts are added as ``n_exact_lines`` and ``n_near_lines``.

    Blank lines and null texts are preserved, and long lines are not truncated. Null ids sort first,
    and texts with the same id are ordered by hash. Rows with the same id and text count as one
    document and all get the same result. Empty input gives empty output. Other columns pass through
    unless their name collides with an added column.
    """
    if counted:
        docs = docs.drop("n_exact_lines", "n_near_lines")
    aliases = [
        c if c in ("doc_id", "text") else f"other{i}"
        for i, c in enumerate(docs.columns)
    ]
    keyed_docs = spread(docs.toDF(*aliases).withColumn("owner", document_key()))
    lines = (
        keyed_docs.select(
            "owner", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("line_id", F.xxhash64("line"))
    )

    # Line equality is determined by two hashes, 96 bits in total.
    position = F.struct(*LINE_POSITION_COLUMNS).alias("place")
    occurrences = materialize(
        lines.select("line_id", F.hash("line").alias("check"), position), "lines"
    )
    first_occurrences = materialize(
        occurrences.groupBy("line_id", "check").agg(
            F.min("place").alias("first"), F.count("*").alias("n")
        ),
        "first-lines",
    )
    exact_matches = occurrences.join(
        first_occurrences.filter(F.col("n") > 1).hint("shuffle_hash"),
        ["line_id", "check"],
    )
    removals = (
        exact_matches.filter(F.col("place") != F.col("first"))
        .select("place.*", F.lit(True).alias("is_exact"))
        .union(
            _find_near_duplicate_lines(
                keyed_docs, lines, first_occurrences, config
            ).withColumn("is_exact", F.lit(False))
        )
        .groupBy("owner")
        .agg(
            F.collect_set(F.when(F.col("is_exact"), F.col("number"))).alias("exact"),
            F.collect_set(F.when(~F.col("is_exact"), F.col("number"))).alias("near"),
        )
    )

    joined = keyed_docs.join(removals.hint("shuffle_hash"), "owner", "left")
    cleaned = joined.withColumn(
        "text", _remove_lines(F.col("text"), F.concat("exact", "near"))
    )
    match_types = ("exact", "near") if counted else ()
    counts = (F.coalesce(F.array_size(t), F.lit(0)).cast("long") for t in match_types)
    return cleaned.select(*aliases, *counts).toDF(
        *docs.columns, *(f"n_{t}_lines" for t in match_types)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )


def _find_near_duplicate_lines(
    keyed_docs: DataFrame,
    lines: DataFrame,
    first_occurrences: DataFrame,
    config: LineMatchConfig,
) -> DataFrame:
    """Return ``owner`` and ``number`` of first occurrences that nearly match an earlier line."""
    segmenter, hot_keys = _plan_buckets(lines, config)

    # Hot keys are salted by line id and skip the filter. Other buckets need two distinct lines.
    salt = F.when(F.col("blocks").isNull(), 0).otherwise(F.col("line_id")).alias("salt")
    members = map_groups(
        _build_index_entries(lines, segmenter).join(
            F.broadcast(hot_keys), "key", "left"
        ),
        ["key"],
        _filter_candidate_buckets,
        "key long, line_id long, indexed boolean, blocks int, copies int",
        salt=salt,
    ).fillna({"blocks": 1, "copies": 1})
    requests = (
        members.groupBy("line_id")
        .agg(
            F.collect_set(F.struct("key", "indexed", "blocks", "copies")).alias(
                "buckets"
            )
        )
        .hint("shuffle_hash")
        .join(first_occurrences, "line_id")
        .groupBy("first.owner")
        .agg(F.collect_list(F.struct("first.number", "buckets")).alias("requests"))
    )
    # Keep the unused columns so that this join and the final one reuse one shuffle of the texts.
    fetched_lines = keyed_docs.join(requests.hint("shuffle_hash"), "owner").mapInArrow(
        _fetch_lines,
        f"owner {get_column_type(keyed_docs, 'owner')}, number int, line string,"
        " buckets array<struct<key: long, indexed: boolean, blocks: int, copies: int>>",
    )
    candidates = fetched_lines.select("owner", "number", "line", F.inline("buckets"))
    max_blocks = hot_keys.agg(F.max("blocks")).first()[0] or 1
    return _match_in_passes(candidates, max_blocks, config.max_edits)


def _build_index_entries(lines: DataFrame, segmenter: Segmenter) -> DataFrame:
    schema = "key long, line_id long, indexed boolean"
    return lines.select("line_id", "line").mapInArrow(segmenter.entries, schema)


def _plan_buckets(
    lines: DataFrame, config: LineMatchConfig
) -> tuple[Segmenter, DataFrame]:
    """Return a segmenter that re-segments oversized buckets, and the remaining hot keys.

    A key is hot if its rows fill a large fraction of a block. For each hot key, ``blocks`` is the
    number of blocks its indexed lines need, and ``copies`` is the number of replicas per block
    across which the probe lines are distributed.
    """
    samples_per_block = min(SAMPLES_PER_BLOCK, config.block_lines)
    sample = lines.sample(samples_per_block / config.block_lines, seed=0).select(
        "line_id", "line"
    )
    sample = materialize(sample, "line-sample")

    def find_hot_keys(entries: DataFrame) -> DataFrame:
        n_blocks = F.greatest(
            F.ceil(F.count_if("indexed") / samples_per_block), F.lit(1)
        ).cast("int")
        n_replicas = F.ceil(F.count("*") / samples_per_block / n_blocks).cast("int")
        return materialize(
            entries.groupBy("key", "line_id", "indexed")
            .count()
            .groupBy("key")
            .agg(
                F.sum("count").alias("rows"),
                n_blocks.alias("blocks"),
                n_replicas.alias("copies"),
            )
            .filter(F.col("rows") > samples_per_block / 2)
            .orderBy(F.desc("rows"), "key")
            .limit(MAX_HOT_KEYS)
            .drop("rows"),
            "hot-keys",
        )

    segmenter = Segmenter(config.max_edits, config.min_length)
    hot_keys = find_hot_keys(entries := _build_index_entries(sample, segmenter))
    oversized_buckets = hot_keys.filter(F.col("blocks") >= config.recut_blocks)
    if oversized_buckets.isEmpty():
        return segmenter, hot_keys

    members = (
        entries.filter("indexed")
        .join(F.broadcast(oversized_buckets), "key", "left_semi")
        .distinct()
    )
    examples = top_n_per_group(
        members, ["key"], ["line_id"], SAMPLES_PER_BLOCK, "place"
    )
    examples = examples.join(sample.distinct(), "line_id")
    learned_cuts = map_groups(
        examples, ["key"], segmenter.learn_cuts, "key long, cuts array<long>"
    )
    keys, cuts = learned_cuts.toArrow().sort_by("key").columns
    segmenter = replace(
        segmenter, recut_keys=keys.to_numpy(), cuts=np.stack(cuts.to_numpy())
    )
    return segmenter, find_hot_keys(_build_index_entries(sample, segmenter))


def _match_in_passes(
    candidates: DataFrame, max_blocks: int, max_edits: int
) -> DataFrame:
    """Find lines with an earlier match, probing one block per bucket and then more in each pass.

    A line stops probing once it matches in any bucket, which limits replication in dense buckets.
    """
    n_passes = math.ceil(math.log(max_blocks, PROBE_GROWTH_FACTOR)) + 1
    step_bounds = [
        0,
        *(PROBE_GROWTH_FACTOR**power for power in range(n_passes - 1)),
        max_blocks,
    ]
    rows = candidates.withColumns({"matched": F.lit(False), "settled": F.lit(False)})
    for first_step, end_step in pairwise(step_bounds):
        replicated = _replicate_to_blocks(rows, first_step, end_step)
        match = partial(_match_blocks, first_step=first_step, max_edits=max_edits)
        rows = map_groups(
            replicated,
            ["key", "block"],
            match,
            replicated.schema,
            order=LINE_POSITION_COLUMNS,
        )
        if end_step < max_blocks:
            needs_next_pass = (F.col("blocks") > end_step) & (F.col("step") == 0)
            rows = (
                rows.filter(needs_next_pass | F.col("matched"))
                .withColumn(
                    "line", F.when(needs_next_pass, F.col("line")).otherwise("")
                )
                .withColumn("indexed", needs_next_pass & F.col("indexed"))
                .withColumn(
                    "settled",
                    F.bool_or("matched").over(
                        Window.partitionBy(*LINE_POSITION_COLUMNS)
                    ),
                )
                .filter(F.col("indexed") | F.col("matched") | ~F.col("settled"))
            )
    return rows.filter("matched").select(*LINE_POSITION_COLUMNS)


def _replicate_to_blocks(rows: DataFrame, first_step: int, end_step: int) -> DataFrame:
    """Replicate each row once per ``step`` of a pass and assign the target ``block``.

    Step 0 is the row's primary block. Steps in ``[first_step, end_step)`` probe the blocks at those
    offsets from it. Negative steps copy an indexed line to the other replicas of its primary block.
    """
    n_blocks = F.col("blocks")
    n_replicas = F.col("copies")
    step = F.col("step")
    primary_steps = F.sequence(
        F.when(F.col("indexed"), 1 - n_replicas).otherwise(0), F.lit(0)
    )
    probe_steps = F.sequence(F.lit(first_step), F.least(F.lit(end_step), n_blocks) - 1)
    steps = F.when(F.col("settled"), primary_steps).otherwise(
        F.array_union(primary_steps, probe_steps)
    )
    block = F.pmod(
        F.hash(*LINE_POSITION_COLUMNS).cast("long") + F.greatest(step, F.lit(0)),
        n_blocks,
    )
    replica = F.pmod(
        F.xxhash64(*LINE_POSITION_COLUMNS) % n_replicas + F.least(step, F.lit(0)),
        n_replicas,
    )
    return rows.withColumn("step", F.explode(steps)).withColumn(
        "block", replica * n_blocks + block
    )


def _filter_candidate_buckets(rows: pa.RecordBatch) -> pa.RecordBatch:
    bucket_starts = np.flatnonzero(run_start_mask(rows["key"].to_numpy()))
    line_ids = rows["line_id"].to_numpy()
    indexed = rows["indexed"].to_numpy(zero_copy_only=False)
    has_distinct_lines = np.minimum.reduceat(
        line_ids, bucket_starts
    ) < np.maximum.reduceat(line_ids, bucket_starts)
    is_candidate = has_distinct_lines & np.logical_or.reduceat(indexed, bucket_starts)
    is_hot = rows["blocks"].is_valid().to_numpy(zero_copy_only=False)
    return rows.filter(
        np.repeat(is_candidate, np.diff(bucket_starts, append=len(rows))) | is_hot
    )


def _fetch_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pc.split_pattern(batch["text"].cast(pa.binary()), b"\n")
        row_idx = pc.list_parent_indices(batch["requests"])
        line_numbers, buckets = batch["requests"].flatten().flatten()
        raw_lines = lines.values.take(
            pc.add(lines.offsets.take(row_idx), line_numbers)
        ).to_pylist()
        decoded_lines = pa.array(
            [raw.decode(errors="replace") for raw in raw_lines], pa.string()
        )
        doc_keys = batch["owner"].take(row_idx)
        yield pa.record_batch(
            {
                "owner": doc_keys,
                "number": line_numbers,
                "line": decoded_lines,
                "buckets": buckets,
            }
        )


def _match_blocks(
    rows: pa.RecordBatch, first_step: int, max_edits: int
) -> pa.RecordBatch:
    """Compare each probe line with the earlier indexed lines in its block until one matches."""
    indexed, matched, step = (
        np.array(rows[name]) for name in ("indexed", "matched", "step")
    )
    is_block_start = run_start_mask(rows["key"].to_numpy(), rows["block"].to_numpy())
    indexed_rows = np.flatnonzero(indexed & (step <= 0))
    scan_end = np.searchsorted(indexed_rows, np.arange(len(rows)))
    cursor = scan_end[is_block_start][np.cumsum(is_block_start) - 1]

    verifier = BandedVerifier(*to_code_points(rows["line"]), max_edits)
    probes = np.flatnonzero((step >= first_step) & ~np.array(rows["settled"]))
    stride = 1
    while (
        probes := probes[~matched[probes] & (cursor[probes] < scan_end[probes])]
    ).size:
        counts = np.minimum(scan_end[probes] - cursor[probes], stride)
        for chunk in iter_row_slices(lengths_to_bounds(counts), VERIFY_BATCH_SIZE):
            probe_idx, offsets = ragged_indices(counts[chunk])
            probe_rows = probes[chunk][probe_idx]
            distances = verifier(probe_rows, indexed_rows[cursor[probe_rows] + offsets])
            # All candidates are first occurrences, so a distance of 0 is a self-match.
            matched[probe_rows[(distances > 0) & (distances <= max_edits)]] = True
        cursor[probes] += counts
        stride *= 4
    return rows.set_column(
        rows.schema.get_field_index("matched"), "matched", pa.array(matched)
    )
