"""Audits of stored topics for missing, late and duplicate messages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.functions.times import MICROS_PER_SECOND, micros_between
from lakeflume.operators.cleaning import drop_null_rows, union_with_label
from lakeflume.operators.ordered import find_consecutive_ranges, preceding_max
from lakeflume.plans.messages import decode_results, decode_summaries
from lakeflume.schemas import GROUP_KEYS, MESSAGE_POSITION

LATE_AFTER_SECONDS = 600
# A topic has few partitions, so each is scanned in blocks of 2 ** 14 offsets.
_BLOCK_BITS = 14


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each topic partition."""
    keys = ["topic_name", "msg_partition"]
    offsets = union_with_label(
        {name: df.select(*MESSAGE_POSITION) for name, df in topics.items()}, keys[0]
    )
    offset_ranges = find_consecutive_ranges(offsets, keys, "msg_offset")
    range_start = F.col("first")
    previous_end = F.col("previous")
    return (
        preceding_max(
            offset_ranges,
            keys,
            ["first"],
            _get_offset_block(range_start),
            "last",
            "previous",
        )
        .filter(range_start > previous_end + 1)
        .select(
            *keys,
            (previous_end + 1).alias("first_missing"),
            (range_start - 1).alias("last_missing"),
            (range_start - previous_end - 1).alias("missing_count"),
        )
    )


def with_max_prior_time(messages: DataFrame) -> DataFrame:
    """Add ``newest_before``, the maximum ``msg_time`` at earlier offsets in the same partition."""
    partition_keys = ["msg_partition"]
    block = _get_offset_block(F.col("msg_offset"))
    return preceding_max(
        messages, partition_keys, ["msg_offset"], block, "msg_time", "newest_before"
    )


def find_late_messages(
    messages: DataFrame, threshold_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Find messages over ``threshold_seconds`` older than a preceding one in their partition."""
    delay_micros = micros_between("msg_time", "newest_before")
    return (
        with_max_prior_time(messages.select(*MESSAGE_POSITION, "msg_time"))
        .filter(delay_micros > threshold_seconds * MICROS_PER_SECOND)
        .withColumn("late_seconds", F.floor(delay_micros / MICROS_PER_SECOND))
    )


def _get_offset_block(offset: Column) -> Column:
    return F.shiftright(offset, _BLOCK_BITS)


def reconcile_results_with_messages(
    results: DataFrame, result_messages: DataFrame
) -> DataFrame:
    """Count results without a message and messages without a result, per contest.

    Both sides are unioned and aggregated by contest and athlete to avoid a full outer join.
    """
    table_df = results.select(
        F.col("result_id").cast("string").alias("msg_key"), "athlete_id"
    )
    topic_df = decode_results(result_messages).select("msg_key", "athlete_id")
    count_diff = F.col("table_rows") - F.col("topic_messages")
    return (
        drop_null_rows(
            union_with_label({"table": table_df, "topic": topic_df}, "side"),
            ["msg_key"],
        )
        .groupBy("msg_key", "athlete_id")
        .agg(
            F.count_if(F.col("side") == "table").alias("table_rows"),
            F.count_if(F.col("side") == "topic").alias("topic_messages"),
        )
        .groupBy("msg_key")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            F.sum("topic_messages").alias("topic_messages"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_count"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_count"),
        )
    )


def audit_snapshot_deliveries(summary_messages: DataFrame) -> DataFrame:
    """Count messages, groups and duplicated groups in each snapshot of the summary topic.

    A running summary never loses a group, so a drop in ``group_count`` indicates lost messages.
    """
    return (
        decode_summaries(summary_messages)
        .groupBy("timestamp", *GROUP_KEYS)
        .agg(F.count("*").alias("copies"))
        .groupBy("timestamp")
        .agg(
            F.sum("copies").alias("message_count"),
            F.count("*").alias("group_count"),
            F.count_if(F.col("copies") > 1).alias("repeated_groups"),
        )
    )
