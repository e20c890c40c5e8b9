"""Utilities for splitting an archived topic or line archive into batches for stream replay."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflume import scratch
from lakeflume.plans.topic_audits import with_max_prior_time
from lakeflume.sources.topics import FileTopic


def with_arrival_time(messages: DataFrame) -> DataFrame:
    """Add ``arrived_at``, the running maximum event time within each topic partition.

    An archived topic records only event time. This derived arrival time never decreases within a
    partition and is comparable across partitions, regardless of how fast their offsets grow.
    """
    arrival_time = F.greatest("newest_before", "msg_time")
    return with_max_prior_time(messages).withColumn("arrived_at", arrival_time)


def with_delivery_period(
    messages: DataFrame, length: timedelta, start_offset: timedelta = timedelta()
) -> DataFrame:
    """Add ``delivery``, the arrival period index. Periods start ``start_offset`` after 00:00 UTC.

    The message that advances a partition into a new period is assigned to the previous delivery,
    so the stream's watermark has crossed the period boundary before the next delivery arrives.
    """

    def get_period_index(time_col: str) -> Column:
        return F.floor(
            (F.unix_seconds(time_col) - start_offset.total_seconds())
            / length.total_seconds()
        )

    delivery_id = F.greatest(
        get_period_index("newest_before"), get_period_index("msg_time") - 1
    )
    return with_max_prior_time(messages).select(
        *messages.columns, delivery_id.alias("delivery")
    )


def replay_deliveries(
    deliveries: DataFrame, input_topic: FileTopic, query: StreamingQuery
) -> None:
    """Replay messages into a running query's input topic, one ``delivery`` per micro-batch."""
    staging_dir = scratch.create_scratch_folder(input_topic.spark, "deliveries")
    deliveries.write.parquet(staging_dir, "append", "delivery")
    delivery_ids = (
        int(name.removeprefix("delivery="))
        for name in scratch.entries(input_topic.spark, staging_dir)
    )
    for delivery_id in sorted(delivery_ids):
        scratch.commit_staged_folder(
            input_topic.spark,
            f"{staging_dir}/delivery={delivery_id}",
            f"{input_topic.path}/{delivery_id}",
        )
        query.processAllAvailable()


def split_messages_by_time(messages: DataFrame, cutoff: datetime) -> list[DataFrame]:
    """Split messages by event time into those before ``cutoff`` and those at or after it."""
    is_before_cutoff = F.col("msg_time") < F.lit(cutoff)
    return [messages.filter(is_before_cutoff), messages.filter(~is_before_cutoff)]


def split_lines_by_file_id(lines: DataFrame) -> list[DataFrame]:
    """Split lines at the midpoint of the ``file_id`` range."""
    min_file_id, max_file_id = lines.agg(F.min("file_id"), F.max("file_id")).first()
    if min_file_id is None:
        return [lines]
    is_lower_half = F.col("file_id") <= (min_file_id + max_file_id) // 2
    return [lines.filter(is_lower_half), lines.filter(~is_lower_half)]
