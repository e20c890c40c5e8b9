"""Read a file-backed topic in bounded micro-batches, regardless of its file sizes.

Spark's file source only reads whole files. A relay query therefore splits each new topic file into
small segments under the checkpoint directory, in arrival order, and the main query reads those.
"""

import re
import uuid

from pyspark.sql import DataFrame

from lakeflume import scratch
from lakeflume.schemas import MESSAGE_POSITION
from lakeflume.sources.topics import FileTopic, Topic
from lakeflume.streaming.replay import with_arrival_time
from lakeflume.streaming.runner import StreamSettings, start_foreach_batch

# A micro-batch is split into up to one segment per core, provided each has this many messages.
_MIN_SEGMENT_MESSAGES = 1000


def open_topic(topic: Topic, settings: StreamSettings) -> DataFrame:
    """Read a topic as a stream with at most ``settings.max_messages`` messages per micro-batch.

    Checkpoints track files by name, so an existing checkpoint keeps its original read mode
    (direct or segmented).
    """
    max_messages = settings.max_messages
    if not isinstance(topic, FileTopic) or not _uses_segments(topic, settings):
        return topic.stream(max_messages)

    spark = topic.spark
    segments_dir = f"{settings.checkpoint}/segments"
    num_cores = spark.sparkContext.defaultParallelism
    segment_size = max_messages and max_messages // min(
        max(max_messages // _MIN_SEGMENT_MESSAGES, 1), num_cores
    )
    scratch.ensure_folder(spark, segments_dir)

    def split_batch(messages_df: DataFrame, batch_id: int) -> None:
        # Write the first micro-batch even for an empty topic so that the job creates its tables.
        should_write = batch_id == 0 or not messages_df.isEmpty()
        if should_write and not scratch.exists(spark, f"{segments_dir}/{batch_id}"):
            scratch.commit_staged_folder(
                spark,
                _write_segments(messages_df, segments_dir, segment_size),
                f"{segments_dir}/{batch_id}",
            )

    relay_settings = StreamSettings(
        f"{settings.checkpoint}/relay", until_stopped=settings.until_stopped
    )
    relay_query = start_foreach_batch(
        topic.stream(), split_batch, "append", relay_settings
    )
    if settings.until_stopped:
        settings.supports.feeders.append(relay_query)
    else:
        relay_query.awaitTermination()
    return FileTopic(spark, segments_dir, segment_size).stream(max_messages)


def _uses_segments(topic: FileTopic, settings: StreamSettings) -> bool:
    checkpoint_entries = set(scratch.entries(topic.spark, settings.checkpoint))
    if checkpoint_entries & {"segments", "offsets"} or settings.max_messages is None:
        return "segments" in checkpoint_entries
    return (
        topic.segment_messages is None or topic.segment_messages > settings.max_messages
    )


def _write_segments(
    messages_df: DataFrame, parent_dir: str, segment_size: int | None
) -> str:
    """Write segments to a new hidden staging directory and return its path.

    Modification times are set so that the file source reads the segments in order.
    """
    spark = messages_df.sparkSession
    staging_dir = f"{parent_dir}/_{uuid.uuid4().hex}"
    sort_cols = ["arrived_at", *MESSAGE_POSITION]
    FileTopic(spark, staging_dir, segment_size).append(
        with_arrival_time(messages_df).orderBy(*sort_cols)
    )

    def parse_part_numbers(filename: str) -> tuple[int, ...]:
        return tuple(map(int, re.match(r"part-(\d+)-.*c(\d+)\.", filename).groups()))

    for filename in sorted(scratch.entries(spark, staging_dir), key=parse_part_numbers):
        scratch.touch(spark, f"{staging_dir}/{filename}")
    return staging_dir
