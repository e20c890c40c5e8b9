"""Streaming consumers of the summary topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeflume import scratch
from lakeflume.operators.cleaning import drop_null_rows
from lakeflume.operators.codec import decode
from lakeflume.operators.merging import latest_per_key
from lakeflume.schemas import (
    GROUP_KEYS,
    MESSAGE_POSITION,
    SNAPSHOT_SCHEMA,
    SUMMARY_PAYLOAD_SCHEMA,
    build_string_schema,
)
from lakeflume.sources.console import show
from lakeflume.sources.parquet import KeyedTable
from lakeflume.sources.tables import Table
from lakeflume.sources.topics import Topic
from lakeflume.streaming.runner import (
    StreamSettings,
    start_foreach_batch,
    start_upsert_stream,
)
from lakeflume.streaming.segments import open_topic


def start_summary_printer(
    topic: Topic, max_messages: int | None = None, copy: Table | None = None
) -> StreamingQuery:
    """Print each micro-batch of messages as string columns, stopping at the end of the topic.

    Every call starts from the earliest offset. Rows are also appended to ``copy`` if provided.
    """
    settings = StreamSettings(
        scratch.create_scratch_folder(topic.spark, "printer"), max_messages
    )
    fields = SUMMARY_PAYLOAD_SCHEMA.names
    decoded_df = decode(
        open_topic(topic, settings), build_string_schema(fields)
    ).select(*fields)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        show(batch_df, f"Batch {batch_id}")
        if copy is not None:
            copy.append(batch_df)

    return start_foreach_batch(decoded_df, process_batch, "append", settings)


def start_latest_summary(
    topic: Topic, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each group's latest averages into a table keyed by ``GROUP_KEYS``.

    Rows are ordered by snapshot timestamp, so a redelivered snapshot never overwrites a newer one.
    Ties go to the higher ``pair_count``, which indicates a later state of the running summary.
    """
    snapshots = decode(open_topic(topic, settings), SNAPSHOT_SCHEMA)
    tie_breakers = ["pair_count", *MESSAGE_POSITION]
    valid_df = drop_null_rows(snapshots, ["timestamp"]).select(
        *SUMMARY_PAYLOAD_SCHEMA.names, *tie_breakers
    )
    latest_df = latest_per_key(valid_df, GROUP_KEYS, ["timestamp", *tie_breakers])
    return start_upsert_stream(latest_df.drop(*tie_breakers), table, settings)
