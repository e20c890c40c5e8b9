"""The live summary: running averages of height and weight over the result stream.

Under the streaming rules, each message is joined to every row for its athlete that has both
measures, strings are not normalized, and the country comes from the athlete record. Late messages
are never dropped. The state holds one row of totals per group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflume.functions.json_text import unwrap_exactly
from lakeflume.operators.codec import decode
from lakeflume.operators.means import (
    compute_group_means,
    mean_columns,
    merge_totals_exprs,
)
from lakeflume.operators.merging import deduplicate_stream, latest_per_key
from lakeflume.plans.athletes import filter_measured_athletes
from lakeflume.plans.messages import publish_results
from lakeflume.schemas import (
    GROUP_KEYS,
    MEASURES,
    RESULT_PAYLOAD_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from lakeflume.sources.console import show
from lakeflume.sources.parquet import HistoryTable, KeyedTable
from lakeflume.sources.tables import Table
from lakeflume.sources.topics import Topic
from lakeflume.streaming.feed import ResultFeed
from lakeflume.streaming.runner import (
    write_summary_to_sinks,
    start_foreach_batch,
    start_upsert_stream,
)


def start_live_summary(
    feed: ResultFeed,
    athletes_df: DataFrame,
    topic: Topic,
    table: Table,
    deduplicate: bool = False,
) -> StreamingQuery:
    """After each micro-batch, publish a snapshot of all groups and then append it to the table.

    The two writes are not atomic. After a failure the snapshot is redelivered to both sinks with
    the same ``batch_id`` and ``timestamp``, which consumers can use to detect the duplicate.

    With ``deduplicate``, messages are deduplicated on key, athlete, sport and medal, with no time
    limit. The state then also holds every distinct message.
    """
    results_df = feed.results()
    if deduplicate:
        valid_df = results_df.filter(F.col("athlete_id").isNotNull())
        results_df = deduplicate_stream(
            valid_df.select("msg_key", *RESULT_PAYLOAD_SCHEMA.names)
        )
    summary_df = compute_group_means(
        feed.pairs(results_df, athletes_df), GROUP_KEYS, MEASURES
    )

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_df = batch_df.withColumn("batch_id", F.lit(batch_id)).to(
            SNAPSHOT_SCHEMA
        )
        write_summary_to_sinks(snapshot_df, topic, table)

    timestamped_df = summary_df.withColumn("timestamp", F.current_timestamp())
    return start_foreach_batch(
        timestamped_df,
        write_snapshot,
        "complete",
        feed.settings,
        large_state=deduplicate,
    )


def show_inputs(athletes_df: DataFrame, results_df: DataFrame) -> None:
    """Print a preview of the athletes the stream will use and of the results."""
    show(filter_measured_athletes(athletes_df), "Athletes with both measures")
    show(results_df, "Results")


def start_replayed_summary(
    results_df: DataFrame,
    feed: ResultFeed,
    athletes_df: DataFrame,
    topic: Topic,
    table: Table,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Show the inputs, publish all results to the feed's topic, and start the live summary on it.

    To resume, call ``start_live_summary``. Republishing would double-count every result unless
    ``deduplicate`` is set.
    """
    show_inputs(athletes_df, results_df)
    publish_results(results_df, feed.topic)
    return start_live_summary(feed, athletes_df, topic, table, deduplicate)


def start_current_summary(
    feed: ResultFeed, athletes_df: DataFrame, table: KeyedTable
) -> StreamingQuery:
    """Upsert one row per group, with its ``last_msg_time``, into a table keyed by ``GROUP_KEYS``."""
    summary_df = (
        feed.pairs(feed.results(), athletes_df)
        .groupBy(*GROUP_KEYS)
        .agg(*merge_totals_exprs(MEASURES), F.max("msg_time").alias("last_msg_time"))
        .select(*GROUP_KEYS, "pair_count", *mean_columns(MEASURES), "last_msg_time")
    )
    return start_upsert_stream(summary_df, table, feed.settings)


def read_latest_stored_snapshot(table: HistoryTable) -> DataFrame:
    """Return the latest snapshot in the summary table, deduplicated by group."""
    return _get_latest_snapshot(table.last_day()).dropDuplicates(list(GROUP_KEYS))


def read_published_snapshots(topic: Topic) -> DataFrame:
    """Read and decode the summary topic's messages, preserving field values exactly as sent."""
    return decode(topic.read(), SNAPSHOT_SCHEMA, unwrap_exactly)


def read_latest_published_snapshot(topic: Topic) -> DataFrame:
    """Return the latest snapshot in the summary topic, keeping the latest message per group."""
    published_df = _get_latest_snapshot(read_published_snapshots(topic))
    snapshot_df = published_df.select(*SNAPSHOT_SCHEMA.names, "msg_time")
    return latest_per_key(snapshot_df, GROUP_KEYS, ["msg_time"]).drop("msg_time")


def _get_latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot, by timestamp and then batch ID.

    The timestamp takes precedence because batch IDs restart from 0 with a new checkpoint.
    """
    latest = snapshots_df.agg(
        F.max(F.struct(F.unix_micros("timestamp"), "batch_id"))
    ).first()[0]
    if latest is None:
        return snapshots_df
    micros, batch_id = latest
    has_latest_timestamp = F.col("timestamp") == F.timestamp_micros(F.lit(micros))
    return snapshots_df.filter(
        has_latest_timestamp & F.col("batch_id").eqNullSafe(batch_id)
    )
