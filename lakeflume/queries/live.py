"""The live summary streaming query and its variants, each run until all messages are consumed.

``max_messages`` limits the micro-batch size and never affects the result.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflume.operators.cleaning import union_with_label
from lakeflume.plans.deliveries import upsert_athletes
from lakeflume.plans.messages import publish_results
from lakeflume.queries import sql_fragments as sql
from lakeflume.queries.topics import RESULT_JSON_SQL, RESULT_MESSAGES_SQL
from lakeflume.queries.workspace import CUTOVER, Workspace
from lakeflume.schemas import (
    ATHLETE_SCHEMA,
    ATHLETES,
    GROUP_KEYS,
    JOURNAL_SCHEMA,
    MEASURES,
    RESULTS,
    SUMMARY_PAYLOAD_SCHEMA,
)
from lakeflume.sources.dataset import RESULT_TOPIC
from lakeflume.sources.line_archive import parse_records
from lakeflume.sources.parquet import KeyedTable, ParquetTable
from lakeflume.streaming import drills, journal, replay, summary
from lakeflume.streaming.feed import ResultFeed
from lakeflume.streaming.runner import stopping

COUNT_AND_MEAN_COLUMNS = (*GROUP_KEYS, "pair_count", "avg_height", "avg_weight")
# The starting edition year of each publish batch after the first.
PUBLISH_BATCH_START_YEARS = (1980, 1990, 2000, 2010)
JOURNAL_PERIOD = timedelta(days=4)

_IS_BEFORE_CUTOVER = f"msg_time < TIMESTAMP '{CUTOVER:%Y-%m-%d %H:%M:%S}'"


def _run_summary_to_completion(
    workspace: Workspace,
    feed: ResultFeed,
    athletes: DataFrame,
    count_once: bool = False,
) -> DataFrame:
    """Run the live summary to the end of the feed, and return the table's latest snapshot."""
    topic = workspace.topic("summaries")
    table = workspace.history("summary")
    summary.start_live_summary(
        feed, athletes, topic, table, count_once
    ).awaitTermination()
    return summary.read_latest_stored_snapshot(table)


def live_summary(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Stream running averages of the results to a topic and a table; return the latest snapshot."""
    workspace = Workspace(spark, sf_dir, "live-summary", max_messages)
    return _run_summary_to_completion(
        workspace, workspace.feed(), workspace.data.raw(ATHLETES)
    ).select(*SUMMARY_PAYLOAD_SCHEMA.names)


RUNNING_MEANS_SQL = (
    f"SELECT {sql.GROUP}, {sql.MEANS} FROM {sql.STREAM_PAIRS} GROUP BY ALL"
)


def publish_and_summarize(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Publish the results table, stream it into the live summary, and return the latest snapshot."""
    workspace = Workspace(spark, sf_dir, "replayed-summary", max_messages)
    results = workspace.data.raw(RESULTS)
    athletes = workspace.data.raw(ATHLETES)
    feed = workspace.feed(workspace.inbox())
    topic = workspace.topic("summaries")
    table = workspace.history("summary")
    summary.start_replayed_summary(
        results, feed, athletes, topic, table
    ).awaitTermination()
    return summary.read_latest_stored_snapshot(table).select(
        *SUMMARY_PAYLOAD_SCHEMA.names
    )


REPLAYED_MEANS_SQL = f"""
WITH published AS (SELECT encode(msg_value) AS msg_value FROM ({RESULT_MESSAGES_SQL})),
     results AS (SELECT {sql.RESULT_FIELDS} FROM {sql.extract_json_bodies("published")})
SELECT {sql.GROUP}, {sql.MEANS} FROM {sql.stream_pairs("results")} GROUP BY ALL
"""


def live_summary_until_stopped(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Run the live summary as a service while results are published in batches by year range.

    Returns the latest snapshot in each of the two sinks after every publish batch.
    """
    workspace = Workspace(spark, sf_dir, "summary-service", max_messages)
    results = workspace.data.raw(RESULTS)
    athletes = workspace.data.raw(ATHLETES)
    input_topic = workspace.inbox()
    topic = workspace.topic("summaries")
    table = workspace.history("summary")
    publish_batch = sum(
        F.when(F.col("edition_year") >= start, 1).otherwise(0)
        for start in PUBLISH_BATCH_START_YEARS
    )

    summary.show_inputs(athletes, results)
    feed = workspace.feed(input_topic, until_stopped=True)
    last_batch_ids = []
    with stopping(summary.start_live_summary(feed, athletes, topic, table)) as query:
        for batch_index in range(len(PUBLISH_BATCH_START_YEARS) + 1):
            publish_results(results.filter(publish_batch == batch_index), input_topic)
            query.processAllAvailable()
            last_batch_ids.append(table.last_day().agg(F.max("batch_id")).first()[0])

    batch_labels = (
        F.when(F.col("batch_id") == batch_id, i)
        for i, batch_id in enumerate(last_batch_ids, 1)
    )
    publish_batch_no = F.explode(F.array_compact(F.array(*batch_labels))).alias(
        "wave_no"
    )
    snapshots = union_with_label(
        {"topic": summary.read_published_snapshots(topic), "table": table.read()},
        "sink",
    )
    return snapshots.select(
        "sink", publish_batch_no, *COUNT_AND_MEAN_COLUMNS, "timestamp"
    )


MEANS_PER_PUBLISH_BATCH_SQL = f"""
WITH published AS (
         SELECT encode({RESULT_JSON_SQL}) AS msg_value,
                1 + len([s FOR s IN {list(PUBLISH_BATCH_START_YEARS)} IF edition_year >= s]) AS wave
         FROM athlete_event_results),
     results AS (
         SELECT {sql.RESULT_FIELDS}, unnest(range(wave, {len(PUBLISH_BATCH_START_YEARS) + 2}))::INT AS wave_no
         FROM {sql.extract_json_bodies("published")})
SELECT unnest(['topic', 'table']) AS sink, *
FROM (SELECT wave_no, {sql.GROUP}, {sql.COUNT_AND_MEANS}
      FROM {sql.stream_pairs("results")} GROUP BY ALL)
"""


def live_summary_restart(
    spark: SparkSession,
    sf_dir: str,
    max_messages: int | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Stop the live summary at ``cutover`` and resume it; return the summary after each run."""
    workspace = Workspace(spark, sf_dir, "restarted-summary", max_messages)
    input_topic, snapshots = workspace.inbox(), []
    messages_per_run = replay.split_messages_by_time(
        workspace.data.messages(RESULT_TOPIC), cutover
    )
    for run_no, messages in enumerate(messages_per_run, 1):
        input_topic.append(messages)
        snapshot = _run_summary_to_completion(
            workspace, workspace.feed(input_topic), workspace.data.raw(ATHLETES)
        )
        snapshots.append(
            snapshot.select(F.lit(run_no).alias("run_no"), *COUNT_AND_MEAN_COLUMNS)
        )
    return reduce(DataFrame.unionByName, snapshots)


MEANS_PER_RUN_SQL = f"""
WITH pairs AS {sql.STREAM_PAIRS}
SELECT 1 AS run_no, {sql.GROUP}, {sql.COUNT_AND_MEANS} FROM pairs WHERE {_IS_BEFORE_CUTOVER} GROUP BY ALL
UNION ALL
SELECT 2 AS run_no, {sql.GROUP}, {sql.COUNT_AND_MEANS} FROM pairs GROUP BY ALL
"""


def live_summary_sink_retry(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Inject a failure between sink writes, restart, and return each sink's latest snapshot."""
    workspace = Workspace(spark, sf_dir, "recovered-summary", max_messages)
    topic = workspace.topic("summaries")
    table = workspace.history("summary")
    drills.simulate_table_outage(
        workspace.feed(), workspace.data.raw(ATHLETES), topic, table
    )
    snapshots = {
        "topic": summary.read_latest_published_snapshot(topic),
        "table": summary.read_latest_stored_snapshot(table),
    }
    return union_with_label(snapshots, "sink").select("sink", *COUNT_AND_MEAN_COLUMNS)


MEANS_PER_SINK_SQL = f"""
SELECT unnest(['topic', 'table']) AS sink, *
FROM (SELECT {sql.GROUP}, {sql.COUNT_AND_MEANS} FROM {sql.STREAM_PAIRS} GROUP BY ALL)
"""


def live_summary_upsert(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Maintain one current row per group by upserting changed groups, and return the table."""
    workspace = Workspace(spark, sf_dir, "current-summary", max_messages)
    table = KeyedTable(spark, workspace.path("summary"), GROUP_KEYS)
    summary.start_current_summary(
        workspace.feed(), workspace.data.raw(ATHLETES), table
    ).awaitTermination()
    return table.read()


CURRENT_MEANS_SQL = f"""
SELECT {sql.GROUP}, {sql.COUNT_AND_MEANS}, max(msg_time) AS last_msg_time
FROM {sql.STREAM_PAIRS} GROUP BY ALL
"""


def live_summary_deduplicated(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Maintain running averages over a deduplicated stream, so each result is counted once."""
    workspace = Workspace(spark, sf_dir, "deduplicated-summary", max_messages)
    snapshot = _run_summary_to_completion(
        workspace, workspace.feed(), workspace.data.raw(ATHLETES), count_once=True
    )
    return snapshot.select(*COUNT_AND_MEAN_COLUMNS)


DISTINCT_RESULT_MEANS_SQL = f"""
WITH results AS (SELECT DISTINCT msg_key, athlete_id, sport, medal FROM {sql.DECODED_RESULTS})
SELECT {sql.GROUP}, {sql.COUNT_AND_MEANS} FROM {sql.stream_pairs("results")} GROUP BY ALL
"""


def live_summary_bio_refresh(
    spark: SparkSession,
    sf_dir: str,
    max_messages: int | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Maintain running averages across an upsert of the athlete table at ``cutover``.

    Each message is joined to the athletes stored at its time; earlier messages are not reprocessed.
    """
    workspace = Workspace(spark, sf_dir, "refreshed-summary", max_messages)
    input_topic = workspace.inbox()
    athletes = workspace.table("athletes")
    before_df, after_df = replay.split_messages_by_time(
        workspace.data.messages(RESULT_TOPIC), cutover
    )

    athletes.replace(
        workspace.data.raw(ATHLETES).select(
            "athlete_id", "sex", "country_noc", *MEASURES
        )
    )
    input_topic.append(before_df)
    _run_summary_to_completion(workspace, workspace.feed(input_topic), athletes.read())

    upsert_athletes(
        athletes, parse_records(workspace.data.lines(ATHLETES), ATHLETE_SCHEMA)
    )
    input_topic.append(after_df)
    return _run_summary_to_completion(
        workspace, workspace.feed(input_topic), athletes.read()
    ).select(*COUNT_AND_MEAN_COLUMNS)


MEANS_ACROSS_ATHLETE_CHANGE_SQL = f"""
WITH landed AS {sql.LANDED_ATHLETES},
     changed AS (FROM athlete_bio ANTI JOIN landed USING (athlete_id) UNION ALL FROM landed),
     pairs AS (
         FROM {sql.STREAM_PAIRS} WHERE {_IS_BEFORE_CUTOVER}
         UNION ALL
         FROM {sql.stream_pairs(sql.DECODED_RESULTS, "changed")} WHERE NOT {_IS_BEFORE_CUTOVER})
SELECT {sql.GROUP}, {sql.COUNT_AND_MEANS} FROM pairs GROUP BY ALL
"""


def live_summary_snapshot_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the running summary to a topic and a table every five messages; return the table.

    Each snapshot stores only the changed groups; see ``lakeflume.streaming.journal``. The topic is
    replayed in arrival order, a few days at a time, into one streaming query that is then stopped.
    """
    workspace = Workspace(spark, sf_dir, "summary-journal")
    input_topic = workspace.inbox()
    topic = workspace.topic("summaries")
    table = ParquetTable(spark, workspace.empty_folder("journal"), JOURNAL_SCHEMA)
    messages = replay.with_delivery_period(
        workspace.data.messages(RESULT_TOPIC), JOURNAL_PERIOD
    )
    feed = workspace.feed(input_topic, until_stopped=True)
    with stopping(
        journal.start_journal(feed, workspace.data.raw(ATHLETES), topic, table)
    ) as query:
        replay.replay_deliveries(messages, input_topic, query)
    return table.read()


SUMMARY_JOURNAL_SQL = f"""
WITH batched AS (
         SELECT *, msg_offset // 5 * 5 AS step_offset,
                dense_rank() OVER (ORDER BY greatest(
                    floor(epoch(newest_before) / {JOURNAL_PERIOD.total_seconds()}),
                    floor(epoch(msg_time) / {JOURNAL_PERIOD.total_seconds()}) - 1)) - 1 AS batch_id
         FROM {sql.RESULTS_WITH_MAX_TIME}),
     pairs AS {sql.stream_pairs("batched")},
     starts AS (
         SELECT batch_id, epoch_ms(n + max(last_ms - n) OVER (
                    ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS earliest
         FROM (SELECT batch_id, epoch_us(max(msg_time)) // 1000 AS last_ms,
                      row_number() OVER (ORDER BY batch_id) AS n
               FROM pairs GROUP BY batch_id)),
     stamped AS (
         SELECT *, greatest(earliest, max(msg_time) OVER (
                    PARTITION BY batch_id, msg_partition ORDER BY step_offset)) AS "timestamp"
         FROM pairs JOIN starts USING (batch_id))
SELECT {sql.GROUP}, avg(height) OVER so_far AS avg_height, avg(weight) OVER so_far AS avg_weight,
       "timestamp", count(*) OVER so_far AS pair_count, batch_id, msg_partition, step_offset
FROM stamped
WINDOW so_far AS (PARTITION BY {sql.GROUP} ORDER BY "timestamp", msg_partition, step_offset)
QUALIFY row_number() OVER (PARTITION BY {sql.GROUP}, batch_id, msg_partition, step_offset) = 1
"""
