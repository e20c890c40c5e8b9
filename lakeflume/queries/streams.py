"""Additional streaming jobs, each run until all of the dataset's messages or files are processed.

``max_messages`` limits the micro-batch size. Its only effect on the output is the batch numbering.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeflume.operators.cleaning import union_with_label
from lakeflume.plans.silver import SilverResults
from lakeflume.queries import sql_fragments as sql
from lakeflume.queries.workspace import Workspace
from lakeflume.schemas import (
    ATHLETE_SCHEMA,
    ATHLETES,
    GROUP_KEYS,
    MESSAGE_POSITION,
    RESULT_PAYLOAD_SCHEMA,
    RESULT_SCHEMA,
    RESULTS,
    SUMMARY_PAYLOAD_SCHEMA,
)
from lakeflume.sources.dataset import RESULT_TOPIC, SUMMARY_TOPIC, Dataset
from lakeflume.sources.line_archive import get_latest_records, write_landing_files
from lakeflume.sources.parquet import KeyedTable
from lakeflume.streaming import archive, landing, monitors, readers, replay, windows
from lakeflume.streaming.runner import stopping


def read_summary(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Print the summary topic from the earliest offset; return each message as a row of strings."""
    workspace = Workspace(spark, sf_dir, "printed-summary")
    topic = workspace.data.topic(SUMMARY_TOPIC)
    table = workspace.table("rows")
    readers.start_summary_printer(topic, max_messages, copy=table).awaitTermination()
    return table.read()


_TEXT_FIELDS = ", ".join(
    f"body->>'{name}' AS \"{name}\"" for name in SUMMARY_PAYLOAD_SCHEMA.names
)
SUMMARY_TEXTS_SQL = (
    f"SELECT {_TEXT_FIELDS} FROM {sql.extract_json_bodies('summary_messages')}"
)


def stream_latest_summary(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Consume the summary topic and return the latest averages for each group."""
    workspace = Workspace(spark, sf_dir, "latest-summary", max_messages)
    topic = workspace.data.topic(SUMMARY_TOPIC)
    table = KeyedTable(spark, workspace.path("latest"), GROUP_KEYS)
    readers.start_latest_summary(topic, table, workspace.settings).awaitTermination()
    return table.read()


LATEST_SUMMARY_SQL = f"""
SELECT * EXCLUDE (msg_partition, msg_offset) FROM {sql.DECODED_SUMMARIES}
QUALIFY row_number() OVER (PARTITION BY {sql.GROUP}
                           ORDER BY "timestamp" DESC, msg_partition DESC, msg_offset DESC) = 1
"""


def stream_decode_results(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Archive the result topic as a typed table with one row per message, and return it."""
    workspace = Workspace(spark, sf_dir, "result-archive", max_messages)
    table = workspace.table("archive")
    archive.start_archive(workspace.feed(), table).awaitTermination()
    return table.read()


RESULT_ARCHIVE_SQL = f"SELECT * FROM {sql.DECODED_RESULTS}"


def stream_backlog_in_batches(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Process the result topic's current backlog and return each message's micro-batch number.

    The default micro-batch limit is a tenth of the backlog or five messages, whichever is larger.
    """
    if max_messages is None:
        max_messages = max(
            math.ceil(Dataset(spark, sf_dir).messages(RESULT_TOPIC).count() / 10), 5
        )
    workspace = Workspace(spark, sf_dir, "backlog", max_messages)
    ledger = archive.open_ledger_table(spark, workspace.empty_folder("ledger"))
    archive.start_ledger(workspace.feed(), ledger).awaitTermination()
    return ledger.read()


def stream_enrich(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Enrich each incoming result message with the athlete's sex, home country and measures."""
    workspace = Workspace(spark, sf_dir, "enriched-stream", max_messages)
    table = workspace.table("enriched")
    archive.start_enrichment(
        workspace.feed(), workspace.data.raw(ATHLETES), table
    ).awaitTermination()
    return table.read()


ENRICHED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, athlete_id, {sql.GROUP}, height, weight FROM {sql.STREAM_PAIRS}
"""


def stream_decode_lossless(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Decode result messages, preserving escapes, and return accepted and quarantined rows."""
    workspace = Workspace(spark, sf_dir, "sorted-messages", max_messages)
    accepted = archive.open_validation_table(spark, workspace.path("accepted"))
    quarantine = archive.open_validation_table(spark, workspace.path("quarantine"))
    archive.start_validation(workspace.feed(), accepted, quarantine).awaitTermination()
    columns = [*MESSAGE_POSITION, "status", *RESULT_PAYLOAD_SCHEMA.names]
    return accepted.read().select(*columns).union(quarantine.read().select(*columns))


MESSAGE_STATUSES_SQL = f"""
SELECT msg_partition, msg_offset,
       CASE WHEN regexp_full_match(coalesce(t, ''), '{sql.WHITESPACE_PATTERN}') THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN athlete_id IS NULL THEN 'no_athlete' ELSE 'ok' END AS status,
       athlete_id, sport, medal
FROM {sql.STRICT_DECODED_RESULTS}
"""


def stream_retry_unmatched(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Store unmatched messages, retry them against landed athlete files and return the outcomes."""
    workspace = Workspace(spark, sf_dir, "parked-messages", max_messages)
    unmatched = archive.open_retry_table(spark, workspace.path("parked"))
    recovered = workspace.table("recovered")
    archive.start_unmatched_capture(
        workspace.feed(), workspace.data.raw(ATHLETES), unmatched
    ).awaitTermination()
    landed_athletes_df = get_latest_records(
        workspace.data.lines(ATHLETES), ATHLETE_SCHEMA, "athlete_id"
    )
    archive.retry_parked(unmatched, landed_athletes_df, recovered)
    outcomes_df = union_with_label(
        {"recovered": recovered.read(), "waiting": unmatched.read()}, "status"
    )
    return outcomes_df.select(
        *MESSAGE_POSITION, *RESULT_PAYLOAD_SCHEMA.names, "status", "sex", "country_noc"
    )


RETRIED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, m.athlete_id, sport, medal,
       CASE WHEN a.athlete_id IS NULL THEN 'waiting' ELSE 'recovered' END AS status,
       sex, country_noc
FROM (FROM {sql.DECODED_RESULTS} ANTI JOIN athlete_bio USING (athlete_id)) m
LEFT JOIN {sql.LATEST_LANDED_ATHLETES} a ON a.athlete_id = m.athlete_id
WHERE m.athlete_id IS NOT NULL
"""


def stream_landing_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest result files into silver as they land, across a restart, and return the table."""
    workspace = Workspace(spark, sf_dir, "silver-intake")
    folder = workspace.path("landing")
    silver = SilverResults.of(workspace.lake.silver)
    for lines_df in replay.split_lines_by_file_id(workspace.data.lines(RESULTS)):
        write_landing_files(lines_df, RESULT_SCHEMA, folder)
        landing.start_silver_ingestion(
            folder, silver, workspace.settings
        ).awaitTermination()
    return silver.read()


LANDED_SILVER_SQL = (
    f"SELECT * FROM {sql.clean_and_deduplicate(sql.LANDED_RESULTS, RESULT_SCHEMA)}"
)


def stream_topic_health(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Count result messages per hour: those used in the averages and those dropped, by reason."""
    workspace = Workspace(spark, sf_dir, "topic-health", max_messages)
    table = monitors.open_health_table(spark, workspace.path("hours"))
    monitors.start_health_monitor(
        workspace.feed(), workspace.data.raw(ATHLETES), table
    ).awaitTermination()
    return table.read()


HOURLY_HEALTH_SQL = f"""
SELECT date_trunc('hour', msg_time) AS hour_start, count(*) AS message_count,
       {sql.JOIN_FAILURE_COUNTS}, count(*) FILTER (is_measured) AS usable_count
FROM {sql.DECODED_RESULTS} LEFT JOIN {sql.ATHLETE_LOOKUP} USING (athlete_id) GROUP BY ALL
"""


def stream_approx_athletes(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Maintain an approximate distinct count of athletes per sport and medal."""
    workspace = Workspace(spark, sf_dir, "headcount", max_messages)
    table = monitors.open_athlete_count_table(spark, workspace.path("groups"))
    monitors.start_athlete_count_monitor(workspace.feed(), table).awaitTermination()
    return table.read()


EXACT_ATHLETE_COUNT_SQL = f"""
SELECT sport, medal, count(*) AS message_count, count(DISTINCT athlete_id) AS athletes
FROM {sql.DECODED_RESULTS} WHERE athlete_id IS NOT NULL GROUP BY ALL
"""


def stream_contest_bursts(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Sessionize each contest's messages to detect republished contests."""
    workspace = Workspace(spark, sf_dir, "contest-bursts", max_messages)
    table = monitors.open_activity_table(spark, workspace.path("activity"))
    monitors.start_activity_monitor(workspace.feed(), table).awaitTermination()
    return monitors.bursts(table.read())


CONTEST_SESSIONS_SQL = f"""
WITH marked AS (
         SELECT *, msg_time > lag(msg_time) OVER (PARTITION BY msg_key ORDER BY msg_time)
                              + INTERVAL 30 MINUTES AS after_pause
         FROM {sql.DECODED_RESULTS} WHERE msg_key IS NOT NULL),
     numbered AS (
         SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY msg_key ORDER BY msg_time) AS n
         FROM marked)
SELECT msg_key, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS message_count
FROM numbered GROUP BY msg_key, n
"""


def stream_recent_summary(
    spark: SparkSession, sf_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Average height and weight per sport and sex over 24-hour windows sliding every six hours."""
    workspace = Workspace(spark, sf_dir, "recent-summary", max_messages)
    table = windows.open_sliding_summary_table(spark, workspace.path("windows"))
    windows.start_sliding_summary(
        workspace.feed(), workspace.data.raw(ATHLETES), table
    ).awaitTermination()
    return table.read()


SLIDING_MEANS_SQL = f"""
SELECT time_bucket(INTERVAL 6 HOURS, msg_time) - to_hours(back) AS window_start, sport, sex,
       {sql.COUNT_AND_MEANS}
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {sql.STREAM_PAIRS}) GROUP BY ALL
"""


def stream_daily_summary_final(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each day's averages once, after a six-hour grace period, and return the closed windows.

    The topic is replayed into one running query in arrival order, from one window close to the
    next. A message is therefore dropped as late exactly when its own partition had already passed
    its window's close. The window that is still open at the end remains in the checkpoint.
    """
    workspace = Workspace(spark, sf_dir, "daily-summary")
    input_topic = workspace.inbox()
    athletes_df = workspace.data.raw(ATHLETES)
    table = workspace.table("days")
    messages_df = replay.with_delivery_period(
        workspace.data.messages(RESULT_TOPIC), timedelta(days=1), windows.GRACE_PERIOD
    )
    feed = workspace.feed(input_topic, until_stopped=True)
    with stopping(windows.start_daily_summary(feed, athletes_df, table)) as query:
        replay.replay_deliveries(messages_df, input_topic, query)
    return table.read()


CLOSED_DAY_MEANS_SQL = f"""
WITH in_time AS (
    SELECT *, msg_time::DATE + INTERVAL 30 HOURS AS closes_at FROM {sql.RESULTS_WITH_MAX_TIME}
    WHERE coalesce(newest_before < closes_at, true)
      AND closes_at <= (SELECT max(timezone('UTC', msg_time)) FROM result_messages))
SELECT msg_time::DATE AS msg_day, {sql.GROUP}, {sql.COUNT_AND_MEANS}
FROM {sql.stream_pairs("in_time")} GROUP BY ALL
"""
