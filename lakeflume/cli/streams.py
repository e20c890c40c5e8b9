"""Commands that run streaming jobs. ``**stream`` is forwarded to ``StreamSettings``."""

from lakeflume.cli.connections import Connections
from lakeflume.plans.silver import SilverResults
from lakeflume.schemas import ATHLETE_SCHEMA, ATHLETES, GROUP_KEYS, RESULTS
from lakeflume.sources.line_archive import landed_lines, get_latest_records
from lakeflume.sources.parquet import KeyedTable, Lake, ParquetTable
from lakeflume.streaming import archive, journal, monitors, readers, summary, windows
from lakeflume.streaming.feed import ResultFeed
from lakeflume.streaming.landing import start_silver_ingestion
from lakeflume.streaming.runner import StreamSettings


def live_summary(
    site: Connections,
    result_topic: str,
    athletes: str,
    summary_topic: str,
    summary_table: str,
    count_once: bool = False,
    **stream,
) -> None:
    """Write the running averages to a topic and a table after every micro-batch."""
    feed = _create_result_feed(site, result_topic, stream)
    athletes_df = site.read(athletes, ATHLETES)
    topic = site.topic(summary_topic)
    table = site.history(summary_table)
    summary.start_live_summary(
        feed, athletes_df, topic, table, count_once
    ).awaitTermination()


def replay_summary(
    site: Connections,
    results: str,
    result_topic: str,
    athletes: str,
    summary_topic: str,
    summary_table: str,
    count_once: bool = False,
    **stream,
) -> None:
    """Preview the inputs, publish the results table, then run the live summary on it.

    Resume with live-summary, because republishing would double-count every result.
    """
    summary.start_replayed_summary(
        site.read(results, RESULTS),
        _create_result_feed(site, result_topic, stream),
        site.read(athletes, ATHLETES),
        site.topic(summary_topic),
        site.history(summary_table),
        count_once,
    ).awaitTermination()


def current_summary(
    site: Connections, result_topic: str, athletes: str, output: str, **stream
) -> None:
    """Maintain a table of current running averages with one row per group."""
    feed = _create_result_feed(site, result_topic, stream)
    table = KeyedTable(site.spark, output, GROUP_KEYS)
    summary.start_current_summary(
        feed, site.read(athletes, ATHLETES), table
    ).awaitTermination()


def summary_journal(
    site: Connections,
    result_topic: str,
    athletes: str,
    summary_topic: str,
    summary_table: str,
    **stream,
) -> None:
    """Write a changelog of the averages to a topic and a table, in steps of five messages."""
    feed = _create_result_feed(site, result_topic, stream)
    athletes_df = site.read(athletes, ATHLETES)
    topic = site.topic(summary_topic)
    table = site.history(summary_table)
    journal.start_journal(feed, athletes_df, topic, table).awaitTermination()


def recent_summary(
    site: Connections, result_topic: str, athletes: str, output: str, **stream
) -> None:
    """Maintain averages by sport and sex over 24-hour windows that slide every six hours."""
    feed = _create_result_feed(site, result_topic, stream)
    table = windows.open_sliding_summary_table(site.spark, output)
    windows.start_sliding_summary(
        feed, site.read(athletes, ATHLETES), table
    ).awaitTermination()


def daily_summary(
    site: Connections, result_topic: str, athletes: str, output: str, **stream
) -> None:
    """Append each day's averages once, six hours after the day has ended."""
    feed = _create_result_feed(site, result_topic, stream)
    table = ParquetTable(site.spark, output)
    windows.start_daily_summary(
        feed, site.read(athletes, ATHLETES), table
    ).awaitTermination()


def read_summary(
    site: Connections, summary_topic: str, max_messages: int | None = None
) -> None:
    """Print the summary topic from the earliest offset."""
    readers.start_summary_printer(
        site.topic(summary_topic), max_messages
    ).awaitTermination()


def latest_summary(
    site: Connections, summary_topic: str, output: str, **stream
) -> None:
    """Consume the summary topic and store the latest averages for each group."""
    topic = site.topic(summary_topic)
    table = KeyedTable(site.spark, output, GROUP_KEYS)
    readers.start_latest_summary(
        topic, table, StreamSettings(**stream)
    ).awaitTermination()


def archive_results(
    site: Connections, result_topic: str, output: str, **stream
) -> None:
    """Decode every result message and append it to a table."""
    feed = _create_result_feed(site, result_topic, stream)
    archive.start_archive(feed, ParquetTable(site.spark, output)).awaitTermination()


def batch_ledger(site: Connections, result_topic: str, output: str, **stream) -> None:
    """Consume a topic and record in a table which micro-batch processed each message."""
    table = archive.open_ledger_table(site.spark, output)
    archive.start_ledger(
        _create_result_feed(site, result_topic, stream), table
    ).awaitTermination()


def enrich_results(
    site: Connections, result_topic: str, athletes: str, output: str, **stream
) -> None:
    """Enrich result messages with athlete sex, country and measurements, and append to a table."""
    feed = _create_result_feed(site, result_topic, stream)
    table = ParquetTable(site.spark, output)
    archive.start_enrichment(
        feed, site.read(athletes, ATHLETES), table
    ).awaitTermination()


def sort_results(
    site: Connections, result_topic: str, output: str, quarantine: str, **stream
) -> None:
    """Decode result messages, preserving escape sequences, and quarantine invalid ones."""
    valid_table, quarantine_table = (
        archive.open_validation_table(site.spark, path) for path in (output, quarantine)
    )
    archive.start_validation(
        _create_result_feed(site, result_topic, stream), valid_table, quarantine_table
    ).awaitTermination()


def park_results(
    site: Connections, result_topic: str, athletes: str, parking: str, **stream
) -> None:
    """Write result messages with no matching athlete to a retry table."""
    feed = _create_result_feed(site, result_topic, stream)
    retry_table = archive.open_retry_table(site.spark, parking)
    archive.start_unmatched_capture(
        feed, site.read(athletes, ATHLETES), retry_table
    ).awaitTermination()


def retry_parked(site: Connections, parking: str, landing: str, output: str) -> None:
    """Move retry-table messages that match new athletes to a table; stop park-results first."""
    lines_df = landed_lines(site.spark, landing, ATHLETES)
    new_athletes_df = get_latest_records(lines_df, ATHLETE_SCHEMA, "athlete_id")
    retry_table = archive.open_retry_table(site.spark, parking)
    archive.retry_parked(retry_table, new_athletes_df, ParquetTable(site.spark, output))


def topic_health(
    site: Connections, result_topic: str, athletes: str, output: str, **stream
) -> None:
    """Track hourly counts of result messages included in the averages and exclusions by reason."""
    feed = _create_result_feed(site, result_topic, stream)
    table = monitors.open_health_table(site.spark, output)
    monitors.start_health_monitor(
        feed, site.read(athletes, ATHLETES), table
    ).awaitTermination()


def headcount(site: Connections, result_topic: str, output: str, **stream) -> None:
    """Maintain an approximate distinct count of athletes by sport and medal."""
    table = monitors.open_athlete_count_table(site.spark, output)
    monitors.start_athlete_count_monitor(
        _create_result_feed(site, result_topic, stream), table
    ).awaitTermination()


def contest_activity(
    site: Connections, result_topic: str, output: str, **stream
) -> None:
    """Track message activity per contest in 30-minute windows for burst detection."""
    table = monitors.open_activity_table(site.spark, output)
    monitors.start_activity_monitor(
        _create_result_feed(site, result_topic, stream), table
    ).awaitTermination()


def contest_bursts(site: Connections, table: str, output: str) -> None:
    """Aggregate the contest-activity output table into one row per message burst."""
    ParquetTable(site.spark, output).replace(monitors.bursts(site.table(table).read()))


def silver_intake(
    site: Connections,
    landing: str,
    lake: str,
    checkpoint: str,
    max_files: int | None = None,
    until_stopped: bool = False,
) -> None:
    """Ingest result files into silver as they arrive, skipping rows that already exist."""
    table = SilverResults.of(Lake.at(site.spark, lake).silver)
    settings = StreamSettings(checkpoint, until_stopped=until_stopped)
    start_silver_ingestion(
        f"{landing}/{RESULTS}", table, settings, max_files
    ).awaitTermination()


def _create_result_feed(
    site: Connections, result_topic: str, stream: dict
) -> ResultFeed:
    return ResultFeed(site.topic(result_topic), StreamSettings(**stream))


COMMANDS = (
    live_summary,
    replay_summary,
    current_summary,
    summary_journal,
    recent_summary,
    daily_summary,
    read_summary,
    latest_summary,
    archive_results,
    batch_ledger,
    enrich_results,
    sort_results,
    park_results,
    retry_parked,
    topic_health,
    headcount,
    contest_activity,
    contest_bursts,
    silver_intake,
)
