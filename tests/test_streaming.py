"""Tests for streaming queries across multiple micro-batches, restarts and failures."""

import math
import os
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeflume.operators.codec import decode
from lakeflume.plans.silver import SilverResults
from lakeflume.queries import live, streams
from lakeflume.queries.sql_fragments import DECODED_RESULTS
from lakeflume.queries.workspace import Workspace
from lakeflume.schemas import MESSAGE_POSITION, MESSAGE_SCHEMA, RESULTS, SNAPSHOT_SCHEMA
from lakeflume.scratch import materialize
from lakeflume.streaming import (
    archive,
    drills,
    journal,
    landing,
    monitors,
    summary,
    windows,
)
from lakeflume.streaming.feed import ResultFeed
from lakeflume.streaming.runner import (
    start_append_stream,
    start_foreach_batch,
    stopping,
)
from tests import datasets
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    settings,
)

ATHLETE_COLUMNS = (
    "athlete_id long, sex string, country_noc string, height string, weight string"
)
SHORT = (1, "Male", "AAA", "160", "60")
TALL = (2, "Male", "AAA", "190", "90")
HOUR, DAY = 60, 24 * 60


class StreamingHarness(Workspace):
    """Test workspace with an incrementally populated result topic, two athletes and two sinks."""

    def __init__(self, spark, dataset_dir):
        super().__init__(spark, dataset_dir, "test")
        self.athletes = create_df(spark, ATHLETE_COLUMNS, [SHORT, TALL])
        self.summaries, self.output = self.topic("summaries"), self.table("output")
        self.sent = 0

    def send(self, *events: tuple) -> str:
        """Append a file with one message per ``(athlete_id, minutes[, key])``; return its path."""
        existing_files = set(Path(self.inbox().path).glob("part-*"))
        messages = datasets.result_messages(*events, first_offset=self.sent)
        self.inbox().append(create_df(self.spark, MESSAGE_SCHEMA, messages).coalesce(1))
        self.sent += len(events)
        [new_file] = set(Path(self.inbox().path).glob("part-*")) - existing_files
        return str(new_file)

    def results(self, **overrides) -> ResultFeed:
        return ResultFeed(self.inbox(), replace(self.settings, **overrides))

    def start_summary(self, count_once: bool = False, **overrides):
        sinks = self.summaries, self.output
        feed = self.results(**overrides)
        return summary.start_live_summary(feed, self.athletes, *sinks, count_once)

    def stored_history(self):
        return self.output.read().select("batch_id", "pair_count", "avg_height")

    def published_history(self):
        published_df = decode(self.summaries.read(), SNAPSHOT_SCHEMA)
        return published_df.select("batch_id", "pair_count", "avg_height")


@pytest.fixture
def rig(spark, empty_dataset) -> StreamingHarness:
    return StreamingHarness(spark, empty_dataset)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (live.live_summary_upsert, live.CURRENT_MEANS_SQL),
        (live.live_summary_deduplicated, live.DISTINCT_RESULT_MEANS_SQL),
        (streams.stream_decode_lossless, streams.MESSAGE_STATUSES_SQL),
        (streams.stream_topic_health, streams.HOURLY_HEALTH_SQL),
        (streams.stream_contest_bursts, streams.CONTEST_SESSIONS_SQL),
        (streams.stream_recent_summary, streams.SLIDING_MEANS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_streams_match_sql_with_small_micro_batches(
    spark, odd_dataset, query, sql
):
    assert_matches_sql(query(spark, odd_dataset, max_messages=150), odd_dataset, sql)


def test_summary_streams_match_sql_with_small_micro_batches(spark, odd_dataset, capsys):
    latest_df = streams.stream_latest_summary(spark, odd_dataset, max_messages=40)
    assert_matches_sql(latest_df, odd_dataset, streams.LATEST_SUMMARY_SQL)
    printed_df = streams.read_summary(spark, odd_dataset, max_messages=40)
    assert_matches_sql(printed_df, odd_dataset, streams.SUMMARY_TEXTS_SQL)
    stdout = capsys.readouterr().out
    assert "Batch 2" in stdout and ":00:00.800Z" in stdout


def test_both_sinks_receive_one_snapshot_per_micro_batch(rig):
    rig.send(*[(1, 0)] * 5)
    rig.send(*[(2, 0)] * 5)
    rig.send((1, 0), (1, 0), (99, 0))
    rig.start_summary(max_messages=5).awaitTermination()
    expected_history = [(0, 5, 160.0), (1, 10, 175.0), (2, 12, 172.5)]
    assert_same_rows(rig.stored_history(), expected_history)
    assert_same_rows(rig.published_history(), expected_history)
    assert len(rig.output.read().inputFiles()) == len(expected_history)


def test_table_outage_duplicates_snapshot_only_in_topic(rig):
    rig.output = rig.history("output")
    rig.send((1, 0))
    rig.send((2, 0))
    feed = rig.results(max_messages=1)
    drills.simulate_table_outage(
        feed, rig.athletes, rig.summaries, rig.output, after_snapshots=1
    )
    assert_same_rows(rig.stored_history(), [(0, 1, 160.0), (1, 2, 175.0)])
    assert_same_rows(
        rig.published_history(), [(0, 1, 160.0), (1, 2, 175.0), (1, 2, 175.0)]
    )
    latest_df = summary.read_latest_stored_snapshot(rig.output)
    assert_same_rows(summary.read_latest_published_snapshot(rig.summaries), latest_df)
    assert latest_df.count() == 1


def test_running_stream_is_unaffected_by_athlete_table_overwrite(rig):
    athlete_table = rig.table("athletes")
    athlete_table.replace(rig.athletes)
    rig.athletes = athlete_table.read()
    rig.send((1, 0))
    stream = rig.start_summary(until_stopped=True)
    try:
        stream.processAllAvailable()
        athlete_table.replace(create_df(rig.spark, ATHLETE_COLUMNS, []))
        rig.send((2, 0))
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_same_rows(rig.stored_history(), [(0, 1, 160.0), (1, 2, 175.0)])


def test_deduplication_state_persists_across_restarts(rig):
    for events in (
        [(1, 0, "7"), (1, 0, None)],
        [(1, DAY, "7"), (1, DAY, None), (2, DAY, "7")],
    ):
        rig.send(*events)
        rig.start_summary(count_once=True).awaitTermination()
    assert_same_rows(rig.stored_history(), [(0, 2, 160.0), (1, 3, 170.0)])


def test_archive_appends_only_new_messages_after_restart(rig):
    for events in ([(1, 0)], [], [(2, 0)]):
        rig.send(*events)
        archive.start_archive(rig.results(), rig.output).awaitTermination()
    assert_same_rows(
        rig.output.read().select("msg_offset", "athlete_id"), [(0, 1), (1, 2)]
    )


def test_archive_reads_new_file_with_old_mtime(rig):
    for athlete_id, file_times in [(1, None), (2, (1, 1))]:
        os.utime(rig.send((athlete_id, 0)), file_times)
        archive.start_archive(rig.results(), rig.output).awaitTermination()
    assert_same_rows(rig.output.read().select("athlete_id"), [(1,), (2,)])


def test_stream_skips_file_deleted_before_processing(rig):
    _, file_to_delete, _ = (rig.send((athlete_id, 0)) for athlete_id in (1, 2, 3))
    feed = replace(
        rig.results(max_messages=1), topic=replace(rig.inbox(), segment_messages=1)
    )

    def write_batch(batch_df, batch_id):
        if batch_id == 0:
            os.remove(file_to_delete)
        rig.output.append(batch_df)

    start_foreach_batch(
        feed.results(), write_batch, "append", feed.settings
    ).awaitTermination()
    assert_same_rows(rig.output.read().select("athlete_id"), [(1,), (3,)])


def test_large_files_are_split_into_micro_batches_across_restarts_and_while_running(
    rig,
):
    ledger = archive.open_ledger_table(rig.spark, rig.path("ledger"))
    rig.send(*[(1, 0)] * 3)
    for _ in range(2):
        archive.start_ledger(rig.results(max_messages=2), ledger).awaitTermination()
    feed = rig.results(max_messages=2, until_stopped=True)
    with stopping(archive.start_ledger(feed, ledger)) as stream:
        rig.send(*[(1, 0)] * 3)
        stream.processAllAvailable()
    consumed_df = ledger.read().select("msg_offset", "batch_no")
    assert_same_rows(consumed_df, enumerate([1, 1, 2, 3, 3, 4]))
    assert not rig.spark.streams.active


def test_backlog_is_consumed_in_order_and_in_bounded_batches(spark, any_dataset):
    consumed_df = streams.stream_backlog_in_batches(spark, any_dataset)
    expected_sql = (
        f"SELECT msg_partition, msg_offset, msg_time, msg_key FROM {DECODED_RESULTS}"
    )
    assert_matches_sql(consumed_df.drop("batch_no"), any_dataset, expected_sql)
    rows = collect_rows(
        consumed_df.orderBy(*MESSAGE_POSITION).select("msg_partition", "batch_no")
    )
    batch_sizes = Counter(batch_no for _, batch_no in rows)
    assert rows == sorted(rows) and set(batch_sizes) == set(
        range(1, len(batch_sizes) + 1)
    )
    assert all(
        size <= max(math.ceil(len(rows) / 10), 5) for size in batch_sizes.values()
    )


def test_long_running_stream_emits_snapshot_per_publish_batch(spark, any_dataset):
    snapshots_df = live.live_summary_until_stopped(spark, any_dataset)
    assert_matches_sql(
        snapshots_df.drop("timestamp"), any_dataset, live.MEANS_PER_PUBLISH_BATCH_SQL
    )
    batch_times = collect_rows(
        snapshots_df.select("wave_no", "timestamp").distinct().orderBy("timestamp")
    )
    assert [batch_no for batch_no, _ in batch_times] in ([], [1, 2, 3, 4, 5])


def test_placeholder_athlete_does_not_skew_join_when_topic_starts_empty(rig):
    feed = rig.results(until_stopped=True)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(rig.spark, NO_BROADCAST_CONF | shuffle_conf):
        joined_df = feed.pairs(feed.results(), materialize(rig.athletes, "athletes"))
        [cached_df] = feed.settings.supports.caches
        partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"))
        with stopping(
            start_append_stream(partition_ids_df, rig.output, feed.settings)
        ) as stream:
            rig.send(*[(1 if n % 3 == 0 else 100 + n, 0) for n in range(1200)])
            stream.processAllAvailable()
    row_counts = Counter(collect_rows(rig.output.read()))
    assert (
        row_counts.total() == 400
        and len(row_counts) == 8
        and max(row_counts.values()) < 100
    )
    assert not cached_df.storageLevel.useMemory


def write_two_partition_dataset(dataset_dir, *partitions: list[tuple]) -> str:
    """Write ``(athlete_id, minutes)`` events to partitions with widely spaced starting offsets."""
    messages = [
        message | {"msg_partition": partition_id}
        for partition_id, events in enumerate(partitions)
        for message in datasets.result_messages(
            *events, first_offset=1000 * partition_id
        )
    ]
    columns = ("athlete_id", "sex", "country_noc", "height", "weight")
    athletes = [dict(zip(columns, athlete)) for athlete in (SHORT, TALL)]
    return datasets.write(dataset_dir, athlete_bio=athletes, result_messages=messages)


def test_journal_is_ordered_by_arrival_time_across_micro_batches(spark, tmp_path):
    # Micro-batch 0 consists of each partition's first message, which references an unknown athlete.
    partition_0 = [(9, 0), *[(1, 20)] * 4, (9, 6 * DAY), *[(1, 0)] * 4]
    partition_1 = [(9, 0), *[(2, 10)] * 4, *[(2, 30)] * 4]
    journal_df = live.live_summary_snapshot_history(
        spark, write_two_partition_dataset(tmp_path, partition_0, partition_1)
    )
    steps_df = journal_df.orderBy(*journal.SNAPSHOT_ID).select(
        "batch_id", "step_offset", "avg_height"
    )
    assert collect_rows(steps_df) == [
        (1, 1000, 190.0),
        (1, 0, 175.0),
        (1, 1005, 180.0),
        (3, 5, 175.0),
    ]


def test_journal_supports_point_in_time_queries_after_restart(rig):
    for events in ([(1, 0)] * 5 + [(2, 10)] * 5, [(1, 20)] * 2):
        rig.send(*events)
        stream = journal.start_journal(
            rig.results(), rig.athletes, rig.summaries, rig.output
        )
        stream.awaitTermination()
    assert_same_rows(
        rig.published_history(), [(0, 5, 160.0), (0, 10, 175.0), (1, 12, 172.5)]
    )
    for minutes, expected_height in [(9, 160.0), (10, 175.0), (20, 172.5)]:
        as_of = datasets.START_TIME + timedelta(minutes=minutes)
        snapshot_df = journal.get_snapshot_as_of(rig.output.read(), as_of)
        assert_same_rows(snapshot_df.select("avg_height"), [(expected_height,)])


def test_fast_partition_does_not_close_daily_window_for_lagging_partition(
    spark, tmp_path
):
    # All SHORT athlete messages are on time; all TALL ones arrive after their window has closed.
    fast_events = [(1, 0), (1, 3 * DAY + 7 * HOUR), (2, HOUR), (2, DAY + HOUR)]
    slow_events = [
        *((1, minute) for minute in range(20)),
        (1, DAY + 6 * HOUR - 1),
        (1, 30),
    ]
    slow_events += [(1, DAY + 6 * HOUR), (2, 31), (1, DAY + 1)]
    daily_df = streams.stream_daily_summary_final(
        spark, write_two_partition_dataset(tmp_path, fast_events, slow_events)
    )
    expected = [(date(2025, 3, 8), 22, 160.0), (date(2025, 3, 9), 3, 160.0)]
    assert_same_rows(daily_df.select("msg_day", "pair_count", "avg_height"), expected)


def test_daily_window_is_written_once_and_drops_late_messages(rig):
    on_time = (2, 5 * HOUR)
    closing_event = (1, DAY + 7 * HOUR)
    too_late = (2, 6 * HOUR)
    for events in (
        [(1, 0), (1, DAY + 5 * HOUR)],
        [on_time, closing_event],
        [too_late, (1, 3 * DAY)],
    ):
        rig.send(*events)
        stream = windows.start_daily_summary(rig.results(), rig.athletes, rig.output)
        stream.awaitTermination()
    daily_df = rig.output.read().select("msg_day", "pair_count", "avg_height")
    assert_same_rows(
        daily_df, [(date(2025, 3, 8), 2, 175.0), (date(2025, 3, 9), 2, 160.0)]
    )
    assert stream.lastProgress.stateOperators[0].numRowsTotal == 1


def test_late_message_merges_two_sessions(rig):
    table = monitors.open_activity_table(rig.spark, rig.path("activity"))
    for events, expected_counts in [
        ([(1, 0), (1, 60)], [(1,), (1,)]),
        ([(1, 30)], [(3,)]),
    ]:
        rig.send(*events)
        monitors.start_activity_monitor(rig.results(), table).awaitTermination()
        assert_same_rows(
            monitors.bursts(table.read()).select("message_count"), expected_counts
        )


def test_retry_leaves_only_unmatched_messages_in_retry_table(rig):
    retry_table = archive.open_retry_table(rig.spark, rig.path("parked"))
    rig.send((1, 0), (8, 0), (8, 0), (9, 0), (None, 0))
    archive.start_unmatched_capture(
        rig.results(), rig.athletes, retry_table
    ).awaitTermination()
    for _ in range(2):
        archive.retry_parked(
            retry_table,
            create_df(rig.spark, ATHLETE_COLUMNS, [(8, "Female")]),
            rig.output,
        )
    assert_same_rows(
        rig.output.read().select("msg_offset", "sex"), [(1, "Female"), (2, "Female")]
    )
    assert_same_rows(retry_table.read().select("athlete_id"), [(9,)])


def test_silver_ingestion_reads_each_file_once_and_deduplicates_rows(rig, tmp_path):
    rig.output = SilverResults.of(rig.lake.silver)
    for lines in (["1,1,Judo", "1,1,JUDO"], [], ["1,1, judo", "2,1,Judo"]):
        if lines:
            datasets.write_landing_files(tmp_path, athlete_event_results=lines)
        stream = landing.start_silver_ingestion(
            str(tmp_path / RESULTS), rig.output, rig.settings
        )
        stream.awaitTermination()
        assert sum(progress.numInputRows for progress in stream.recentProgress) == len(
            lines
        )
    assert_same_rows(
        rig.output.read().select("result_id", "sport"), [(1, "judo"), (2, "judo")]
    )


def test_silver_ingestion_reads_new_file_with_old_mtime(rig, tmp_path):
    rig.output = SilverResults.of(rig.lake.silver)
    for result_id in range(2):
        datasets.write_landing_files(
            tmp_path, athlete_event_results=[f"{result_id},1,Judo"]
        )
        if result_id:
            os.utime(tmp_path / RESULTS / "1.csv", (1, 1))
        stream = landing.start_silver_ingestion(
            str(tmp_path / RESULTS), rig.output, rig.settings
        )
        stream.awaitTermination()
    assert_same_rows(rig.output.read().select("result_id"), [(0,), (1,)])


def test_starting_stream_leaves_session_conf_unchanged(rig):
    original_conf = rig.spark.conf.getAll
    rig.send((1, 0))
    rig.start_summary(count_once=True).awaitTermination()
    assert rig.spark.conf.getAll == original_conf
