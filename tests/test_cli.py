"""End-to-end tests of typical CLI workflows. All hosts and credentials here are fake."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from lakeflume.cli import main
from lakeflume.plans.messages import decode_summaries
from lakeflume.schemas import RESULTS, SUMMARY_PAYLOAD_SCHEMA
from lakeflume.streaming.journal import get_snapshot_as_of
from tests import datasets
from tests.datasets import EXAMPLE_TABLES, EXAMPLE_GOLD, EXAMPLE_LIVE
from tests.support import assert_same_rows

MEAN_COLUMNS = SUMMARY_PAYLOAD_SCHEMA.names[:-1]


def run_cli(command_line: str) -> None:
    main(command_line.split())


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory with the example landing files, lake tables and result topic."""
    base_dir = tmp_path_factory.mktemp("home")
    datasets.write_landing_files(base_dir / "landing", **EXAMPLE_TABLES)
    run_cli(f"bronze --landing {base_dir}/landing --lake {base_dir}")
    run_cli(f"silver --lake {base_dir}")
    run_cli(f"gold --lake {base_dir}")
    run_cli(
        f"publish-results --results {base_dir}/bronze/{RESULTS} --result-topic {base_dir}/topic"
    )
    return base_dir


def test_gold_round_trips_through_summary_topic(spark, home, tmp_path, capsys):
    topic_arg = f"--summary-topic {tmp_path}/topic"
    run_cli(f"publish-gold --lake {home} {topic_arg}")
    run_cli(f"read-summary {topic_arg} --max-messages 50")
    run_cli(f"refill-summary {topic_arg} --summary-table {tmp_path}/all")
    run_cli(
        f"latest-summary {topic_arg} --output {tmp_path}/latest --checkpoint {tmp_path}/state"
    )
    assert "183.33333333333334" in capsys.readouterr().out
    for table_path in (
        f"{home}/gold/avg_stats",
        f"{tmp_path}/all",
        f"{tmp_path}/latest",
    ):
        assert_same_rows(
            spark.read.parquet(table_path).select(*MEAN_COLUMNS), EXAMPLE_GOLD
        )


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("archive-results --output {output}", 11),
        ("sort-results --output {output} --quarantine {other}", 10),
        ("headcount --output {output}", 5),
        ("contest-activity --output {output}", 9),
        ("enrich-results --athletes {athletes} --output {output}", 6),
        ("current-summary --athletes {athletes} --output {output} --cache-athletes", 3),
        ("recent-summary --athletes {athletes} --output {output}", 12),
        ("daily-summary --athletes {athletes} --output {output}", 0),
        ("topic-health --athletes {athletes} --output {output}", 1),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_streaming_command_writes_expected_row_count(
    spark, home, tmp_path, command, rows
):
    paths = {"output": tmp_path / "output", "other": tmp_path / "other"}
    command_line = command.format(athletes=f"{home}/bronze/athlete_bio", **paths)
    run_cli(f"{command_line} --result-topic {home}/topic --checkpoint {tmp_path}/state")
    assert spark.read.parquet(str(paths["output"])).count() == rows


def test_bursts_are_derived_from_activity_table(spark, home, tmp_path):
    activity_path = tmp_path / "slots"
    bursts_path = tmp_path / "bursts"
    run_cli(
        f"contest-activity --result-topic {home}/topic --output {activity_path} --checkpoint {tmp_path}/s"
    )
    run_cli(f"contest-bursts --table {activity_path} --output {bursts_path}")
    multi_message_df = spark.read.parquet(str(bursts_path)).filter("message_count > 1")
    assert_same_rows(
        multi_message_df.select("msg_key", "message_count"), [("10", 2), ("12", 2)]
    )


def test_latest_journal_snapshot_matches_live_averages(spark, home, tmp_path):
    run_cli(
        f"""summary-journal --result-topic {home}/topic --athletes {home}/bronze/athlete_bio
        --summary-topic {tmp_path}/topic --summary-table {tmp_path}/journal
        --checkpoint {tmp_path}/state"""
    )
    snapshot_df = get_snapshot_as_of(
        spark.read.parquet(f"{tmp_path}/journal"), datetime.now(UTC)
    )
    assert_same_rows(snapshot_df.select(*MEAN_COLUMNS), EXAMPLE_LIVE)
    run_cli(
        f"""latest-summary --summary-topic {tmp_path}/topic --output {tmp_path}/latest
        --checkpoint {tmp_path}/following"""
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/latest").select(*MEAN_COLUMNS), EXAMPLE_LIVE
    )


def test_max_messages_limits_micro_batch_size(spark, home, tmp_path):
    stream_args = f"--result-topic {home}/topic --max-messages 4"
    run_cli(
        f"batch-ledger {stream_args} --output {tmp_path}/ledger --checkpoint {tmp_path}/noting"
    )
    batch_sizes_df = (
        spark.read.parquet(f"{tmp_path}/ledger").groupBy("batch_no").count()
    )
    assert_same_rows(batch_sizes_df, [(1, 4), (2, 4), (3, 3)])
    run_cli(
        f"""live-summary {stream_args} --athletes {home}/bronze/athlete_bio --hot-athletes 2 5
        --summary-topic {tmp_path}/topic --summary-table {tmp_path}/all
        --checkpoint {tmp_path}/state"""
    )
    last_batch_df = spark.read.parquet(f"{tmp_path}/all").filter("batch_id = 2")
    assert_same_rows(last_batch_df.select(*MEAN_COLUMNS), EXAMPLE_LIVE)


def test_daily_summary_writes_closed_window(spark, home, tmp_path):
    messages = datasets.result_messages((1, 0), (2, 60), (1, 31 * 60))
    topic_path = (
        f"{datasets.write(tmp_path, result_messages=messages)}/result_messages.parquet"
    )
    run_cli(
        f"""daily-summary --result-topic {topic_path} --athletes {home}/bronze/athlete_bio
        --output {tmp_path}/days --checkpoint {tmp_path}/state"""
    )
    expected_row = (date(2025, 3, 8), "Judo", None, "Male", "USA", 2, 185.0, 85.0)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/days"), [expected_row])


def test_publish_missing_sends_only_unpublished_results(spark, home, tmp_path):
    results_path = f"{home}/bronze/{RESULTS}"
    topic_arg = f"--result-topic {tmp_path}/topic"
    spark.read.parquet(results_path).filter("result_id < 14").distinct().write.parquet(
        f"{tmp_path}/some"
    )
    run_cli(f"publish-results --results {tmp_path}/some {topic_arg}")
    for _ in range(2):
        run_cli(f"publish-missing --results {results_path} {topic_arg}")
    topic_dfs = (
        spark.read.parquet(f"{base_dir}/topic") for base_dir in (tmp_path, home)
    )
    message_dfs = (df.select("msg_key", "msg_value") for df in topic_dfs)
    assert_same_rows(*message_dfs)


def test_incremental_loads_update_published_gold_with_inferred_schema(
    spark, home, tmp_path
):
    landing_dir = datasets.write_landing_files(
        tmp_path / "new", athlete_event_results=["19,2,Rowing,Gold,USA,2004"]
    )
    lake_arg = f"--lake {tmp_path}"
    run_cli(f"build-lake --landing {home}/landing {lake_arg}")
    run_cli(f"refresh-gold --landing {landing_dir} {lake_arg}")
    run_cli(f"publish-gold {lake_arg} --summary-topic {tmp_path}/topic")
    published_df = decode_summaries(spark.read.parquet(f"{tmp_path}/topic")).select(
        *MEAN_COLUMNS
    )
    assert_same_rows(
        published_df,
        [("rowing", "gold", "male", "usa", 185.0, 85.0), *EXAMPLE_GOLD[1:]],
    )

    run_cli(f"replace-editions --landing {landing_dir} {lake_arg}")
    run_cli(f"gold {lake_arg}")
    rebuilt_df = spark.read.parquet(f"{tmp_path}/gold/avg_stats")
    assert_same_rows(rebuilt_df.select(*MEAN_COLUMNS), EXAMPLE_GOLD[:1])


def test_all_incremental_commands_ingest_new_landing_files(spark, home, tmp_path):
    def count_rows(table: str) -> int:
        return spark.read.parquet(f"{tmp_path}/{table}").count()

    new_rows = {
        "athlete_bio": ["99,Hal,Male,,200,90,USA,"],
        RESULTS: ["19,99,Judo,,USA,2004"],
    }
    landing_arg = (
        f"--landing {datasets.write_landing_files(tmp_path / 'new', **new_rows)}"
    )
    lake_arg = f"--lake {tmp_path}"
    run_cli(f"build-lake --landing {home}/landing {lake_arg} --declared")
    run_cli(f"merge-athletes {landing_arg} {lake_arg}")
    run_cli(f"refresh-gold {landing_arg} {lake_arg}")
    run_cli(f"silver-intake {landing_arg} {lake_arg} --checkpoint {tmp_path}/intake")
    assert (count_rows(f"silver/{RESULTS}"), count_rows("gold/avg_stats")) == (10, 5)
    run_cli(f"apply-delivery {landing_arg} {lake_arg}")
    run_cli(
        f"compact-silver --silver-results {tmp_path}/silver/{RESULTS} --file-rows 1000"
    )
    run_cli(f"strict-bronze {landing_arg} {lake_arg} --quarantine {tmp_path}/rejected")
    run_cli(
        f"""park-results --result-topic {home}/topic --athletes {home}/bronze/athlete_bio
        --parking {tmp_path}/parked --checkpoint {tmp_path}/parking"""
    )
    run_cli(
        f"retry-parked {landing_arg} --parking {tmp_path}/parked --output {tmp_path}/recovered"
    )
    expected_counts = {
        "silver/athlete_bio": 8,
        f"silver/{RESULTS}": 5,
        "gold/avg_stats": 2,
        "bronze/athlete_bio": 1,
        "rejected": 1,
        "recovered": 1,
    }
    assert {table: count_rows(table) for table in expected_counts} == expected_counts


def test_query_command_prints_or_writes_results(spark, odd_dataset, tmp_path, capsys):
    run_cli(f"query --name medal_table --dataset {odd_dataset}")
    assert "gold_count" in capsys.readouterr().out
    run_cli(
        f"query --name preview_results --dataset {odd_dataset} --output {tmp_path}/rows"
    )
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 20
