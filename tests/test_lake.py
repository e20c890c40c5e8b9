"""Tests for idempotency, failure handling and recovery of the batch job and deliveries."""

import json
import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeflume.plans import deliveries, medallion
from lakeflume.plans.gold import GoldTable
from lakeflume.plans.silver import SilverResults
from lakeflume.schemas import (
    ATHLETE_SCHEMA,
    ATHLETES,
    GOLD,
    LINE_SCHEMA,
    RESULT_SCHEMA,
    RESULTS,
    TABLE_SCHEMAS,
)
from lakeflume.scratch import materialize
from lakeflume.sources.line_archive import landed_lines
from lakeflume.sources.parquet import Lake, ParquetTable
from lakeflume.streaming.landing import start_silver_ingestion
from lakeflume.streaming.runner import StreamSettings
from tests import datasets
from tests.datasets import EXAMPLE_TABLES, EXAMPLE_GOLD
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    inject_table_swap_failure,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
)

NEW_RESULTS = [
    (19, 2, " ROWING", "Gold", "USA", 2004),
    (12, 2, "Rowing", "Gold", "USA", 2004),
]
REFRESHED_GOLD = [("rowing", "gold", "male", "usa", 185.0, 85.0), *EXAMPLE_GOLD[1:]]


@pytest.fixture
def landing(tmp_path) -> str:
    return datasets.write_landing_files(tmp_path / "landing", **EXAMPLE_TABLES)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def refined_lake(landing, lake) -> Lake:
    medallion.load_bronze(landing, lake.bronze, schemas=TABLE_SCHEMAS)
    medallion.refine_silver(lake.bronze, lake.silver)
    return lake


def fail(*_):
    raise OSError("failure made up for the test")


def assert_compacted(numbered_df, rows_per_file: int) -> None:
    """Assert that each year's files are bounded in count and size and ordered by result_id."""
    file_numbers_by_year = defaultdict(list)
    for row in numbered_df.orderBy("result_id", "file_no").collect():
        file_numbers_by_year[row.edition_year].append(row.file_no)
    for numbers in file_numbers_by_year.values():
        assert numbers == sorted(numbers) and set(numbers) == set(
            range(1, numbers[-1] + 1)
        )
        assert numbers[-1] <= math.ceil(2 * len(numbers) / rows_per_file)
        assert max(Counter(numbers).values()) <= 2 * rows_per_file


def test_rerun_with_inferred_schema_overwrites_previous_run(
    landing, refined_lake, capsys
):
    gold = medallion.build_lake(landing, refined_lake)
    assert_same_rows(gold.drop("timestamp"), EXAMPLE_GOLD)
    assert refined_lake.bronze.table(RESULTS).read().count() == 11
    assert refined_lake.silver.table(RESULTS).read().count() == 9
    assert dict(refined_lake.silver.table(ATHLETES).read().dtypes)["height"] == "int"
    assert "183.33333333333334" in capsys.readouterr().out


def test_nothing_is_written_when_landing_table_is_missing(lake, tmp_path):
    landing = datasets.write_landing_files(
        tmp_path / "landing", athlete_bio=EXAMPLE_TABLES[ATHLETES]
    )
    with pytest.raises(medallion.StageFailed) as exc_info:
        medallion.build_lake(landing, lake)
    assert isinstance(exc_info.value.__cause__, FileNotFoundError)
    assert not (tmp_path / "lake").exists()


def test_failed_stage_stops_run_and_can_be_resumed(landing, lake, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        medallion.StageFailed
    ) as exc_info:
        patch.setattr(medallion, "refine", fail)
        medallion.build_lake(landing, lake, TABLE_SCHEMAS)
    assert exc_info.value.stage == "silver" and not lake.gold.table(GOLD).exists()
    gold = medallion.build_lake(
        f"{landing}/not-read-again", lake, start_at=exc_info.value.stage
    )
    assert_same_rows(gold.drop("timestamp"), EXAMPLE_GOLD)


def test_gold_refresh_is_idempotent(spark, refined_lake):
    for _ in range(2):
        gold = GoldTable(refined_lake.silver, refined_lake.gold)
        gold.refresh(create_df(spark, RESULT_SCHEMA, NEW_RESULTS))
        assert_same_rows(
            gold.counted().drop("pair_count", "new_pair_count"), REFRESHED_GOLD
        )
    assert refined_lake.silver.table(RESULTS).read().count() == 10


def test_gold_refresh_recovers_from_failure_after_silver_write(
    spark, refined_lake, monkeypatch
):
    gold = GoldTable(refined_lake.silver, refined_lake.gold)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(ParquetTable, "rewrite", fail)
        gold.refresh(create_df(spark, RESULT_SCHEMA, NEW_RESULTS))
    gold.refresh(create_df(spark, RESULT_SCHEMA, NEW_RESULTS))
    assert_same_rows(
        gold.counted().drop("pair_count", "new_pair_count"), REFRESHED_GOLD
    )


def test_repeated_athlete_upsert_changes_only_merge_action(spark, refined_lake):
    table = refined_lake.silver.table(ATHLETES)
    files = ["1,First", "8,New", "x,No id"], ["1,Second", "1,LAST"]
    lines = create_df(spark, LINE_SCHEMA, datasets.lines(ATHLETE_SCHEMA.names, *files))
    for expected_action in ("inserted", "replaced"):
        deliveries.merge_athletes(table, lines)
        merged = table.read().select("athlete_id", "full_name", "sex", "merge_action")
        expected = [(1, "last", None, "replaced"), (8, "new", None, expected_action)]
        assert_same_rows(merged.filter("merge_action <> 'kept'"), expected)
        assert merged.count() == 8


def test_replace_years_leaves_other_partitions_untouched(spark, lake):
    def make_results(*rows):
        return create_df(
            spark, RESULT_SCHEMA, [{"result_id": n, "edition_year": y} for n, y in rows]
        )

    silver = SilverResults.of(lake.silver)
    silver.load(make_results((1, 2000), (2, 2004), (3, 2004), (4, None)))
    other_files = {
        file for file in silver.read().inputFiles() if "edition_year=2004" not in file
    }
    for _ in range(2):
        silver.replace_years(make_results((5, 2004), (5, 2004), (6, None)))
    stored = silver.read()
    assert_same_rows(
        stored.select("result_id", "edition_year"), [(1, 2000), (5, 2004), (4, None)]
    )
    assert other_files < set(stored.inputFiles())


def test_delivery_impact_matches_rows_removed_by_overwrite(spark, refined_lake):
    silver = SilverResults.of(refined_lake.silver)
    rows = [
        (12, 2, "rowing", "gold", "usa", 2004),
        (19, 2, "judo", None, "usa", 2004),
        (20, 2),
    ]
    incoming = create_df(spark, RESULT_SCHEMA, rows)
    rows_before = set(silver.read().collect())
    impact = collect_rows(deliveries.compute_delivery_impact(silver.read(), incoming))
    silver.replace_years(incoming)
    assert_same_rows(impact, [(2004, 1, 1, 4), (None, 1, 0, 0)])
    assert [row.edition_year for row in rows_before - set(silver.read().collect())] == [
        2004
    ] * 4


def test_single_year_delivery_prunes_other_partitions(spark, refined_lake, tmp_path):
    gold = GoldTable(refined_lake.silver, refined_lake.gold)
    gold.rebuild()
    for file in Path(gold.results.stored.path).rglob("*.parquet"):
        if file.parent.name != "edition_year=2004":
            file.write_bytes(b"damaged for the test, so that any read of it fails")

    gold.refresh(create_df(spark, RESULT_SCHEMA, NEW_RESULTS))
    assert_same_rows(gold.averages().drop("timestamp"), REFRESHED_GOLD)
    lines = ["19,2,Rowing,Gold,USA,2004", "20,2,Judo,,USA,2004"]
    landing_dir = datasets.write_landing_files(
        tmp_path / "new", athlete_event_results=lines
    )
    settings = StreamSettings(str(tmp_path / "state"))
    start_silver_ingestion(
        f"{landing_dir}/{RESULTS}", gold.results, settings
    ).awaitTermination()
    assert gold.results.read().filter("edition_year = 2004").count() == 7


def test_delivery_retry_updates_gold_after_failed_table_swap(
    spark, refined_lake, tmp_path, monkeypatch
):
    tables = {ATHLETES: ["1,Ann,Male,,160,60,USA,"], RESULTS: ["19,7,Judo,,GER,2004"]}
    landing_dir = datasets.write_landing_files(tmp_path / "new", **tables)
    lines = {table: landed_lines(spark, landing_dir, table) for table in tables}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        inject_table_swap_failure(patch, ATHLETES)
        deliveries.apply_delivery(lines, refined_lake)
    for _ in range(2):
        deliveries.apply_delivery(lines, refined_lake)
        assert_same_rows(
            GoldTable(refined_lake.silver, refined_lake.gold)
            .averages()
            .drop("timestamp"),
            [
                ("rowing", "gold", "male", "usa", 160.0, 60.0),
                ("judo", None, "male", "ger", 175.0, 70.0),
            ],
        )
    athletes = refined_lake.silver.table(ATHLETES).read()
    assert (athletes.columns, athletes.count()) == (ATHLETE_SCHEMA.names, 7)


def test_compaction_writes_ordered_bounded_files_after_failed_swap(
    spark, lake, monkeypatch
):
    def make_result(n: int) -> dict:
        result_id = 7 if n % 3 == 0 else n % 90 or None
        year = {0: None, 1: 1999}.get(n % 50, 2000)
        return {"result_id": result_id, "athlete_id": n, "edition_year": year}

    silver = SilverResults.of(lake.silver)
    df = create_df(spark, RESULT_SCHEMA, map(make_result, range(900)))
    for predicate in ("athlete_id % 2 = 0", "athlete_id % 2 = 1"):
        silver.append(df.filter(predicate))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        inject_table_swap_failure(patch, RESULTS)
        silver.compact(100)
    silver.compact(100)
    assert_same_rows(silver.read(), df)
    assert_compacted(silver.read_with_file_numbers(), 100)
    assert len(silver.read().inputFiles()) == 9 + 1 + 1


def test_compaction_balances_many_years_across_write_tasks(spark, lake, monkeypatch):
    monkeypatch.setattr("lakeflume.plans.silver.ROWS_PER_WRITER", 20, raising=False)
    years = [None, *range(2000, 2011)]
    results = (
        {"result_id": n, "edition_year": year} for year in years for n in range(20)
    )
    silver = SilverResults.of(lake.silver)
    silver.append(create_df(spark, RESULT_SCHEMA, results))
    silver.compact(10)
    file_names = (
        spark.read.parquet(silver.stored.path).select("_metadata.file_name").collect()
    )
    rows_per_task = Counter(name.split("-")[1] for (name,) in file_names)
    assert list(rows_per_task.values()) == [20] * 12


def test_compaction_shuffles_once_when_keys_exceed_broadcast_threshold(
    spark, lake, monkeypatch
):
    def spy_write(table, df, *args):
        plans.append(get_physical_plan(df))
        original_write(table, df, *args)

    plans = []
    original_write = ParquetTable._write
    silver = SilverResults.of(lake.silver)
    results = ({"result_id": n, "edition_year": 2000} for n in range(20_000))
    silver.append(create_df(spark, RESULT_SCHEMA, results))
    monkeypatch.setattr(ParquetTable, "_write", spy_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        silver.compact(5000)
    (plan,) = plans
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert_compacted(silver.read_with_file_numbers(), 5000)


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_compaction_assigns_rows_to_files_by_position_within_year(spark, lake, session):
    sizes = {
        None: 13,
        -(2**63): 1,
        -1: 6,
        0: 10,
        1: 2,
        2: 3,
        5: 37,
        8: 1,
        9: 1,
        2**63 - 1: 2,
    }
    sizes |= {result_id: 2 for result_id in range(2**16 - 3, 2**16 + 3)}
    results = (
        {"result_id": result_id, "athlete_id": n // 2 or None, "edition_year": year}
        for year in (None, 2000)
        for result_id, size in sizes.items()
        for n in range(size)
    )
    silver = SilverResults.of(lake.silver)
    df = create_df(spark, RESULT_SCHEMA, results)
    silver.append(df)
    with settings(spark, session):
        silver.compact(10)

    running_count = F.count("*").over(
        Window.partitionBy("edition_year").orderBy("result_id")
    )
    group_size = F.count("*").over(Window.partitionBy("edition_year", "result_id"))
    position = running_count - 1 - F.pmod(F.xxhash64(*df.columns), group_size)
    assert_same_rows(
        silver.read_with_file_numbers(), df.select("*", F.floor(position / 10) + 1)
    )


def test_file_numbering_orders_nulls_first_without_sort_aggregate(
    spark, lake, monkeypatch
):
    def spy_materialize(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    plans, silver = [], SilverResults.of(lake.silver)
    monkeypatch.setattr("lakeflume.plans.silver.materialize", spy_materialize)
    files = {3: [-5, -5], 1: [None, None], 4: [-5, 8], 2: [None, -5]}
    for result_ids in files.values():
        results = (
            {"result_id": result_id, "edition_year": 2000} for result_id in result_ids
        )
        silver.append(create_df(spark, RESULT_SCHEMA, results))
    assert_same_rows(
        silver.read_with_file_numbers().select("file_no", "result_id"),
        [
            (file_no, result_id)
            for file_no, result_ids in files.items()
            for result_id in result_ids
        ],
    )
    assert plans and not any("SortAggregate" in plan for plan in plans)
