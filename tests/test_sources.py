"""Tests for CSV, Parquet, database and topic sources. All hosts and credentials are fake."""

import math
import os
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lakeflume import scratch
from lakeflume.operators.cleaning import cast_to_schema
from lakeflume.operators.codec import decode_messages
from lakeflume.schemas import MESSAGE_SCHEMA, build_string_schema
from lakeflume.sources.csv_files import DOUBLED_QUOTES, read_csv, write_csv
from lakeflume.sources.line_archive import read_lines, parse_records
from lakeflume.sources.parquet import (
    HistoryTable,
    KeyedTable,
    MicroBatchTable,
    ParquetTable,
)
from lakeflume.sources.topics import FileTopic, KafkaTopic, build_sasl_plain_options
from tests.support import (
    assert_same_rows,
    inject_table_swap_failure,
    create_df,
    collect_rows,
    settings,
)


def test_read_csv_infers_narrowest_types_across_files(spark, tmp_path):
    header = "small,large,real,flag,day,range,mixed,empty\n"
    (tmp_path / "a.csv").write_text(
        header + "1,2,3,True,2020-01-01,70,1,\n\n-2147483648\n"
    )
    (tmp_path / "b.csv").write_text(
        header + "4,2147483648,NaN,FALSE,,70-75,true,,surplus\n"
    )
    df = read_csv(spark, str(tmp_path))
    expected_types = [
        "int",
        "bigint",
        "double",
        "boolean",
        "date",
        "string",
        "string",
        "string",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert_same_rows(
        df.select("small", "flag"), [(1, True), (-(2**31), None), (4, False)]
    )


def test_csv_parsing_matches_cast_to_schema(spark, tmp_path):
    texts = [
        "7",
        "+7",
        "007",
        " 7",
        "7.0",
        "7d",
        "nan",
        "2147483648",
        "TRUE",
        " true",
        "1984",
        "x",
    ]
    schema = StructType.fromDDL("a int, b long, c double, d boolean, e date")
    rows = [[text] * len(schema) for text in texts]
    (tmp_path / "a.csv").write_text("\n".join(map(",".join, [schema.names, *rows])))
    expected_df = cast_to_schema(
        create_df(spark, build_string_schema(schema.names), rows), schema
    )
    assert_same_rows(read_csv(spark, str(tmp_path), schema), expected_df)
    assert_same_rows(
        parse_records(read_lines(spark, str(tmp_path)), schema), expected_df
    )


def test_csv_parsing_drops_extra_fields_from_very_wide_row(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2" + ",x" * 100_000)
    df = read_csv(spark, str(tmp_path))
    assert collect_rows(df) == [(1, 2)]
    assert collect_rows(parse_records(read_lines(spark, str(tmp_path)), df.schema)) == [
        (1, 2)
    ]


def test_declared_columns_are_not_inferred_and_must_exist(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,number\n007,007\n")
    assert collect_rows(
        read_csv(spark, str(tmp_path), build_string_schema(["code"]))
    ) == [("007", 7)]
    with pytest.raises(ValueError, match="lack the declared columns"):
        read_csv(spark, str(tmp_path), build_string_schema(["name"]))


def test_read_csv_raises_on_missing_or_empty_input(spark, tmp_path):
    (tmp_path / "no files").mkdir()
    (tmp_path / "no lines.csv").touch()
    for name in ("missing", "no files", "no lines.csv"):
        with pytest.raises(FileNotFoundError):
            read_csv(spark, str(tmp_path / name))


def test_csv_round_trip_preserves_quotes_and_line_breaks(spark, tmp_path):
    texts = [
        ' a "b", c ',
        "one\n\ntwo\n",
        '\\"',
        "ends\\",
        '"',
        "#x",
        " ",
        "\t",
        "é" * 70_000,
    ]
    rows = [(None, None, None), *((None, text, text) for text in texts), (1, "x", None)]
    source_df = create_df(
        spark, "id long, first string, last string", [*rows, (2, "", "")]
    )
    write_csv(source_df, str(tmp_path / "files"))
    loaded_df = read_csv(
        spark, str(tmp_path / "files"), source_df.schema, DOUBLED_QUOTES
    )
    assert_same_rows(loaded_df, [*rows, (2, None, None)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "z.csv": [f"line {n}" if n % 7 else "" for n in range(1, 3000)],
        "a.csv": ["late"],
    }
    for mtime, (name, lines) in enumerate(files.items(), 1):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / name, (mtime, mtime))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_lines(spark, str(tmp_path))
    numbered_files = enumerate(files.values(), 1)
    assert_same_rows(
        df, [(n, *line) for n, lines in numbered_files for line in enumerate(lines, 1)]
    )


def test_table_exists_ignores_uncommitted_first_write(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "t"))
    assert not table.exists()
    (tmp_path / "t" / "_temporary").mkdir(parents=True)
    assert not table.exists()
    table.append(spark.range(0))
    assert table.exists()


def test_upsert_matches_null_keys_and_rewrites_only_affected_shards(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["day", "name"], shard=F.col("day"))
    schema = "day int, name string, total int"
    table.upsert(create_df(spark, schema, [(1, "a", 1), (2, "a", 1), (2, None, 1)]))
    unaffected_files = set((tmp_path / "t" / "shard=1").iterdir())
    for _ in range(2):
        table.upsert(create_df(spark, schema, [(2, None, 5), (2, "b", 6)]))
    assert_same_rows(
        table.read(), [(1, "a", 1), (2, "a", 1), (2, None, 5), (2, "b", 6)]
    )
    assert set((tmp_path / "t" / "shard=1").iterdir()) == unaffected_files


@pytest.mark.parametrize(
    ("rows_per_writer", "files"), [(1000, range(2, 3)), (100, range(9, 11))]
)
def test_upsert_file_count_depends_on_row_count_not_input_partitions(
    spark, tmp_path, monkeypatch, rows_per_writer, files
):
    monkeypatch.setattr("lakeflume.sources.tables.ROWS_PER_WRITER", rows_per_writer)
    table = KeyedTable(
        spark, str(tmp_path / "t"), ["id"], shard=(F.col("id") < 50).cast("int")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.upsert(spark.range(900, numPartitions=20))
    assert_same_rows(table.read(), spark.range(900))
    assert len(table.read().inputFiles()) in files


def test_upsert_retry_after_failed_file_swap_loses_no_data(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], shards=1)
    schema = "id int, total int"
    table.upsert(create_df(spark, schema, [(1, 1), (2, 1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        inject_table_swap_failure(patch, "t")
        table.upsert(create_df(spark, schema, [(2, 5)]))
    table.upsert(create_df(spark, schema, [(2, 5)]))
    assert_same_rows(table.read(), [(1, 1), (2, 5)])


def test_history_table_last_day_prunes_earlier_partitions(spark, tmp_path):
    rows = [(datetime(1970, 1, day, 12),) for day in (9, 11, 10)]
    HistoryTable(spark, str(tmp_path / "t")).append(
        create_df(spark, "timestamp timestamp", rows)
    )
    latest_df = HistoryTable(spark, str(tmp_path / "t")).last_day()
    assert collect_rows(latest_df) == [rows[1]] and len(latest_df.inputFiles()) == 1


def test_micro_batch_write_is_idempotent(spark, tmp_path):
    table = MicroBatchTable(spark, str(tmp_path / "t"), spark.range(0).schema)
    for batch_id in (0, 1, 1):
        table.write_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_step_cleans_up_only_its_own_scratch_tables(spark):
    existing_dir = scratch.create_scratch_folder(spark, "before")
    with scratch.step(spark):
        outer_df = scratch.materialize(spark.range(3), "outer")
        with pytest.raises(OSError), scratch.step(spark):
            inner_dir = scratch.create_scratch_folder(spark, "inner")
            raise OSError("failure made up for the test")
        assert not scratch.exists(spark, inner_dir)
        outer_df.write.parquet(f"{existing_dir}/result")
    after_df = scratch.materialize(spark.range(2), "after")
    assert not any(scratch.exists(spark, file) for file in outer_df.inputFiles())
    assert (spark.read.parquet(f"{existing_dir}/result").count(), after_df.count()) == (
        3,
        2,
    )


def test_staged_data_is_retained_only_on_failure(spark):
    with scratch.staged(spark.range(3), "succeeding") as staged_df:
        file = staged_df.inputFiles()[0]
        assert staged_df.count() == 3
    assert not scratch.exists(spark, file)

    with pytest.raises(OSError, match="rows are kept"):
        with scratch.staged(spark.range(3), "failing") as staged_df:
            raise OSError
    assert staged_df.count() == 3


def test_publish_is_atomic_and_does_not_overwrite(spark, tmp_path):
    path = f"{tmp_path}/table"
    fail_on_last_row = F.assert_true(F.col("id") < 9, "made-up failure").isNull()
    with pytest.raises(Exception, match="made-up failure"):
        scratch.publish(spark.range(10).filter(fail_on_last_row), path)
    assert not scratch.exists(spark, path)

    scratch.publish(spark.range(2), path)
    with pytest.raises(OSError):
        scratch.publish(spark.range(5), path)
    assert_same_rows(spark.read.parquet(path), [(0,), (1,)])


def test_scratch_folder_is_created_in_session_checkpoint_dir(spark):
    folder = scratch.create_scratch_folder(spark, "rows")
    assert os.path.dirname(folder) == spark.conf.get("spark.checkpoint.dir")
    assert os.listdir(folder) == []


def test_file_topic_assigns_increasing_offsets_and_limits_sample_size(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "a topic"), segment_messages=2)
    for start in (0, 100):
        numbers_df = spark.range(start, start + 100, numPartitions=1)
        topic.publish(
            numbers_df.selectExpr("null AS msg_key", "string(id) AS msg_value")
        )
    ordered_df = (
        decode_messages(topic.read())
        .orderBy("msg_offset")
        .select("msg_key", "msg_value")
    )
    assert collect_rows(ordered_df) == [(None, str(number)) for number in range(200)]
    assert 0 < topic.glimpse().count() < 200
    with pytest.raises(ValueError, match="smaller segments"):
        FileTopic(spark, topic.path).stream(max_messages=1)


def test_kafka_topic_passes_connector_options_and_maps_columns(spark, monkeypatch):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_df = create_df(spark, schema, [(b"7", b"{}", 1, 42, None)])
    calls = []

    def fake_connector(_, **options):
        calls.append(options)
        return kafka_df

    monkeypatch.setattr(DataStreamReader, "load", fake_connector)
    monkeypatch.setattr(DataFrameReader, "load", fake_connector)
    monkeypatch.setattr(DataFrameWriter, "save", fake_connector)
    sasl_options = build_sasl_plain_options("ann", 'made"up')
    topic = KafkaTopic(spark, "broker.invalid:9092", "results", sasl_options)
    messages_df = topic.stream(max_messages=5)
    topic.glimpse()
    topic.publish(messages_df)

    assert messages_df.schema == MESSAGE_SCHEMA and collect_rows(messages_df) == [
        (1, 42, None, b"7", b"{}")
    ]
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        **sasl_options,
    }
    assert all(common_options.items() <= call.items() for call in calls)
    stream_call, _, first_day_call, last_day_call, publish_call = calls
    assert (stream_call["subscribe"], publish_call["topic"]) == ("results", "results")
    assert (stream_call["startingOffsets"], stream_call["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert stream_call["maxOffsetsPerTrigger"] == "5"
    assert "endingTimestamp" in first_day_call and "startingTimestamp" in last_day_call
    assert sasl_options["kafka.sasl.jaas.config"].endswith(
        r'username="ann" password="made\"up";'
    )
    assert "made" not in repr(topic)
