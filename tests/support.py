"""Test helpers for comparing results, running reference SQL in DuckDB and injecting failures."""

import math
import threading
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeflume.sources.parquet import ParquetTable

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MORE_TASKS_THAN_CORES_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(dataset_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL on a dataset in DuckDB and return the (column, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for path in Path(dataset_dir).glob("*.parquet"):
            source_path = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{source_path}'")
        result = connection.sql(sql)
        spark_types = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(dataset_dir: str, sql: str) -> list[tuple]:
    """Run SQL on a dataset in DuckDB and return the rows."""
    return run_sql(dataset_dir, sql)[1]


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not need a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, dataset_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected_dtypes, expected_rows = run_sql(dataset_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def inject_table_swap_failure(monkeypatch, table: str) -> None:
    """Make a table overwrite fail after deleting the old files but before writing the new ones."""
    original_write = ParquetTable._write

    def fail_on_overwrite(self, df, mode, *args):
        if mode == "append" or not self.path.endswith(table):
            return original_write(self, df, mode, *args)
        for file in Path(self.path).rglob("*.parquet"):
            file.unlink()
        raise OSError("failure made up for the test")

    monkeypatch.setattr(ParquetTable, "_write", fail_on_overwrite)


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output.

    The failure is injected at most once per job, after some of its tasks finish. The remaining
    tasks read recomputed input, which drops or duplicates rows unless partitioning is deterministic.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def has_partially_completed_stage() -> bool:
        stages = filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
        return any(0 < stage.numCompletedTasks < stage.numTasks for stage in stages)

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            if (
                job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids
            ) and has_partially_completed_stage():
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(job_ids)

    with settings(
        spark, NO_BROADCAST_CONF | MORE_TASKS_THAN_CORES_CONF
    ), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
