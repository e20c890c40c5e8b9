"""Tests for operators against pure Python reference implementations on small random inputs."""

import json
import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeflume.functions.json_text import unwrap_exactly
from lakeflume.operators import histograms, ordered
from lakeflume.operators.cleaning import refine, drop_null_rows, to_numeric
from lakeflume.operators.codec import decode, encode
from lakeflume.operators.inference import infer_types
from lakeflume.operators.merging import find_new_rows
from lakeflume.operators.sampling import sample_per_stratum
from lakeflume.operators.sketches import approx_partition_bounds
from lakeflume.schemas import RESULT_PAYLOAD_SCHEMA, build_string_schema
from tests.support import assert_same_rows, create_df, collect_rows

property_settings = examples(
    max_examples=8, deadline=None, derandomize=True, database=None
)
ids = st.none() | st.integers(-(2**63), 2**63 - 1)
texts = st.none() | st.text(max_size=8)
spelling_variants = st.none() | st.text("aAЯ \t", max_size=3)


@pytest.fixture(scope="module")
def series() -> dict:
    """Return ``(step, value)`` pairs per key, sorted by step, with long runs of equal values."""
    rng = random.Random(3)

    def generate_points(count: int) -> list[tuple]:
        value, points = 0, []
        for step in sorted(rng.sample(range(-100, 200), count)):
            value = rng.choice([value] * 8 + [None, 1, 2, 7])
            points.append((step, value))
        return points

    return {
        "hot": generate_points(250),
        "sparse": generate_points(12),
        None: generate_points(40),
        "single": generate_points(1),
    }


@pytest.fixture
def steps(spark, series):
    rows = [(key, *point) for key, points in series.items() for point in points]
    return create_df(spark, "key string, step long, value long", rows)


def block():
    return F.floor(F.col("step") / 10)


def get_non_null_values(points: list[tuple]) -> list:
    return [value for _, value in points if value is not None]


def test_running_sums_accumulate_across_blocks(steps, series):
    def sum_values(points):
        return sum(get_non_null_values(points)) if get_non_null_values(points) else None

    sums = ordered.running_sums(steps, ["key"], ["step"], block(), ["value"])
    assert_same_rows(
        sums.select(*steps.columns, "value_so_far", "value_overall"),
        [
            (key, *point, sum_values(points[: i + 1]), sum_values(points))
            for key, points in series.items()
            for i, point in enumerate(points)
        ],
    )


def test_preceding_max_excludes_current_row(steps, series):
    assert_same_rows(
        ordered.preceding_max(steps, ["key"], ["step"], block(), "value", "before"),
        [
            (key, *point, max(get_non_null_values(points[:i]), default=None))
            for key, points in series.items()
            for i, point in enumerate(points)
        ],
    )


def test_validity_periods_span_blocks(steps, series):
    expected = []
    for key, points in series.items():
        runs = [list(run) for _, run in groupby(points, key=lambda point: point[1])]
        ends = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], run[0][0], end, len(run)) for run, end in zip(runs, ends)
        ]
    periods = ordered.build_validity_periods(steps, ["key"], "step", block(), ["value"])
    assert_same_rows(periods, expected)


def test_consecutive_ranges_cover_each_number_once(spark):
    numbers = {*range(-70, 200), -(2**63), 2**63 - 2, 2**63 - 1} - {
        -64,
        -1,
        5,
        6,
        63,
        130,
    }
    df = create_df(
        spark, "key int, number long", [(0, number) for number in [*numbers, 7, 7]]
    )
    ranges = collect_rows(ordered.find_consecutive_ranges(df, ["key"], "number"))
    covered = [number for _, first, last in ranges for number in range(first, last + 1)]
    assert sorted(covered) == sorted(numbers)
    assert len(ranges) < 12


@pytest.mark.parametrize("task_values", [1000, 5], ids=["windows", "joins"])
def test_sigma_clipping_removes_outliers_iteratively(spark, task_values):
    rng = random.Random(5)
    groups = {
        "tails": [float(rng.randint(160, 200)) for _ in range(300)]
        + [1e6, 1e4, 999.0, 300.0],
        "equal": [0.1] * 7,
        None: [5.0],
    }

    def sigma_clip(values):
        for _ in range(3):
            if len(set(values)) > 1:
                mean, max_deviation = statistics.fmean(values), 3 * statistics.stdev(
                    values
                )
                values = [
                    value for value in values if abs(value - mean) <= max_deviation
                ]
        return len(values), statistics.fmean(values)

    rows = [(key, value) for key, values in groups.items() for value in values]
    counts = histograms.histogram(
        create_df(spark, "key string, value double", rows), ["key"], F.lit(1)
    )
    assert_same_rows(
        histograms.clipped_mean(
            counts, ["key"], 3, max_passes=3, task_values=task_values
        ),
        [(key, len(values), *sigma_clip(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("distance", [1.0, 7.0, 23.0])
def test_sigma_clipping_bounds_are_inclusive(spark, distance):
    rows = [(0, 170 - distance, 1), (0, 170.0, 17), (0, 170 + distance, 1)]
    counts = create_df(spark, "key int, value double, frequency long", rows)
    assert_same_rows(
        histograms.clipped_mean(counts, ["key"], 3, 1), [(0, 19, 19, 170.0)]
    )


@pytest.mark.parametrize("guess_rows", [0, 2, 100])
def test_type_inference_includes_last_row_regardless_of_sample_size(spark, guess_rows):
    columns = {
        "int": [None, None, "1"],
        "bigint": ["1", "2", "2147483648"],
        "double": ["2147483648", "2", "0.5"],
        "boolean": ["True", None, "FALSE"],
        "date": [None, "2020-01-01", None],
        "string": ["1.5", "2", "true"],
    }
    df = create_df(spark, build_string_schema(columns), zip(*columns.values()))
    expected = [(name, position, name) for position, name in enumerate(columns, 1)]
    assert_same_rows(infer_types(df, guess_rows), expected)


def test_partition_bounds_preserve_bigint_key_precision(spark):
    first, count = 2**62 + 1, 100_000
    bounds = collect_rows(
        approx_partition_bounds(
            spark.range(first, first + 2 * count, 2, numPartitions=5), "id", 4
        )
    )
    assert [bound[:2] for bound in bounds] == [(1, count), (2, count), (3, count)]
    for quartile, _, key in bounds:
        assert key % 2 == 1 and (key - first) / 2 / count == pytest.approx(
            quartile / 4, abs=0.002
        )


@property_settings
@given(rows=st.lists(st.tuples(ids, texts, texts), min_size=1, max_size=30))
def test_encode_decode_round_trips_with_exact_unwrapping(spark, rows):
    messages = encode(create_df(spark, RESULT_PAYLOAD_SCHEMA, rows))
    decoded = collect_rows(decode(messages, RESULT_PAYLOAD_SCHEMA, unwrap_exactly))
    assert_same_rows([row[2:] for row in decoded], rows)
    for key, value, *fields in decoded:
        expected = {
            n: field
            for n, field in zip(RESULT_PAYLOAD_SCHEMA.names, fields)
            if field is not None
        }
        assert key is None and json.loads(value) == expected


@property_settings
@given(rows=st.lists(st.tuples(st.none() | st.booleans(), spelling_variants)))
def test_refine_cleans_and_deduplicates_idempotently(spark, rows):
    bronze = create_df(spark, "flag boolean, `odd.name` string", rows)
    expected = {(flag, text and text.lower().strip(" ")) for flag, text in rows}
    assert_same_rows(refine(bronze), expected)
    assert_same_rows(refine(refine(bronze)), expected)


def test_measure_filter_accepts_mixed_types_and_keeps_nan(spark):
    df = create_df(
        spark, "height int, weight string", [(180, "NaN"), (None, "70"), (170, "70-75")]
    )
    valid_df = drop_null_rows(to_numeric(df, df.columns), df.columns)
    assert_same_rows(valid_df, [(180.0, float("nan"))])


def test_find_new_rows_uses_null_safe_equality(spark):
    schema = "year int, name string"
    existing = create_df(
        spark, schema, [(2000, "a"), (2004, None), (None, "b"), (1990, "c")]
    )
    incoming = create_df(
        spark, schema, [(2000, "a"), (2004, None), (None, "b"), *[(2004, "c")] * 2]
    )
    assert_same_rows(find_new_rows(incoming, existing, ["year"]), [(2004, "c")])
    with pytest.raises(ValueError, match="differ"):
        find_new_rows(
            incoming.withColumn("year", F.col("year").cast("long")), existing, ["year"]
        )


def test_duplicates_are_sampled_proportionally_regardless_of_partitioning(spark):
    large_rows = [("large", 0)] * 10_000 + [
        ("large", number) for number in range(1, 20_001)
    ]
    small_rows = [(None, 1), (None, 1), (None, None)]
    df = create_df(spark, "kind string, number long", large_rows + small_rows)
    sample = collect_rows(sample_per_stratum(df, F.col("kind"), 300))

    assert_same_rows(
        [row for row in sample if row[0] is None], [(*row, 3) for row in small_rows]
    )
    sampled = Counter(
        number for kind, number, size in sample if (kind, size) == ("large", 30_000)
    )
    assert sampled.pop(0) == 100 and set(sampled.values()) == {1}
    assert 150 < len(sampled) < 250
    assert 8_000 < statistics.fmean(sampled) < 12_000

    assert_same_rows(sample_per_stratum(df.repartition(7), F.col("kind"), 300), sample)
    assert set(collect_rows(sample_per_stratum(df, F.col("kind"), 300, seed=1))) != set(
        sample
    )
