"""Tests that estimates, samples and previews are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from lakeflume.queries import sizing, streams
from lakeflume.schemas import SCAN_KEYS
from tests.support import collect_rows, fetch_sql_rows

ALL_RESULTS_SQL = "SELECT * FROM athlete_event_results"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (sizing.approx_distinct_athletes, sizing.EXACT_DISTINCT_ATHLETES_SQL),
        (streams.stream_approx_athletes, streams.EXACT_ATHLETE_COUNT_SQL),
    ],
    ids=["table", "stream"],
)
def test_approx_distinct_is_within_tolerance_with_exact_row_counts(
    spark, any_dataset, query, sql
):
    exact = {row[:-1]: row[-1] for row in fetch_sql_rows(any_dataset, sql)}
    estimates = collect_rows(query(spark, any_dataset))
    assert Counter(row[:-1] for row in estimates) == Counter(exact.keys())
    for *group, estimate in estimates:
        assert estimate == pytest.approx(exact[tuple(group)], rel=0.05, abs=2)


def test_scan_bounds_split_each_table_into_deciles(spark, any_dataset):
    bounds = sorted(collect_rows(sizing.balanced_scan_bounds(spark, any_dataset)))
    for table, key in SCAN_KEYS.items():
        statement = f"SELECT {key} FROM {table} WHERE {key} IS NOT NULL ORDER BY 1"
        keys = [row[0] for row in fetch_sql_rows(any_dataset, statement)]
        table_bounds = [row[1:] for row in bounds if row[0] == table]
        assert [decile for decile, _, _ in table_bounds] == (
            list(range(1, 10)) if keys else []
        )
        for decile, count, bound in table_bounds:
            assert count == len(keys) and bound in keys
            assert bisect_left(keys, bound) <= (decile / 10 + 0.005) * count + 1
            assert bisect_right(keys, bound) >= (decile / 10 - 0.005) * count - 1


def test_hot_keys_include_all_frequent_values_and_exclude_rare_ones(spark, any_dataset):
    total = len(fetch_sql_rows(any_dataset, ALL_RESULTS_SQL))
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(any_dataset, sizing.EXACT_KEY_COUNTS_SQL)
    }
    estimates = {
        row[:2]: row[2] for row in collect_rows(sizing.hot_keys(spark, any_dataset))
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact[key] >= 0.005 * total
        assert estimate == pytest.approx(exact[key], abs=0.005 * total)


def test_stratified_sample_keeps_small_strata_and_downsamples_large_ones(
    spark, any_dataset
):
    def get_sport(row):
        return row[2] and row[2].lower().strip(" ")

    all_rows = fetch_sql_rows(any_dataset, ALL_RESULTS_SQL)
    sample = collect_rows(sizing.sample_results_by_sport(spark, any_dataset))
    sizes = Counter(map(get_sport, all_rows))
    sample_sizes = Counter(map(get_sport, sample))
    assert Counter(row[:-1] for row in sample) <= Counter(all_rows)
    assert all(row[-1] == sizes[get_sport(row)] for row in sample)
    for sport, size in sizes.items():
        assert (
            sample_sizes[sport] == size
            if size <= 200
            else 120 <= sample_sizes[sport] <= 280
        )


def test_preview_returns_up_to_twenty_complete_rows(spark, any_dataset):
    all_rows = fetch_sql_rows(any_dataset, ALL_RESULTS_SQL)
    preview = collect_rows(sizing.preview_results(spark, any_dataset))
    assert len(preview) == min(20, len(all_rows))
    assert Counter(preview) <= Counter(all_rows)
