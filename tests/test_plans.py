"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest
from lakeflume.queries import quality, rankings
from tests.support import get_physical_plan, settings


@pytest.mark.parametrize("query", [quality.valid_athletes, quality.repair_measures])
def test_row_level_jobs_do_not_shuffle(spark, odd_dataset, query):
    assert "Exchange" not in get_physical_plan(query(spark, odd_dataset))


def test_reconciliation_does_not_shuffle_on_deduplication_only_columns(
    spark, odd_dataset
):
    plan = get_physical_plan(quality.reconcile_batch_and_stream(spark, odd_dataset))
    shuffles = "\n".join(re.findall("Exchange hashpartitioning.*", plan))
    assert "athlete_id" in shuffles
    assert not re.search(
        "result_id|event_name|entrant|full_name|born|description", shuffles
    )


def test_tallest_per_sport_applies_partial_group_limit_before_shuffle(
    spark, odd_dataset
):
    plan = get_physical_plan(rankings.tallest_per_sport(spark, odd_dataset))
    assert re.search("WindowGroupLimit .* Partial", plan)
