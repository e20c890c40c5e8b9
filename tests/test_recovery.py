"""Tests that salting, graph contraction and row numbering are deterministic after shuffle loss."""

import pytest

from lakeflume.queries import networks
from tests import datasets
from tests.support import assert_same_rows, losing_shuffles


@pytest.mark.parametrize("query", [networks.teammate_circles])
def test_results_are_unchanged_after_shuffle_output_loss(spark, tmp_path, query):
    data_dir = datasets.generated("sf0.01")
    output_path = f"{tmp_path}/rows"
    with losing_shuffles(spark):
        query(spark, data_dir).write.parquet(output_path)
    assert_same_rows(spark.read.parquet(output_path), query(spark, data_dir))
