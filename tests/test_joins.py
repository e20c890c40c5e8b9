"""Tests that the join operators match a plain join and stay balanced under key skew."""

import pytest
from pyspark.sql import functions as F

from lakeflume.operators.joins import (
    preaggregated_join,
    enrich,
    fits_broadcast,
    null_safe_lookup_join,
    lookup_join,
    prefilter_by_keys,
)
from lakeflume.operators.salting import SaltingPlan
from lakeflume.scratch import materialize
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
)


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 1 and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 1).when(row_id % 50 != 1, row_id % 500)
    return materialize(
        spark.range(6000, numPartitions=4).select(key.alias("key"), "id"), "facts"
    )


@pytest.fixture(scope="module")
def dimension(spark):
    rows = [(1, "hot"), (1, "hot"), (1, "other"), (None, "none"), (900, "unused")]
    return create_df(
        spark, "key int, label string", rows + [(key, "cold") for key in range(2, 300)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"]
)
def test_lookup_join_matches_plain_join(spark, facts, dimension, how, session):
    with settings(spark, session):
        joined = lookup_join(facts, dimension, ["key"], how)
        assert ("Broadcast" in get_physical_plan(joined)) == (not session)
        assert_same_rows(joined, facts.join(dimension, "key", how))


@pytest.mark.parametrize(("threshold", "shuffles"), [("6000", False), ("-1", True)])
def test_preaggregated_join_counts_match_plain_join(spark, threshold, shuffles):
    large_df = spark.range(9000).select(
        (F.col("id") % 3 * (F.col("id") % 400)).alias("key")
    )
    small_df = spark.range(600).select((F.col("id") % 500).alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined = preaggregated_join(large_df, small_df, "key")
        assert ("hashpartitioning" in get_physical_plan(joined)) == shuffles
        expected = large_df.join(small_df, "key").groupBy("key").count()
        assert_same_rows(joined.groupBy("key").sum("repeats"), expected)


def test_lookup_join_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="unmatched dimension rows"):
        lookup_join(facts, dimension, ["key"], "full")


def test_salting_balances_hot_key_across_partitions(spark, facts):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        salting = SaltingPlan.measure(facts, ["key"])
    assert len(salting.salts) == 1
    salted_df = salting.spread(facts).repartition(16, *salting.join_keys)
    sizes = [
        row[1] for row in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 1.5 * sum(sizes) / 16


def test_salting_is_independent_of_row_order_within_partitions(facts):
    salting = SaltingPlan.measure(facts, ["key"])
    reordered = facts.sortWithinPartitions(F.desc("id"))
    assert salting.salts
    assert_same_rows(salting.spread(reordered), salting.spread(facts))


def test_total_salt_count_scales_only_with_partition_count(spark):
    keys = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 100).alias("key")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        salt_counts = sorted(SaltingPlan.measure(keys, ["key"]).salts.values())
    assert len(salt_counts) == 101 and sum(salt_counts) < 40 * 200
    assert salt_counts[-1] == pytest.approx(50 * salt_counts[0], rel=0.05)


@pytest.mark.parametrize(
    ("max_hashes", "kept"), [(3, "IN (10, 20)"), (2, "BETWEEN 10 AND 20")]
)
def test_prefilter_uses_keys_or_falls_back_to_key_range(spark, facts, max_hashes, kept):
    incoming = create_df(spark, "key int", [(10,), (20,), (20,), (None,)])
    with settings(spark, NO_BROADCAST_CONF):
        filtered = prefilter_by_keys(facts, incoming, ["key"], max_hashes)
        assert "PushedFilters: [Or(And(GreaterThanOrEqual(key,10)" in get_physical_plan(
            filtered
        )
        assert_same_rows(filtered, facts.filter(f"key {kept} OR key IS NULL"))


def test_fits_broadcast_uses_uncompressed_size(spark):
    ten_mb_df = materialize(
        spark.range(10_000).select(F.lit("x" * 1000).alias("text")), "text"
    )
    assert fits_broadcast(ten_mb_df, max_bytes=11_000_000)
    assert not fits_broadcast(ten_mb_df, max_bytes=9_000_000)


def test_oversized_dimension_is_not_auto_broadcast(spark, monkeypatch):
    monkeypatch.setattr("lakeflume.operators.joins.fits_broadcast", lambda df: False)
    assert "Broadcast" not in get_physical_plan(
        preaggregated_join(spark.range(10**9), spark.range(9), "id")
    )


def test_fact_table_is_not_broadcast_when_dimension_is_large(spark, facts):
    large_dimension = spark.range(10**9).toDF("key")
    assert "Broadcast" not in get_physical_plan(
        lookup_join(facts, large_dimension, ["key"])
    )


def test_enrich_prefixes_conflicting_column_names(spark):
    results = create_df(spark, "country string, id long", [("AAA", 1), ("BBB", None)])
    athletes = create_df(
        spark, "id long, country string", [(1, "CCC"), (1, "DDD"), (None, "EEE")]
    )
    enriched = enrich(results, athletes, "id", "home_")
    assert enriched.columns == ["country", "id", "home_country"]
    assert_same_rows(enriched, [("AAA", 1, "CCC"), ("AAA", 1, "DDD")])


@pytest.mark.parametrize(
    "session", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"]
)
def test_null_safe_lookup_join_matches_null_keys(spark, session):
    df = create_df(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), (None, None), ("x", "x")],
    )
    groups = [("x", None, 1), (None, "x", 2), (None, None, 3)]
    with settings(spark, session):
        joined = null_safe_lookup_join(
            df, create_df(spark, "a string, b string, n int", groups), ["a", "b"]
        )
        assert_same_rows(joined, groups)
