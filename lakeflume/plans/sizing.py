"""Cheap estimates of cardinality and data distribution, for job tuning and spot checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume.functions.text import clean_text
from lakeflume.operators.cleaning import drop_null_rows, union_with_label
from lakeflume.operators.sampling import sample_per_stratum
from lakeflume.operators.sketches import approx_partition_bounds, approx_frequent_values
from lakeflume.schemas import SCAN_KEYS

# 2 ** 14 registers give a standard error of 0.8%. Low-cardinality sketches take only a few bytes.
SKETCH_PRECISION = 14
RESULT_KEYS = ("athlete_id", "result_id", "sport", "country_noc")
# Allowing for sketch error, this finds every value in at least 1% of rows and none below 0.5%.
HOT_KEY_MIN_SHARE = 0.0075


def estimate_distinct_athletes(results: DataFrame) -> DataFrame:
    """Estimate distinct athletes in cleaned results per sport and country, per sport and overall.

    Totals are unions of the finest-grain HLL sketches, so the input is scanned only once.
    """
    level = F.grouping_id()
    grain = F.when(level == 0, "country").when(level == 1, "sport").otherwise("all")
    return (
        drop_null_rows(results, ["athlete_id"])
        .groupBy("sport", "country_noc")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("athlete_id", SKETCH_PRECISION).alias("athletes"),
        )
        .rollup("sport", "country_noc")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("result_count"),
            F.hll_sketch_estimate(F.hll_union_agg("athletes")).alias("approx_athletes"),
        )
        .select("grain", "sport", "country_noc", "result_count", "approx_athletes")
    )


def compute_scan_boundaries(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str] = SCAN_KEYS,
    num_ranges: int = 10,
) -> DataFrame:
    """Compute ``KeyCuts`` bounds that split each table into ``num_ranges`` roughly equal ranges."""
    bounds = {
        name: approx_partition_bounds(df, keys[name], num_ranges)
        for name, df in tables.items()
    }
    return union_with_label(bounds, "source_table")


def find_hot_result_keys(
    results: DataFrame, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find high-frequency raw values of the results' join, message and grouping keys."""
    return approx_frequent_values(results, RESULT_KEYS, min_share).drop("share")


def sample_by_sport(results: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Return a reproducible stratified sample of ``size`` raw results per normalized sport name."""
    return sample_per_stratum(results, clean_text("sport"), size, seed)
