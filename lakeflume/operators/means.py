"""Means represented as partial aggregates (totals) that can be merged, scaled and stored.

The totals are ``pair_count`` and, per measure, ``<measure>_sum`` and ``<measure>_count``.
Nulls are ignored per measure and NaN propagates, as in ``avg``. All functions except
``join_totals`` support both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.operators.joins import preaggregated_join


def total_column_names(measures: Sequence[str]) -> list[str]:
    """Return the names of the columns that hold the totals."""
    return [
        "pair_count",
        *(f"{name}_{suffix}" for name in measures for suffix in ("sum", "count")),
    ]


def aggregate_totals(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate numeric measures into one row of totals per group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("pair_count"),
        *(F.sum(name).alias(f"{name}_sum") for name in measures),
        *(F.count(name).alias(f"{name}_count") for name in measures),
    )


def join_totals(
    facts: DataFrame, dimension_totals: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute the totals of a fact-dimension join without producing every matching row pair."""
    scaled = {
        name: F.col(name) * F.col("repeats") for name in total_column_names(measures)
    }
    return (
        preaggregated_join(facts, dimension_totals, key)
        .withColumns(scaled)
        .drop("repeats")
    )


def merge_totals_exprs(measures: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that sum partial totals."""
    return [F.sum(name).alias(name) for name in total_column_names(measures)]


def merge_totals(
    df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Sum partial totals into one row per group."""
    return df.groupBy(*keys).agg(*merge_totals_exprs(measures))


def mean_columns(measures: Sequence[str]) -> list[Column]:
    """Derive ``avg_<measure>`` columns from totals; null if a measure has no non-null values."""
    return [
        F.try_divide(f"{name}_sum", f"{name}_count").alias(f"avg_{name}")
        for name in measures
    ]


def compute_group_means(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Merge partial totals into one row per group with ``pair_count`` and the means."""
    return merge_totals(df, keys, measures).select(
        *keys, "pair_count", *mean_columns(measures)
    )


def means_where(condition: Column, measures: Sequence[str]) -> dict[str, Column]:
    """Return aggregates for ``pairs`` and each mean over the totals that match ``condition``."""

    def conditional_sum(name: str) -> Column:
        return F.sum(F.when(condition, F.col(name)))

    means = {
        name: F.try_divide(
            conditional_sum(f"{name}_sum"), conditional_sum(f"{name}_count")
        )
        for name in measures
    }
    return {"pairs": F.zeroifnull(conditional_sum("pair_count")), **means}
