"""Exact statistics of grouped values, computed from histograms.

A histogram has the grouping keys, a finite ``value`` and its ``frequency``, one row per distinct
value. It is built with a plain aggregate, so skewed groups are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflume.operators.joins import null_safe_lookup_join
from lakeflume.operators.ordered import running_sums
from lakeflume.scratch import materialize

# Log-scale blocks: values in the same block are within about 1/1000 of each other.
_BLOCKS_PER_LOG_UNIT = 1000
# Maximum number of distinct values per group to process in a single task.
VALUES_PER_TASK = 200_000


def histogram(df: DataFrame, keys: Sequence[str], frequency: Column) -> DataFrame:
    """Sum ``frequency`` per group and ``value``, and materialize the result for reuse."""
    counts = df.groupBy(*keys, "value").agg(F.sum(frequency).alias("frequency"))
    return materialize(counts, "histogram")


def with_cumulative_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's ``last_rank`` in its sorted group, ``group_size`` and ``group_mean``."""
    value = F.col("value")
    block = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
    weighted = counts.withColumn("mass", value * F.col("frequency"))
    return running_sums(weighted, keys, ["value"], block, ["frequency", "mass"]).select(
        *counts.columns,
        F.col("frequency_so_far").alias("last_rank"),
        F.col("frequency_overall").alias("group_size"),
        (F.col("mass_overall") / F.col("frequency_overall")).alias("group_mean"),
    )


def nearest_rank_quantile(percent: int) -> Column:
    """Aggregate ``with_cumulative_ranks`` rows to the nearest-rank percentile at ``percent``."""
    return _min_value_where(F.col("last_rank") * 100 >= F.col("group_size") * percent)


def interpolated_quantile(probability: float) -> Column:
    """Aggregate ``with_cumulative_ranks`` rows to a linearly interpolated quantile."""
    position = (F.col("group_size") - 1) * probability
    lower = _min_value_where(F.col("last_rank") > F.floor(position))
    upper = _min_value_where(F.col("last_rank") > F.ceil(position))
    return lower + (upper - lower) * F.first(position % 1)


def standard_deviation() -> Column:
    """Aggregate ``with_cumulative_ranks`` rows to the sample stddev; null for one observation."""
    return F.sqrt(F.try_divide(_sum_squared_deviations(), F.sum("frequency") - 1))


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))


def _sum_squared_deviations() -> Column:
    return F.sum(F.col("frequency") * (F.col("value") - F.col("group_mean")) ** 2)


def clipped_mean(
    counts: DataFrame,
    keys: Sequence[str],
    max_stddevs: float,
    max_passes: int,
    task_values: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute each group's mean after iteratively removing outliers (sigma clipping).

    Each pass drops values more than ``max_stddevs`` sample standard deviations from the current
    mean. Returns the keys with ``value_count``, ``kept_count`` and ``clipped_mean``.

    If no group has more than ``task_values`` distinct values, all passes run as windows after a
    single shuffle. Otherwise each pass aggregates and joins, which keeps large groups distributed.
    """
    fits_in_task = (
        counts.groupBy(*keys).count().filter(F.col("count") > task_values).isEmpty()
    )
    attach_aggregates = _attach_by_window if fits_in_task else _attach_by_join

    weighted_sum = F.sum(F.col("value") * F.col("frequency"))
    # Avoid sqrt and division, whose rounding could exclude a value exactly at the threshold.
    squared_deviation = (F.col("value") - F.col("group_mean")) ** 2
    is_inlier = squared_deviation * (
        F.col("group_size") - 1
    ) <= max_stddevs**2 * F.col("squares")
    is_only_value = F.col("frequency") == F.col("group_size")

    inliers = attach_aggregates(counts, keys, value_count=F.sum("frequency"))
    for _ in range(max_passes):
        with_totals = attach_aggregates(
            inliers, keys, mass=weighted_sum, group_size=F.sum("frequency")
        )
        with_mean = with_totals.withColumn(
            "group_mean", F.col("mass") / F.col("group_size")
        )
        with_stats = attach_aggregates(
            with_mean, keys, squares=_sum_squared_deviations()
        )
        previous = inliers
        inliers = with_stats.filter(is_only_value | is_inlier).select(*inliers.columns)
        if not fits_in_task:
            inliers = materialize(inliers, "clipped")
            if inliers.count() == previous.count():
                break
    return inliers.groupBy(*keys, "value_count").agg(
        F.sum("frequency").alias("kept_count"),
        (weighted_sum / F.sum("frequency")).alias("clipped_mean"),
    )


def _attach_by_window(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def _attach_by_join(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    group_stats = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return null_safe_lookup_join(df, materialize(group_stats, "group-statistics"), keys)
