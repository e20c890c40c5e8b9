"""Approximate table statistics, computed in one pass with bounded memory.

Only sketches are shuffled, not raw values. They are merged in two stages so that no task receives
a sketch from every input partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch with m counters has an error of at most 3.5 / m of the row count.
_COUNTERS_PER_FREQUENT_VALUE = 20
_QUANTILE_SKETCH_SIZE = 4096
_MERGE_TASKS = 256


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values estimated to occur in at least ``min_share`` of the rows.

    Returns ``column_name``, ``key_value`` as a string, ``approx_rows`` and ``share``. The error in
    ``share`` is less than a fifth of ``min_share``.
    """
    max_items = math.ceil(1 / min_share)
    num_counters = F.lit(max_items * _COUNTERS_PER_FREQUENT_VALUE)

    def sketch_exprs(step: str) -> list[Column]:
        function = f"approx_top_k_{step}"
        return [
            F.call_function(function, F.col(name), num_counters).alias(name)
            for name in columns
        ]

    def estimate_top_k(name: str) -> Column:
        top_k = F.call_function(
            "approx_top_k_estimate", F.col(name), F.lit(2 * max_items)
        )
        return F.transform(
            top_k,
            lambda entry: F.struct(
                F.lit(name).alias("column_name"),
                entry["item"].cast("string").alias("key_value"),
                entry["count"].alias("approx_rows"),
            ),
        )

    return (
        _aggregate_sketches(
            df.select(*columns), sketch_exprs("accumulate"), sketch_exprs("combine")
        )
        .select("row_count", F.inline(F.concat(*map(estimate_top_k, columns))))
        .withColumn("share", F.col("approx_rows") / F.col("row_count"))
        .filter(F.col("key_value").isNotNull() & (F.col("share") >= min_share))
        .drop("row_count")
    )


def approx_partition_bounds(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Find bounds that split non-null integer keys into ``num_partitions`` of about equal size.

    Returns the 1-based ``cut_no``, the exact ``key_count`` and ``cut_value``. Each bound is an
    actual key at full 64-bit precision, with a rank error of at most about 0.1%.
    """
    sketch_size = _QUANTILE_SKETCH_SIZE
    probabilities = F.lit([i / num_partitions for i in range(1, num_partitions)])
    sketch = _aggregate_sketches(
        df.select(key).dropna(),
        [F.kll_sketch_agg_bigint(key, sketch_size).alias("keys")],
        [F.kll_merge_agg_bigint("keys", sketch_size).alias("keys")],
    )
    bounds = F.posexplode(
        F.kll_sketch_get_quantile_bigint("keys", probabilities)
    ).alias("at", "cut_value")
    return sketch.select(F.col("row_count").alias("key_count"), bounds).select(
        (F.col("at") + 1).alias("cut_no"), "key_count", "cut_value"
    )


def _aggregate_sketches(
    df: DataFrame, build_exprs: Sequence[Column], merge_exprs: Sequence[Column]
) -> DataFrame:
    """Return one row with ``row_count`` and the merged sketches, or no rows for empty input."""
    return (
        df.withColumn("_task", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("_task")
        .agg(F.count("*").alias("row_count"), *build_exprs)
        .groupBy(F.lit(True))
        .agg(F.sum("row_count").alias("row_count"), *merge_exprs)
    )
