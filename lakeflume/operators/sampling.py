"""Deterministic stratified sampling with about the same number of rows per stratum."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflume.operators.joins import null_safe_lookup_join
from lakeflume.scratch import materialize

_FRACTION_BITS = 40
_BUCKETS_PER_DRAWN_ROW = 16


def sample_per_stratum(
    df: DataFrame, stratum: Column, size: int, seed: int = 0
) -> DataFrame:
    """Sample each row of an n-row stratum with probability ``size / n``; add ``stratum_rows``.

    The sample depends only on the rows' values and the seed, not on their order or partitioning.
    Duplicates are sampled together, with their expected count rounded up or down by the row hash.

    Counting all duplicates would shuffle the whole table, so rows are first counted per hash
    bucket. A row that would not be sampled even if its whole bucket were duplicates of it is
    dropped at the scan, which leaves about 1/16 of the rows.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    bucketed = df.withColumns({"_stratum": stratum, "_hash": row_hash}).withColumn(
        "_bucket", F.pmod("_hash", F.lit(size * _BUCKETS_PER_DRAWN_ROW))
    )
    bucket_counts = (
        bucketed.groupBy("_stratum", "_bucket")
        .agg(F.count("*").alias("_bucket_rows"))
        .withColumn(
            "stratum_rows", F.sum("_bucket_rows").over(Window.partitionBy("_stratum"))
        )
    )

    def sample_count(count_col: str) -> Column:
        sampling_rate = F.least(size / F.col("stratum_rows"), F.lit(1.0))
        hash_fraction = (
            F.shiftrightunsigned("_hash", 64 - _FRACTION_BITS) / 2**_FRACTION_BITS
        )
        return F.floor(F.col(count_col) * sampling_rate + hash_fraction).cast("int")

    return (
        null_safe_lookup_join(
            bucketed,
            materialize(bucket_counts, "sample-buckets"),
            ["_stratum", "_bucket"],
        )
        .filter(sample_count("_bucket_rows") > 0)
        .groupBy(*df.columns, "_hash", "stratum_rows")
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_place", F.explode(F.array_repeat(F.lit(0), sample_count("_copies")))
        )
        .select(*df.columns, "stratum_rows")
    )
