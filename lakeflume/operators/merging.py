"""Deduplication and merging of incoming rows with existing ones."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume.operators.joins import lookup_join, prefilter_by_keys


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, for batch or streaming input.

    This is an aggregate rather than a window, so a hot key is reduced before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *value_columns)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, keeping state across restarts.

    Unlike batch ``distinct``, streaming deduplication has no map-side aggregation, so all
    duplicates of a row would go to one task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def compare_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each distinct row of either input, flagged with ``is_delivered`` and ``is_stored``."""
    is_stored = F.col("is_stored")
    return (
        incoming.withColumn("is_stored", F.lit(False))
        .unionByName(existing.withColumn("is_stored", F.lit(True)))
        .groupBy(*incoming.columns)
        .agg(
            F.bool_or(~is_stored).alias("is_delivered"),
            F.bool_or(is_stored).alias("is_stored"),
        )
    )


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, filter_keys: Sequence[str]
) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing``, using null-safe equality.

    The existing rows are first reduced with ``prefilter_by_keys`` on the ``filter_keys`` columns.
    A single aggregation then drops both duplicates and rows that already exist.

    Both sides must have the same types, or appending the result would leave a table unreadable.
    """
    if dict(incoming.dtypes) != dict(existing.dtypes):
        raise ValueError(
            f"delivered columns {incoming.dtypes} differ from stored {existing.dtypes}"
        )
    compared = compare_rows(
        incoming, prefilter_by_keys(existing, incoming, filter_keys)
    )
    return compared.filter(~F.col("is_stored")).select(*incoming.columns)


def drop_matching_keys(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the existing rows whose key is null or absent from ``incoming``."""
    return lookup_join(existing, incoming.select(key).distinct(), [key], "left_anti")
