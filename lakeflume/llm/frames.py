"""Spark DataFrame utilities shared by several operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeflume.llm.arrays import (
    MAX_SLICE_BYTES,
    run_start_mask,
    iter_row_slices,
    get_text_buffers,
)

# Small groups are combined into batches of about this size before being passed to NumPy.
GROUP_BATCH_BYTES = 8 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a document join key that sorts by ID and tolerates null or duplicate IDs."""
    return F.struct(F.col("doc_id"), F.hash(text_or_empty()).alias("variant"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    extended_df = df.withColumn(temp_col, struct_col)
    field_names = extended_df.schema[temp_col].dataType.names
    return extended_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table that has too few input files to use half of the cores.

    Tables larger than one file split per core are returned as is, so the shuffle is always small.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = MAX_SLICE_BYTES < estimated_bytes < num_cores * split_bytes
    return (
        df.repartition(num_cores)
        if is_small and 0 < 2 * len(df.inputFiles()) < num_cores
        else df
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        row_slices = iter_row_slices(get_text_buffers(texts)[1], slice_bytes)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in row_slices])

    return F.arrow_udf(apply, return_type)(F.make_valid_utf8(text_or_empty()))


def join_aggregates(
    rows: DataFrame, agg_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their per-key aggregates while allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate that is already partitioned by the join keys does not, hence the rebalance hint.
    """
    return rows.join(agg_df.hint("rebalance"), keys, how)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    order: Sequence[str] = (),
    salt: Column | None = None,
) -> DataFrame:
    """Apply ``func`` to sorted batches that each contain many complete groups.

    Keys must be numeric and non-null. The caller must either bound the size of every group or pass
    a ``salt`` that varies within large groups, which distributes them across all tasks.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_group(batches, keys))

    partitioned_df = (
        rows.repartition(*keys) if salt is None else rows.repartition(*keys, salt)
    )
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        map_partition, schema
    )


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[column].dataType.simpleString()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` so that no group is split across batches."""
    buffered, added_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        added_bytes += batch.nbytes
        if added_bytes >= GROUP_BATCH_BYTES:
            rows = pa.concat_batches(buffered)
            last_group_start = np.flatnonzero(
                run_start_mask(*(rows[key].to_numpy() for key in keys))
            )[-1]
            buffered = [rows.slice(last_group_start)]
            added_bytes = 0
            if last_group_start:
                yield rows.slice(0, last_group_start)
    if buffered:
        yield pa.concat_batches(buffered)
