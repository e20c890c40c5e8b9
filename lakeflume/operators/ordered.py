"""Running aggregates and gaps-and-islands operators that avoid sorting a whole key in one task.

The caller supplies a ``block``: an expression that is non-decreasing in the sort order, such as a
timestamp's date. Blocks are sorted independently, and only a few rows of each are combined per key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WORD_BITS = 64


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<column>_so_far`` and the key total ``<column>_overall``."""
    return _blockwise_prefix_scan(
        df, keys, order_by, block, columns, F.sum, Window.currentRow
    )


def preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    column: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the max of ``column`` over the key's preceding rows; null if none."""
    scanned = _blockwise_prefix_scan(df, keys, order_by, block, [column], F.max, -1)
    return scanned.select(*df.columns, F.col(f"{column}_so_far").alias(output_col))


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    column: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running max of ``column`` per key, including the current row."""
    scanned = _blockwise_prefix_scan(
        df, keys, order_by, block, [column], F.max, Window.currentRow
    )
    return scanned.select(*df.columns, F.col(f"{column}_so_far").alias(output_col))


def _blockwise_prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    frame_end: int,
) -> DataFrame:
    """Run a prefix scan per block, seeded with a carry row that aggregates all preceding blocks."""
    rows = df.withColumns({"_block": block, "_carry": F.lit(False)})
    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_rows = (
        rows.groupBy(*keys, "_block")
        .agg(*(aggregate(name).alias(name) for name in columns))
        .select(
            *keys,
            "_block",
            F.lit(True).alias("_carry"),
            *(aggregate(name).over(preceding_blocks).alias(name) for name in columns),
            *(
                aggregate(name).over(all_blocks).alias(f"{name}_overall")
                for name in columns
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.desc("_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {f"{name}_so_far": aggregate(name).over(running_window) for name in columns}
            | {
                f"{name}_overall": F.first(f"{name}_overall").over(running_window)
                for name in columns
            }
        )
        .filter(~F.col("_carry"))
        .drop("_block", "_carry")
    )


def find_consecutive_ranges(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Collapse each key's integers into consecutive ranges from ``first`` to ``last``.

    Values are packed into 64-bit bitmap words before the shuffle, which reduces dense data
    64-fold. Ranges never cross a word boundary, so two ranges may be adjacent.
    """
    number, bits = F.col(column), F.col("_bits")
    bit_offset = number.bitwiseAND(_WORD_BITS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_offset.cast("int")
    )

    def boundary_values(neighbour_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(neighbour_bits))
        all_offsets = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))
        offsets = F.filter(
            all_offsets, lambda offset: F.bit_get(boundary_bits, offset) == 1
        )
        return F.transform(offsets, lambda offset: F.col("_word_start") + offset)

    bounds = F.arrays_zip(
        boundary_values(F.shiftleft(bits, 1)),
        boundary_values(F.shiftrightunsigned(bits, 1)),
    )
    return (
        df.groupBy(*keys, (number - bit_offset).alias("_word_start"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
        .select(*keys, F.inline(bounds).alias("first", "last"))
    )


def build_validity_periods(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block: Column,
    values: Sequence[str],
) -> DataFrame:
    """Merge consecutive rows with equal ``values`` into periods; times must be unique per key.

    Returns the keys and values with ``valid_from``, ``valid_to`` (the next period's start, or
    null) and ``row_count``. Periods are built per block first. Only a block's first and last
    period can extend into another block, so only those are compared across the whole key.
    """
    row_periods = df.select(
        *keys,
        *values,
        block.alias("_block"),
        F.col(time_col).alias("valid_from"),
        F.lit(None).cast(df.schema[time_col].dataType).alias("valid_to"),
        F.lit(1).alias("row_count"),
    )
    block_periods = _merge_periods(row_periods, [*keys, "_block"], values)
    is_interior = (F.col("_period") > 1) & F.col("valid_to").isNotNull()
    regrouped = block_periods.withColumn("_block", F.when(is_interior, F.col("_block")))
    return _merge_periods(regrouped, [*keys, "_block"], values).drop(
        "_block", "_period"
    )


def _merge_periods(
    periods: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Close each open period at the start of the next, merging the two if their values match."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    state = F.struct(*values)
    is_continuation = state.eqNullSafe(
        F.lag(F.when(F.col("valid_to").isNull(), state)).over(window)
    )
    return (
        periods.withColumns(
            {
                "_starts": (~is_continuation).cast("long"),
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn("_period", F.sum("_starts").over(window))
        .groupBy(*keys, "_period")
        .agg(
            *(F.first(name).alias(name) for name in values),
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("row_count").alias("row_count"),
        )
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
