"""The silver results table, shared by the batch job, deliveries, streaming and compaction."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeflume.operators.cleaning import (
    cast_to_schema,
    deduplicate,
    normalize_text,
    drop_null_rows,
)
from lakeflume.operators.joins import (
    null_safe_lookup_join,
    is_within_broadcast_threshold,
    lookup_join,
)
from lakeflume.operators.merging import find_new_rows
from lakeflume.operators.ordered import running_sums
from lakeflume.schemas import CONTEST_KEYS, RESULT_SCHEMA, RESULTS
from lakeflume.scratch import materialize
from lakeflume.sources.parquet import Layer, ParquetTable
from lakeflume.sources.tables import ROWS_PER_WRITER

YEAR_COLUMN = "edition_year"
# Running counts and lookups of a year's contests are bucketed into blocks of 2 ** 16 ids.
_BLOCK_BITS = 16


class SilverResults:
    """Cleaned, deduplicated results, partitioned by edition year and sorted by contest per file.

    Rows are written by the tasks that deduplicate them. This needs only one shuffle and spreads a
    large year across all tasks, but produces one file per task and year; ``compact`` merges them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.stored = ParquetTable(
            spark, path, RESULT_SCHEMA, partition_by=[YEAR_COLUMN]
        )

    @classmethod
    def of(cls, silver: Layer) -> SilverResults:
        """Return the results table in the given silver layer."""
        return cls(silver.spark, silver.path(RESULTS))

    def read(self) -> DataFrame:
        """Read the results for all years."""
        return self.stored.read()

    def load(self, results: DataFrame) -> None:
        """Clean and deduplicate raw results, then overwrite the whole table.

        Known columns are cast to their declared types so that later deliveries match the schema.
        """
        if YEAR_COLUMN not in results.columns:
            self.stored.partition_by = []
        known_fields = [
            field for field in RESULT_SCHEMA if field.name in results.columns
        ]
        self.stored.replace(
            _clean_and_deduplicate(cast_to_schema(results, known_fields))
        )

    def replace_years(self, results: DataFrame) -> None:
        """Overwrite the year partitions present in the raw results, skipping null years."""
        dated_df = drop_null_rows(cast_to_schema(results, RESULT_SCHEMA), [YEAR_COLUMN])
        self.stored.replace_partitions(_clean_and_deduplicate(dated_df))

    def unseen(self, delivery_df: DataFrame) -> DataFrame:
        """Return the distinct new rows of a cleaned delivery, reading only the years it covers."""
        if not self.stored.recover().exists():
            return delivery_df.distinct()
        years = [
            year for (year,) in delivery_df.select(YEAR_COLUMN).distinct().collect()
        ]
        year_filter = F.col(YEAR_COLUMN).isin(years) | (
            F.col(YEAR_COLUMN).isNull() & F.lit(None in years)
        )
        return find_new_rows(
            delivery_df, self.read().filter(year_filter), ["result_id"]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows returned by ``unseen``, rebalancing by year to avoid small files."""
        self.stored.append(_sort_by_contest(df.hint("rebalance", YEAR_COLUMN)))

    def compact(self, rows_per_file: int) -> None:
        """Rewrite each year as files of about ``rows_per_file`` rows, range-partitioned by contest.

        File boundaries depend only on the row count per contest. Each contest's rows are hashed
        across its range of positions in the year, so a skewed contest spans many files. Rows are
        shuffled once, unless there are too many ranges to broadcast. Each task sorts at most about
        ``ROWS_PER_WRITER`` rows, or one file if that is larger.
        """
        df = self.stored.recover().read()
        block = F.shiftright("result_id", _BLOCK_BITS)
        counts = df.groupBy(*CONTEST_KEYS).count()
        contests = running_sums(counts, [YEAR_COLUMN], ["result_id"], block, ["count"])
        ranges = _merge_contest_ranges(
            contests.withColumn("block", block), rows_per_file
        )
        ranges = materialize(ranges, "stretches")
        num_writers, file_offset = _plan_file_layout(ranges, rows_per_file)

        def repartition_by_writer(source_df: DataFrame) -> DataFrame:
            contest_id = F.col("result_id")
            in_range = contest_id.isNull() | contest_id.between(
                F.col("first"), F.col("last")
            )
            joined_df = null_safe_lookup_join(
                source_df.withColumn("block", block), ranges, [YEAR_COLUMN, "block"]
            )
            position = (
                F.col("count_so_far")
                - 1
                - F.pmod(F.xxhash64(*source_df.columns), F.col("count"))
            )
            writer_id = F.pmod(
                F.floor(position / rows_per_file) + file_offset, F.lit(num_writers)
            ).cast("int")
            repartitioned_df = joined_df.filter(in_range).repartitionById(
                num_writers, writer_id
            )
            return _sort_by_contest(repartitioned_df.select(*source_df.columns))

        self.stored.rewrite_partitions(df, repartition_by_writer)

    def read_with_file_numbers(self) -> DataFrame:
        """Read all rows and add ``file_no``, which numbers each year's files in contest order."""
        scan = self.stored.spark.read.schema(self.stored.schema).parquet(
            self.stored.path
        )
        df = scan.withColumn("file", F.col("_metadata.file_path"))
        # Null ids sort first. Min/max over a struct would handle that too, but would sort all rows.
        min_id = F.when(F.every(F.col("result_id").isNotNull()), F.min("result_id"))
        year_window = Window.partitionBy(YEAR_COLUMN).orderBy("first", "last", "file")
        files = (
            df.groupBy(YEAR_COLUMN, "file")
            .agg(min_id.alias("first"), F.max("result_id").alias("last"))
            .select("file", F.row_number().over(year_window).alias("file_no"))
        )
        numbered_df = lookup_join(df, materialize(files, "files"), ["file"])
        return numbered_df.select(*self.stored.schema.names, "file_no")


def _merge_contest_ranges(contests: DataFrame, rows_per_file: int) -> DataFrame:
    """Merge a block's contests that fit in the same file into one ``first`` to ``last`` id range.

    A contest that spans files keeps its own range, as does the null contest in its null block.
    The output has at most two rows per file, plus one per year and block.
    """
    first_file = F.floor((F.col("count_so_far") - F.col("count")) / rows_per_file)
    last_file = F.floor((F.col("count_so_far") - 1) / rows_per_file)
    return (
        contests.groupBy(
            YEAR_COLUMN,
            "block",
            first_file.alias("from_file"),
            last_file.alias("to_file"),
        )
        .agg(
            F.min("result_id").alias("first"),
            F.max("result_id").alias("last"),
            F.sum("count").alias("count"),
            F.max("count_so_far").alias("count_so_far"),
        )
        .drop("from_file", "to_file")
    )


def _plan_file_layout(ranges: DataFrame, rows_per_file: int) -> tuple[int, Column]:
    """Return the number of writer tasks and a column with the file offset of each row's year.

    Files are assigned to tasks round-robin. A task writes only one file per year, so there must be
    at least as many tasks as files in any year.
    """
    row_counts = ranges.groupBy(YEAR_COLUMN).sum("count").orderBy(YEAR_COLUMN).collect()
    file_counts = {
        year: math.ceil(row_count / rows_per_file) for year, row_count in row_counts
    }
    files_per_writer = max(ROWS_PER_WRITER // rows_per_file, 1)
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    num_writers = max(
        math.ceil(sum(file_counts.values()) / files_per_writer),
        parallelism,
        *file_counts.values(),
    )

    file_offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    file_offsets.pop(None, None)
    years, offsets = (
        F.lit(list(items)).cast("array<int>")
        for items in (file_offsets, file_offsets.values())
    )
    return num_writers, F.zeroifnull(
        F.map_from_arrays(years, offsets)[F.col(YEAR_COLUMN)]
    )


def _clean_and_deduplicate(results: DataFrame) -> DataFrame:
    """Normalize text and deduplicate. Small inputs are repartitioned to write one file per year."""
    cleaned_df = normalize_text(results)
    if YEAR_COLUMN in results.columns and is_within_broadcast_threshold(results):
        cleaned_df = cleaned_df.repartition(YEAR_COLUMN)
    return _sort_by_contest(deduplicate(cleaned_df))


def _sort_by_contest(df: DataFrame) -> DataFrame:
    sort_keys = [key for key in CONTEST_KEYS if key in df.columns]
    return df.sortWithinPartitions(*sort_keys) if sort_keys else df
