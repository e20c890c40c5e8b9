"""Landing CSV files archived as a table of ``file_id``, ``line_no`` and ``line_text``.

Unlike the raw files, the archive exposes arrival order and the position of malformed records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeflume.functions.rows import partition_row_index
from lakeflume.functions.text import is_blank
from lakeflume.operators.cleaning import cast_to_schema, flatten
from lakeflume.operators.joins import lookup_join
from lakeflume.operators.merging import latest_per_key
from lakeflume.schemas import LINE_POSITION
from lakeflume.scratch import materialize
from lakeflume.sources.csv_files import (
    BACKSLASH_ESCAPED,
    resolve_landing_path,
    build_parser_schema,
)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.filter(_is_data_line())


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into typed records using the same permissive rules as the CSV file reader."""
    return _parse_records_with_position(lines, schema).select(*schema.names)


def get_latest_records(lines: DataFrame, schema: StructType, key_col: str) -> DataFrame:
    """Return the latest record for each non-null key, by arrival order."""
    keyed_df = _parse_records_with_position(lines, schema).filter(
        F.col(key_col).isNotNull()
    )
    return latest_per_key(keyed_df, [key_col], LINE_POSITION).select(*schema.names)


def landed_lines(spark: SparkSession, landing_dir: str, table_name: str) -> DataFrame:
    """Read the lines of a table's files from a landing directory."""
    return read_lines(spark, resolve_landing_path(spark, landing_dir, table_name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a file or directory. File IDs start at 1, in arrival order.

    Large files are read in parallel blocks. Only one row per block is sorted to determine each
    block's starting line number.
    """
    file_metadata = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.struct(file_metadata.alias("file"), "_metadata.file_block_start").alias(
            "block"
        ),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(lines, "landed-lines")
    file_window = Window.partitionBy("block.file").orderBy("block")
    preceding_line_count = F.sum("lines").over(file_window) - F.col("lines")
    block_offsets = (
        lines.groupBy("block")
        .agg(F.min("row").alias("first_row"), F.count("*").alias("lines"))
        .select(
            "block",
            F.dense_rank()
            .over(Window.orderBy("block.file"))
            .cast("long")
            .alias("file_id"),
            (preceding_line_count - F.col("first_row") + 1).alias("shift"),
        )
    )
    return lookup_join(
        lines, materialize(block_offsets, "landed-blocks"), ["block"]
    ).select("file_id", (F.col("row") + F.col("shift")).alias("line_no"), "line_text")


def write_landing_files(lines: DataFrame, schema: StructType, output_dir: str) -> None:
    """Append lines to a landing directory as CSV files, preserving each record verbatim.

    Each task writes its partition with its own header, so archived files of any size are written
    in parallel without a shuffle. The archived headers become blank lines.
    """
    header = F.when(partition_row_index() == 0, ",".join(schema.names))
    text_df = lines.select(
        F.concat_ws("\n", header, F.when(_is_data_line(), F.col("line_text")))
    )
    text_df.write.mode("append").option("maxRecordsPerFile", 0).text(output_dir)


def _is_data_line() -> Column:
    return F.col("line_no") > 1


def _parse_records_with_position(lines: DataFrame, schema: StructType) -> DataFrame:
    non_blank_lines = drop_headers(lines).filter(~is_blank(F.col("line_text")))
    fields = F.from_csv(
        "line_text", build_parser_schema(schema).toDDL(), dict(BACKSLASH_ESCAPED)
    )
    return cast_to_schema(flatten(non_blank_lines, fields).drop("line_text"), schema)
