"""Permissive batch and streaming readers for landed CSV files, and CSV export.

Every file starts with a header, and blank lines are skipped. Empty and missing fields are null,
extra fields are dropped, and values that cannot be cast to their column's type become null.
"""

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from lakeflume import scratch
from lakeflume.operators.cleaning import cast_to_schema
from lakeflume.operators.inference import infer_schema

Dialect = Mapping[str, str]

# A line with more fields than this fails the whole job instead of being truncated.
_PARSER_LIMITS = {"maxColumns": "1000000"}
# One record per line, with quotes escaped as \". Large files are split across tasks.
BACKSLASH_ESCAPED: Dialect = {"escape": "\\", **_PARSER_LIMITS}
# Multiline records, with quotes escaped as "". Not splittable, so use many files for parallelism.
DOUBLED_QUOTES: Dialect = {"escape": '"', "multiLine": "true", **_PARSER_LIMITS}

_FILE_OPTIONS = {"header": "true", "recursiveFileLookup": "true"}


def resolve_landing_path(spark: SparkSession, landing_folder: str, table: str) -> str:
    """Return a table's landing path: ``<table>.csv`` if it exists, else the ``<table>`` folder."""
    single_file = f"{landing_folder}/{table}.csv"
    return (
        single_file
        if scratch.exists(spark, single_file)
        else f"{landing_folder}/{table}"
    )


def build_parser_schema(fields: Iterable[StructField]) -> StructType:
    """Build the read schema for Spark's CSV parser.

    The parser handles integers and booleans like ``cast_to_schema``, but faster. Its rules differ
    for other types (``70d`` parses as a number, ``nan`` does not), so those are read as strings.
    """
    native_types = IntegralType | BooleanType
    return StructType(
        [
            StructField(
                f.name,
                f.dataType if isinstance(f.dataType, native_types) else StringType(),
            )
            for f in fields
        ]
    )


def read_raw_csv(
    spark: SparkSession, path: str, dialect: Dialect = BACKSLASH_ESCAPED
) -> DataFrame:
    """Read a CSV file or folder as string columns, taking column names from the header."""
    try:
        raw_df = spark.read.options(**_FILE_OPTIONS, **dialect).csv(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"no CSV files have landed in {path}") from error
        raise
    if not raw_df.columns:
        raise FileNotFoundError(f"the CSV files in {path} are all empty")
    return raw_df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Iterable[StructField] = (),
    dialect: Dialect = BACKSLASH_ESCAPED,
) -> DataFrame:
    """Read typed CSV records. Column types not in ``schema`` are inferred in an extra pass."""
    raw_df = read_raw_csv(spark, path, dialect)
    fields_by_name = {field.name: field for field in schema}
    if missing := [name for name in fields_by_name if name not in raw_df.columns]:
        raise ValueError(f"the CSV files in {path} lack the declared columns {missing}")
    if len(fields_by_name) < len(raw_df.columns):
        fields_by_name |= {
            field.name: field for field in infer_schema(raw_df.drop(*fields_by_name))
        }
    fields = [fields_by_name[name] for name in raw_df.columns]
    reader = spark.read.schema(build_parser_schema(fields)).options(
        **_FILE_OPTIONS, **dialect
    )
    return cast_to_schema(reader.csv(path), fields)


def stream_csv(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream typed records from CSV files as they land, at most ``max_files`` files per trigger."""
    # By default, a file that is moved in with a week-old modification time would be skipped.
    reader = spark.readStream.schema(build_parser_schema(schema)).option(
        "maxFileAge", "36500d"
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return cast_to_schema(
        reader.options(**_FILE_OPTIONS, **BACKSLASH_ESCAPED).csv(folder), schema
    )


def write_csv(df: DataFrame, folder: str, dialect: Dialect = DOUBLED_QUOTES) -> None:
    """Write CSV to a new folder, one file per task, preserving leading and trailing whitespace."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    df.write.options(**whitespace_options, **dialect).csv(folder, header=True)
