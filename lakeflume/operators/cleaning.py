"""DataFrame cleaning, type casting and reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from lakeflume.functions.parsing import convert
from lakeflume.functions.text import clean_text, column, digest


def get_text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def normalize_text(df: DataFrame) -> DataFrame:
    """Lowercase and trim every string column, preserving column names, order and other columns."""
    return df.withColumns(
        {name: clean_text(column(name)) for name in get_text_columns(df)}
    )


def deduplicate(df: DataFrame, discard: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate rows, comparing all columns with null-safe equality.

    The string columns in ``discard`` are compared but dropped from the result. They are hashed
    first to avoid shuffling long values.
    """
    digests = {name: digest(column(name)) for name in discard}
    return df.withColumns(digests).distinct().drop(*discard)


def refine(df: DataFrame, discard: Sequence[str] = ()) -> DataFrame:
    """Transform bronze rows to silver by normalizing text and then deduplicating."""
    return deduplicate(normalize_text(df), discard)


def cast_to_schema(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Cast columns to the types in ``fields``, keeping column order. Invalid values become null."""
    current_types = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            field.name: convert(
                column(field.name), current_types[field.name], field.dataType
            )
            for field in fields
            if current_types[field.name] != field.dataType
        }
    )


def to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string or numeric columns to double. Non-numeric strings become null."""
    return cast_to_schema(df, [StructField(name, DoubleType()) for name in columns])


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN."""
    return df.filter(reduce(and_, (column(name).isNotNull() for name in columns)))


def flatten(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns; a null struct gives nulls.

    The struct is expanded with a single-row generator. Otherwise the optimizer inlines its
    expression into every filter on a field, and the same JSON or CSV string is parsed repeatedly.
    """
    return df.select("*", F.inline(F.array(struct)))


def cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its ``column_name`` and its string value in ``text``."""
    string_df = df.select(*(column(name).cast("string") for name in df.columns))
    return string_df.unpivot([], None, "column_name", "text")


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each one's key in ``label_col``."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
