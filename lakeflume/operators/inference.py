"""Type inference: find the narrowest type that fits all values of a string column."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
)

from lakeflume.functions.parsing import parse
from lakeflume.functions.text import column
from lakeflume.operators.cleaning import cells

INFERENCE_SAMPLE_ROWS = 200

# Candidate types, narrowest first. Bit i of a mask is set if a value of this type is also
# valid for type i; for example, an int is valid for the first three types and the last.
_TYPE_MASKS = {
    IntegerType(): 0b100111,
    LongType(): 0b100110,
    DoubleType(): 0b100100,
    BooleanType(): 0b101000,
    DateType(): 0b110000,
    StringType(): 0b100000,
}
_TYPES_BY_NAME = {data_type.simpleString(): data_type for data_type in _TYPE_MASKS}


def infer_types(df: DataFrame, sample_size: int = INFERENCE_SAMPLE_ROWS) -> DataFrame:
    """Return one row per column: ``column_name``, 1-based ``column_no`` and ``inferred_type``.

    All rows are considered, and empty columns default to string. Trying every type on every value
    is slow, so types are inferred from a sample and only rows that fail to parse are fully checked.
    """
    sample_types = _infer_sample_types(df.limit(sample_size))
    unresolved = [name for name in df.columns if sample_types.get(name) != StringType()]

    def mismatched_value(name: str) -> Column:
        text = column(name)
        return (
            F.when(parse(text, sample_types[name]).isNull(), text)
            if name in sample_types
            else text
        )

    def sample_mask(name: str) -> Column:
        mask = F.lit(_TYPE_MASKS.get(sample_types.get(name))).cast("int")
        return F.struct(F.lit(name).alias("column_name"), mask.alias("mask"))

    one_row = df.sparkSession.range(1, numPartitions=1)
    masks = one_row.select(F.inline(F.array(*map(sample_mask, df.columns))))
    if unresolved:
        has_mismatch = reduce(
            or_, (mismatched_value(name).isNotNull() for name in unresolved)
        )
        masks = masks.union(
            _compute_type_masks(
                df.filter(has_mismatch).select(*map(column, unresolved))
            )
        )
    column_no = F.array_position(F.lit(df.columns), F.col("column_name")).cast("int")
    return _select_narrowest_types(masks).select(
        "column_name",
        column_no.alias("column_no"),
        F.coalesce("type_name", F.lit("string")).alias("inferred_type"),
    )


def infer_schema(df: DataFrame) -> list[StructField]:
    """Return a ``StructField`` with the inferred type for each column."""
    types = {
        row.column_name: _TYPES_BY_NAME[row.inferred_type]
        for row in infer_types(df).collect()
    }
    return [StructField(name, types[name]) for name in df.columns]


def _infer_sample_types(sample: DataFrame) -> dict[str, DataType]:
    """Return the narrowest type of each column that has a value in the sample."""
    inferred = _select_narrowest_types(_compute_type_masks(sample)).collect()
    return {
        name: _TYPES_BY_NAME[type_name] for name, type_name in inferred if type_name
    }


def _compute_type_masks(df: DataFrame) -> DataFrame:
    text = F.col("text")
    masks = (
        F.when(parse(text, data_type).isNotNull(), mask)
        for data_type, mask in _TYPE_MASKS.items()
    )
    return cells(df).select("column_name", F.coalesce(*masks).alias("mask"))


def _select_narrowest_types(masks: DataFrame) -> DataFrame:
    common_mask = F.bit_and("mask")
    names = (
        F.when(F.bit_get(common_mask, F.lit(bit)) == 1, name)
        for bit, name in enumerate(_TYPES_BY_NAME)
    )
    return masks.groupBy("column_name").agg(F.coalesce(*names).alias("type_name"))
