"""JSON message serialization and deserialization for batch and streaming DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from lakeflume.functions.json_text import json_object, unwrap_by_stripping
from lakeflume.operators.cleaning import cast_to_schema, flatten


def encode(
    df: DataFrame, key_col: str | None = None, fields: Sequence[str] | None = None
) -> DataFrame:
    """Serialize each row to ``msg_key`` (``key_col`` as a string) and a JSON ``msg_value``.

    Without ``key_col`` the message key is null, and without ``fields`` all columns are included.
    """
    key_value = F.lit(None) if key_col is None else F.col(key_col)
    return df.select(
        key_value.cast("string").alias("msg_key"),
        json_object(*(fields or df.columns)).alias("msg_value"),
    )


def decode(
    messages: DataFrame,
    payload_schema: StructType,
    unwrap: Callable[[Column], Column] = unwrap_by_stripping,
) -> DataFrame:
    """Parse each message's JSON value and add the ``payload_schema`` fields as columns.

    No rows are dropped. A missing or mistyped field is null, as are all fields of a value that
    is not a complete JSON object. ``unwrap`` undoes double encoding.
    """
    # Read timestamps as strings first, or a bare number would be accepted as epoch seconds.
    raw_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.dataType == TimestampType()
                else field
            )
            for field in payload_schema
        ]
    )
    unwrapped = messages.withColumn("_json", unwrap(F.col("msg_value").cast("string")))
    return cast_to_schema(
        flatten(unwrapped, F.from_json("_json", raw_schema)).drop("_json"),
        payload_schema,
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the message key and value from bytes to UTF-8 strings."""
    return messages.withColumns(
        {c: F.col(c).cast("string") for c in ("msg_key", "msg_value")}
    )
