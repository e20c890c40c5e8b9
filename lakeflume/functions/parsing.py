"""Safe casts: values that cannot be converted become null, regardless of ANSI mode.

Strings are validated against a regex before casting. This defines the accepted formats and
avoids the exception that Spark raises internally for every value that fails a cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    NumericType,
    TimestampType,
)

_WHOLE_NUMBER = r"[+-]?\d+"
_NUMBER = r"\s*(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|[+-]?inf(?:inity)?))\s*"
_BOOLEAN = r"(?i:true|false)"
_DATE = r"\d{4}-\d\d-\d\d"
_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

_TYPE_PATTERNS = (
    (IntegralType, _WHOLE_NUMBER),
    (FractionalType, _NUMBER),
    (BooleanType, _BOOLEAN),
    (DateType, _DATE),
)


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire string matches the regular expression."""
    return text.rlike(rf"^(?:{pattern})\z")


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``. Timestamps without a time zone are treated as UTC."""
    if isinstance(data_type, TimestampType):
        with_timezone = F.when(matches(text, _TIME + _ZONE), text)
        return with_timezone.when(
            matches(text, _TIME), F.concat(text, F.lit("Z"))
        ).try_cast(data_type)
    for base_type, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, base_type):
            return F.when(matches(text, pattern), text.try_cast(data_type))
    return text.try_cast(data_type)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast to ``target_type``. Non-integer values become null when cast to an integral type."""
    if source_type == target_type:
        return value
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(value % 1 == 0, value.try_cast(target_type))
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return value.try_cast(target_type)
    return parse(value.cast("string"), target_type)


def to_number(text: Column) -> Column:
    """Parse a double, including ``NaN`` and infinity. ``70-75`` and ``180 cm`` return null."""
    return parse(text, DoubleType())


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)
