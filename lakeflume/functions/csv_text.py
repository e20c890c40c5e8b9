"""Column expressions for validating CSV lines with backslash-escaped quotes.

All regex quantifiers are possessive to avoid backtracking, regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeflume.functions.parsing import matches

_QUOTED = r'"(?:[^"\\]++|\\(?s:.))*+"'
_FIELD = rf'(?>{_QUOTED}|[^",]*+)'


def is_valid_csv_line(line: Column) -> Column:
    """Check that every quote encloses an entire field or is escaped inside a quoted field."""
    return matches(line, rf"{_FIELD}(?:,{_FIELD})*+")


def has_fields(line: Column, num_fields: int, index: int, pattern: str) -> Column:
    """Check that the line has ``num_fields`` well-formed fields, with ``pattern`` at ``index``."""
    return matches(
        line, ",".join(pattern if i == index else _FIELD for i in range(num_fields))
    )


def field_count(line: Column) -> Column:
    """Count the fields in a well-formed line, including empty ones."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return F.size(F.split(unquoted, ","))


def field_at(line: Column, index: int) -> Column:
    """Extract the field at zero-based ``index`` from a well-formed line, without outer quotes."""
    field = F.regexp_extract(line, rf"^(?:{_FIELD},){{{index}}}({_FIELD})", 1)
    return F.btrim(field, F.lit('"'))
