"""Column expressions for serializing JSON and decoding double-encoded payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def json_object(*fields: Column | str) -> Column:
    """Serialize fields in order as compact JSON, omitting nulls. Timestamps are UTC, to the ms."""
    return F.to_json(F.struct(*fields), _WRITE_OPTIONS)


def strip_backslashes(text: Column) -> Column:
    """Remove all backslashes."""
    return F.replace(text, F.lit("\\"))


def strip_outer_quotes(text: Column) -> Column:
    """Remove at most one leading and one trailing double quote."""
    prefix_len = text.startswith('"').cast("int")
    suffix_len = text.endswith('"').cast("int")
    unquoted = text.substr(prefix_len + 1, F.length(text) - prefix_len - suffix_len)
    return F.when(prefix_len + suffix_len > 0, unquoted).otherwise(text)


def unwrap_by_stripping(text: Column) -> Column:
    """Undo double encoding by stripping backslashes and outer quotes.

    The summaries are defined in terms of this rule. It corrupts real escape sequences: a tab
    becomes ``t``, and a quote inside a value makes the message malformed.
    """
    return strip_outer_quotes(strip_backslashes(text))


def unwrap_exactly(text: Column) -> Column:
    """Decode a JSON string literal, returning null if malformed. Other text is unchanged."""
    return F.when(text.startswith('"'), F.get_json_object(text, "$")).otherwise(text)


def is_json_object(text: Column) -> Column:
    """Check that the text is a valid JSON object, using the same parser that reads its fields."""
    parsed = F.from_json(text, "broken string", {"columnNameOfCorruptRecord": "broken"})
    return parsed.isNotNull() & parsed["broken"].isNull()
