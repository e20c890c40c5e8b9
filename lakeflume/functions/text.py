"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_text(text: Column | str) -> Column:
    """Lowercase and trim spaces. Tabs, line breaks and non-breaking spaces are preserved."""
    return F.trim(F.lower(text))


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only ASCII whitespace."""
    return text.isNull() | text.rlike(r"^\s*+\z")


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string for equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def fingerprint(*cols: Column) -> Column:
    """Return a 16-byte hash of the columns, cast to strings, for equality comparisons.

    Values are serialized as a JSON array so that null is distinct from any string and value
    boundaries are unambiguous. Two different arrays collide with probability 2 ** -128.
    """
    string_array = F.array(*(col.cast("string") for col in cols))
    return F.substring(digest(F.to_json(string_array)), 1, 16)
