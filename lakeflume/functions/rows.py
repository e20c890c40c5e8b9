"""Column expressions for a row's position within its partition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id stores the row index within the partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def partition_row_index() -> Column:
    """Return the zero-based row index within each partition.

    Only safe immediately before a write. Never use it as a shuffle key.
    """
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
