"""Common interface for data lake and database tables."""

import math
from typing import Protocol

from pyspark.sql import DataFrame

ROWS_PER_WRITER = 500_000


class Table(Protocol):
    """A table that supports reads and appends."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""


def get_writer_count(row_count: int) -> int:
    """Return the number of write tasks for ``row_count`` rows. Each opens a file or connection.

    Stateful streams need this because Spark does not coalesce their small partitions.
    """
    return max(1, math.ceil(row_count / ROWS_PER_WRITER))
