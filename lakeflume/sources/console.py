"""DataFrame previews and console output."""

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows. Without a sort, Spark can stop the scan early."""
    return df.limit(num_rows)


def show(df: DataFrame, title: str, num_rows: int = PREVIEW_ROWS) -> None:
    """Print a title and up to ``num_rows`` rows without truncating values.

    Streams use this too, because Spark's console sink collects every row of a micro-batch.
    """
    print(title)
    df.show(num_rows, truncate=False)
