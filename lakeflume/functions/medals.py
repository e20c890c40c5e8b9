"""Medal values as they appear after text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MEDALS = ("gold", "silver", "bronze")


def won_medal() -> Column:
    """Check that the normalized ``medal`` is in ``MEDALS``. False for null, ``''`` and ``na``."""
    return F.coalesce(F.col("medal").isin(*MEDALS), F.lit(False))
