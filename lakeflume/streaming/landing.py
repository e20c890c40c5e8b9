"""Incremental ingestion of landing CSV files into the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeflume.operators.cleaning import normalize_text
from lakeflume.plans.silver import SilverResults
from lakeflume.schemas import RESULT_SCHEMA
from lakeflume.scratch import cached
from lakeflume.sources.csv_files import stream_csv
from lakeflume.streaming.runner import StreamSettings, start_foreach_batch


def start_silver_ingestion(
    landing_dir: str,
    silver: SilverResults,
    settings: StreamSettings,
    max_files: int | None = None,
) -> StreamingQuery:
    """Clean the results in each new landing file and append those not already in silver.

    The checkpoint tracks processed files. Rows are deduplicated against the matching years of the
    silver table rather than against a copy in streaming state. This accounts for rows written by
    other jobs and makes micro-batch retries idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            silver.append(silver.unseen(batch_df))

    results = normalize_text(
        stream_csv(silver.stored.spark, landing_dir, RESULT_SCHEMA, max_files)
    )
    return start_foreach_batch(results, process_batch, "append", settings)
