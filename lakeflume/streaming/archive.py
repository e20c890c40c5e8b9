"""Stateless streaming jobs that persist individual result messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflume import scratch
from lakeflume.operators.cleaning import drop_null_rows
from lakeflume.operators.codec import decode_messages
from lakeflume.operators.joins import lookup_join
from lakeflume.plans.athletes import filter_measured_athletes
from lakeflume.plans.messages import decode_results_strict
from lakeflume.schemas import (
    VALIDATED_RESULT_SCHEMA,
    LEDGER_SCHEMA,
    RESULT_WITH_POSITION_SCHEMA,
    MEASURES,
    MESSAGE_POSITION,
)
from lakeflume.sources.parquet import MicroBatchTable, ParquetTable
from lakeflume.streaming.feed import ResultFeed
from lakeflume.streaming.runner import fan_out, start_append_stream, start_foreach_batch

_RESULT_COLUMNS = RESULT_WITH_POSITION_SCHEMA.names


def start_archive(feed: ResultFeed, archive_table: ParquetTable) -> StreamingQuery:
    """Append decoded messages to a typed table. Malformed messages are kept with null fields."""
    return start_append_stream(feed.results(), archive_table, feed.settings)


def open_ledger_table(spark: SparkSession, path: str) -> MicroBatchTable:
    """Return the sink table for ``start_ledger``."""
    return MicroBatchTable(spark, path, LEDGER_SCHEMA)


def start_ledger(feed: ResultFeed, ledger_table: MicroBatchTable) -> StreamingQuery:
    """Record each message's position, timestamp, key and micro-batch number (``batch_no``)."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_table.write_batch(
            batch_df.withColumn("batch_no", F.lit(batch_id + 1).cast("long")), batch_id
        )

    messages = decode_messages(feed.messages()).drop("msg_value")
    return start_foreach_batch(messages, process_batch, "append", feed.settings)


def start_enrichment(
    feed: ResultFeed, athletes: DataFrame, table: ParquetTable
) -> StreamingQuery:
    """Inner join messages to all matching athlete rows with measurements and append the result."""
    athlete_cols = ["sex", "country_noc", *MEASURES]
    measured_athletes = filter_measured_athletes(athletes).select(
        "athlete_id", *athlete_cols
    )
    enriched_df = feed.join(feed.results().select(*_RESULT_COLUMNS), measured_athletes)
    return start_append_stream(
        enriched_df.select(*_RESULT_COLUMNS, *athlete_cols), table, feed.settings
    )


def open_validation_table(spark: SparkSession, path: str) -> MicroBatchTable:
    """Return a sink table for the valid or quarantined output of ``start_validation``."""
    return MicroBatchTable(spark, path, VALIDATED_RESULT_SCHEMA)


def start_validation(
    feed: ResultFeed, valid_table: MicroBatchTable, quarantine_table: MicroBatchTable
) -> StreamingQuery:
    """Decode messages with escapes preserved, and quarantine invalid ones with their raw bytes."""
    is_valid = F.col("status") == "ok"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fan_out(
            batch_df,
            lambda df: valid_table.write_batch(df.filter(is_valid), batch_id),
            lambda df: quarantine_table.write_batch(df.filter(~is_valid), batch_id),
        )

    decoded_df = decode_results_strict(feed.messages())
    output_df = decoded_df.withColumn(
        "msg_value", F.when(~is_valid, F.col("msg_value"))
    )
    return start_foreach_batch(output_df, process_batch, "append", feed.settings)


def open_retry_table(spark: SparkSession, path: str) -> MicroBatchTable:
    """Return the table written by ``start_unmatched_capture`` and drained by ``retry_parked``."""
    return MicroBatchTable(spark, path, RESULT_WITH_POSITION_SCHEMA)


def start_unmatched_capture(
    feed: ResultFeed, athletes: DataFrame, retry_table: MicroBatchTable
) -> StreamingQuery:
    """Write messages whose non-null ``athlete_id`` is not in ``athletes`` to the retry table."""
    keyed_df = drop_null_rows(feed.results(), ["athlete_id"]).select(*_RESULT_COLUMNS)
    unmatched_df = feed.join(
        keyed_df, athletes.select("athlete_id").distinct(), "left_anti"
    )
    return start_foreach_batch(
        unmatched_df, retry_table.write_batch, "append", feed.settings
    )


def retry_parked(
    retry_table: MicroBatchTable, new_athletes: DataFrame, recovered_table: ParquetTable
) -> None:
    """Move messages that match ``new_athletes`` from ``retry_table`` to ``recovered_table``.

    ``new_athletes`` must have one row per athlete. Run this only while the capture stream is
    stopped. An interrupted run can be retried without creating duplicates.
    """
    lookup_df = new_athletes.select(
        "athlete_id", "sex", "country_noc", F.lit(True).alias("arrived")
    )
    lookup_df = scratch.materialize(lookup_df, "newcomers")
    pending_df = retry_table.stored.recover().read()
    with scratch.staged(
        lookup_join(pending_df, lookup_df, ["athlete_id"], "left"), "retry"
    ) as joined_df:
        matched_df = joined_df.filter("arrived").select(
            *_RESULT_COLUMNS, "sex", "country_noc"
        )
        if recovered_table.exists():
            matched_df = matched_df.join(
                recovered_table.read(), list(MESSAGE_POSITION), "left_anti"
            )
        recovered_table.append(matched_df)
        retry_table.stored.rewrite(
            joined_df.filter(F.col("arrived").isNull()).select(*pending_df.columns)
        )
