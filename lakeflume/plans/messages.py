"""Publish and decode messages for the result and summary topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume.functions.json_text import is_json_object, unwrap_exactly
from lakeflume.functions.text import is_blank
from lakeflume.operators.cleaning import drop_null_rows
from lakeflume.operators.codec import decode, encode
from lakeflume.schemas import RESULT_PAYLOAD_SCHEMA, SUMMARY_PAYLOAD_SCHEMA
from lakeflume.sources.tables import Table
from lakeflume.sources.topics import Topic

_MESSAGES_PER_CHUNK = 256


def publish_results(results: DataFrame, topic: Topic) -> None:
    """Publish each result as a JSON object of athlete, sport and medal, keyed by ``result_id``."""
    topic.publish(encode(results, "result_id", RESULT_PAYLOAD_SCHEMA.names))


def publish_missing_results(results: DataFrame, topic: Topic) -> None:
    """Publish the results missing from the topic, preserving duplicates as ``EXCEPT ALL`` does.

    Messages are compared by key and payload fields, with escapes preserved, so reruns are
    idempotent. Both sides share one aggregation, which combines hot keys before the shuffle.
    """
    fields = RESULT_PAYLOAD_SCHEMA.names
    missing_count = F.col("shortfall")
    published_results = decode(topic.read(), RESULT_PAYLOAD_SCHEMA, unwrap_exactly)
    missing_results = (
        results.select(
            F.col("result_id").cast("string"), *fields, F.lit(1).alias("balance")
        )
        .union(
            published_results.select(
                F.col("msg_key").cast("string"), *fields, F.lit(-1)
            )
        )
        .groupBy("result_id", *fields)
        .agg(F.sum("balance").alias("shortfall"))
        .filter(missing_count > 0)
    )
    # To avoid skew, split large counts into chunks and rebalance before exploding into messages.
    chunk_starts = F.sequence(F.lit(0), missing_count - 1, F.lit(_MESSAGES_PER_CHUNK))
    chunks = missing_results.withColumn("sent", F.explode(chunk_starts)).hint(
        "rebalance"
    )
    chunk_size = F.least(missing_count - F.col("sent"), F.lit(_MESSAGES_PER_CHUNK))
    publish_results(
        chunks.withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size))), topic
    )


def publish_summary(summary: DataFrame, topic: Topic) -> None:
    """Publish each summary row as an unkeyed JSON object containing all its columns."""
    topic.publish(encode(summary))


def decode_results(messages: DataFrame) -> DataFrame:
    """Decode result messages, casting the key to string and replacing the value with its fields."""
    decoded = decode(messages, RESULT_PAYLOAD_SCHEMA).drop("msg_value")
    return decoded.withColumn("msg_key", F.col("msg_key").cast("string"))


def decode_results_strict(messages: DataFrame) -> DataFrame:
    """Decode result messages, preserving escapes and raw bytes, and add a ``status`` column.

    The status is ``empty``, ``malformed`` (not a complete JSON object), ``no_athlete`` or ``ok``.
    Only messages without an athlete id are parsed a second time to classify the failure.
    """
    payload = F.col("msg_value").cast("string")
    status = (
        F.when(F.col("athlete_id").isNotNull(), "ok")
        .when(is_blank(payload), "empty")
        .when(is_json_object(unwrap_exactly(payload)), "no_athlete")
        .otherwise("malformed")
    )
    return decode(messages, RESULT_PAYLOAD_SCHEMA, unwrap_exactly).withColumn(
        "status", status
    )


def decode_summaries(messages: DataFrame) -> DataFrame:
    """Decode summary messages into typed columns, dropping those without a valid ``timestamp``."""
    return drop_null_rows(decode(messages, SUMMARY_PAYLOAD_SCHEMA), ["timestamp"])


def backfill_summary_table(messages: DataFrame, table: Table) -> None:
    """Append one row per parseable summary message to a table, leaving existing rows unchanged."""
    table.append(decode_summaries(messages).select(*SUMMARY_PAYLOAD_SCHEMA.names))
