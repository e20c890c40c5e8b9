"""Streaming monitors for the result topic: health, distinct athletes and per-key activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflume.functions.times import MICROS_PER_SECOND, micros_between, utc_day_number
from lakeflume.operators.cleaning import drop_null_rows
from lakeflume.operators.codec import decode_messages
from lakeflume.plans.athletes import build_athlete_lookup, build_join_outcome_counts
from lakeflume.plans.sizing import SKETCH_PRECISION
from lakeflume.sources.parquet import KeyedTable
from lakeflume.streaming.feed import ResultFeed
from lakeflume.streaming.runner import start_upsert_stream

SESSION_GAP_SECONDS = 30 * 60


def open_health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``start_health_monitor``."""
    return KeyedTable(spark, path, ["hour_start"], shards=1)


def start_health_monitor(
    feed: ResultFeed, athletes: DataFrame, table: KeyedTable
) -> StreamingQuery:
    """Count messages per UTC hour: those included in the averages, and the rest by reason."""
    hourly_counts = (
        feed.join(
            feed.results().select("msg_time", "athlete_id"),
            build_athlete_lookup(athletes),
            "left",
        )
        .groupBy(F.window("msg_time", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            *build_join_outcome_counts("usable_count"),
        )
    )
    return start_upsert_stream(hourly_counts, table, feed.settings)


def open_athlete_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``start_athlete_count_monitor``."""
    return KeyedTable(spark, path, ["sport", "medal"], shards=1)


def start_athlete_count_monitor(feed: ResultFeed, table: KeyedTable) -> StreamingQuery:
    """Estimate distinct athletes per sport and medal using bounded-size HyperLogLog sketches."""
    sketch = F.hll_sketch_agg("athlete_id", SKETCH_PRECISION)
    athlete_counts = (
        drop_null_rows(feed.results(), ["athlete_id"])
        .groupBy("sport", "medal")
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_estimate(sketch).alias("approx_athletes"),
        )
    )
    return start_upsert_stream(athlete_counts, table, feed.settings)


def open_activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by ``start_activity_monitor`` and read by ``bursts``."""
    return KeyedTable(
        spark, path, ["msg_key", "slot_start"], utc_day_number("slot_start")
    )


def start_activity_monitor(feed: ResultFeed, table: KeyedTable) -> StreamingQuery:
    """Track each contest's message count and first and last timestamps per 30-minute window.

    A session window would either need a watermark, which drops late data, or rewrite all sessions
    after every micro-batch. Tumbling windows avoid both and pre-aggregate hot keys before the
    shuffle.
    """
    window_start = F.window("msg_time", f"{SESSION_GAP_SECONDS} seconds")[
        "start"
    ].alias("slot_start")
    activity_df = (
        decode_messages(drop_null_rows(feed.messages(), ["msg_key"]))
        .groupBy("msg_key", window_start)
        .agg(
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
            F.count("*").alias("message_count"),
        )
    )
    return start_upsert_stream(activity_df, table, feed.settings, large_state=True)


def bursts(activity_df: DataFrame) -> DataFrame:
    """Merge each contest's activity windows into sessions separated by gaps of over 30 minutes.

    No window is long enough to contain such a gap, so the session boundaries are exact.
    """
    key_window = Window.partitionBy("msg_key").orderBy("first_time")
    gap_micros = micros_between(F.lag("last_time").over(key_window), "first_time")
    return (
        activity_df.withColumn(
            "after_pause", gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND
        )
        .withColumn("burst_no", F.count_if("after_pause").over(key_window))
        .groupBy("msg_key", "burst_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("burst_no")
    )
