"""Averages over event-time windows. Windows are aligned to UTC."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflume.functions.times import utc_date, utc_day_number
from lakeflume.operators.means import mean_columns, merge_totals
from lakeflume.plans.messages import decode_results
from lakeflume.schemas import GROUP_KEYS, MEASURES
from lakeflume.sources.parquet import KeyedTable, ParquetTable
from lakeflume.streaming.feed import ResultFeed
from lakeflume.streaming.runner import start_append_stream, start_upsert_stream

GRACE_PERIOD = timedelta(hours=6)


def open_sliding_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the target table for ``start_sliding_summary``."""
    return KeyedTable(
        spark, path, ["window_start", "sport", "sex"], utc_day_number("window_start")
    )


def start_sliding_summary(
    feed: ResultFeed,
    athletes_df: DataFrame,
    table: KeyedTable,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Upsert sliding-window means per sport and sex. Late messages still update their windows."""
    pairs_df = feed.pairs(feed.results(), athletes_df, ["sex"])
    totals_df = merge_totals(
        pairs_df, [F.window("msg_time", length, slide), "sport", "sex"], MEASURES
    )
    means_df = totals_df.select(
        F.col("window.start").alias("window_start"),
        "sport",
        "sex",
        "pair_count",
        *mean_columns(MEASURES),
    )
    return start_upsert_stream(means_df, table, feed.settings)


def start_daily_summary(
    feed: ResultFeed,
    athletes_df: DataFrame,
    table: ParquetTable,
    grace_period: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Append each day's means per group once, when its window closes, and evict its state.

    A window closes when the watermark (the latest event time minus ``grace_period``) reaches its
    end. Messages that arrive for it afterwards are dropped, so the state only holds open windows.
    """
    messages_df = feed.messages().withWatermark(
        "msg_time", f"{grace_period.total_seconds():.0f} seconds"
    )
    results_df = decode_results(messages_df)
    daily_window = F.window("msg_time", "1 day")
    totals_df = merge_totals(
        feed.pairs(results_df, athletes_df), [daily_window, *GROUP_KEYS], MEASURES
    )
    means_df = totals_df.select(
        utc_date("window.start").alias("msg_day"),
        *GROUP_KEYS,
        "pair_count",
        *mean_columns(MEASURES),
    )
    return start_append_stream(means_df, table, feed.settings)
