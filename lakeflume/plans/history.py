"""History of the running averages, reconstructed from stored topic messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeflume.functions.times import utc_date, utc_day_number
from lakeflume.operators.means import mean_columns, merge_totals, total_column_names
from lakeflume.operators.merging import latest_per_key
from lakeflume.operators.ordered import build_validity_periods
from lakeflume.plans.athletes import filter_measured_athletes
from lakeflume.plans.messages import decode_results, decode_summaries
from lakeflume.plans.summaries import pair_totals
from lakeflume.schemas import (
    GROUP_KEYS,
    MEASURES,
    MESSAGE_POSITION,
    SUMMARY_PAYLOAD_SCHEMA,
)


def compute_daily_running_means(
    athletes: DataFrame, result_messages: DataFrame
) -> DataFrame:
    """Compute each group's running means as of the end of every UTC day on which it changed.

    Pairs are pre-aggregated by day, so the window sum processes one row per group and day.
    """
    results = decode_results(result_messages).withColumn(
        "msg_day", utc_date("msg_time")
    )
    pairs = pair_totals(
        filter_measured_athletes(athletes),
        results,
        ["msg_day", "sport", "medal"],
        ["sex", "country_noc"],
    )
    cumulative_window = Window.partitionBy(*GROUP_KEYS).orderBy("msg_day")
    return (
        merge_totals(pairs, ["msg_day", *GROUP_KEYS], MEASURES)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in total_column_names(MEASURES)
            }
        )
        .select("msg_day", *GROUP_KEYS, "pair_count", *mean_columns(MEASURES))
    )


def build_summary_validity_periods(summary_messages: DataFrame) -> DataFrame:
    """Return one row per period in which a group's published averages were unchanged.

    If a snapshot has several messages for a group, the latest by topic position is used.
    """
    avg_columns = ["avg_height", "avg_weight"]
    summaries = decode_summaries(summary_messages).select(
        *SUMMARY_PAYLOAD_SCHEMA.names, *MESSAGE_POSITION
    )
    snapshots = latest_per_key(summaries, [*GROUP_KEYS, "timestamp"], MESSAGE_POSITION)
    day = utc_day_number("timestamp")
    return build_validity_periods(
        snapshots, GROUP_KEYS, "timestamp", day, avg_columns
    ).select(
        *GROUP_KEYS,
        "valid_from",
        "valid_to",
        *avg_columns,
        F.col("row_count").alias("snapshot_count")
    )
