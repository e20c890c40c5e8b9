"""A changelog of the live summary every five messages, with storage linear in the message count.

``start_live_summary`` with ``max_messages=5`` stores this history as full snapshots, at the cost of
one Spark job per five messages and one row per group per snapshot. The journal accepts
micro-batches of any size, splits them into steps of five offsets and records only the groups that
each step changes. Steps are ordered and timestamped by arrival time, and ``get_snapshot_as_of``
reconstructs the full summary at any point in time.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflume.operators.means import (
    mean_columns,
    merge_totals_exprs,
    total_column_names,
)
from lakeflume.operators.merging import latest_per_key
from lakeflume.operators.ordered import running_max, running_sums
from lakeflume.schemas import GROUP_KEYS, JOURNAL_SCHEMA, MEASURES
from lakeflume.scratch import cached
from lakeflume.sources.parquet import Layer
from lakeflume.sources.tables import Table
from lakeflume.sources.topics import Topic
from lakeflume.streaming.feed import ResultFeed
from lakeflume.streaming.runner import (
    write_summary_to_sinks,
    fan_out,
    start_foreach_batch,
)

STEP_MESSAGES = 5
# Snapshots are ordered by these columns.
SNAPSHOT_ID = ("timestamp", "msg_partition", "step_offset")
# Steps are sorted in blocks of 2 ** 16 offsets, and then in blocks of 2 ** 12 seconds.
_OFFSET_BLOCK_BITS, _TIME_BLOCK_BITS = 16, 12


def start_journal(
    feed: ResultFeed,
    athletes: DataFrame,
    topic: Topic,
    table: Table,
    messages_per_step: int = STEP_MESSAGES,
) -> StreamingQuery:
    """Write each group's running count and means to both sinks after every step that changes it.

    A step covers ``messages_per_step`` offsets of one partition, starting at ``step_offset``.
    Each micro-batch's closing totals are stored in the checkpoint directory. Writes alternate
    between two state tables so that a retried micro-batch can still read its opening totals.
    """
    total_cols = total_column_names(MEASURES)
    step_cols = SNAPSHOT_ID[1:]
    state_layer = Layer(athletes.sparkSession, f"{feed.settings.checkpoint}/carried")

    def write_entries(steps: DataFrame, batch_id: int) -> None:
        time_block = F.shiftright(F.unix_seconds("timestamp"), _TIME_BLOCK_BITS)
        entries = (
            running_sums(steps, GROUP_KEYS, SNAPSHOT_ID, time_block, total_cols)
            .filter(F.col("step_offset").isNotNull())
            .withColumns({name: F.col(f"{name}_so_far") for name in total_cols})
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .select("*", *mean_columns(MEASURES))
        )
        write_summary_to_sinks(entries.select(*JOURNAL_SCHEMA.names), topic, table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state, next_state = (
            state_layer.table(str(version % 2)) for version in (batch_id - 1, batch_id)
        )
        with cached(
            _aggregate_totals(batch_df, [*GROUP_KEYS, *step_cols], "msg_time")
        ) as step_totals:
            steps = _with_step_timestamp(step_totals)
            if batch_id > 0:
                steps = _prepend_opening_totals(previous_state.read(), steps)
            fan_out(
                steps,
                lambda df: write_entries(df, batch_id),
                lambda df: next_state.replace(
                    _aggregate_totals(df, GROUP_KEYS, "timestamp")
                ),
            )

    step_offset = F.col("msg_offset") - F.pmod("msg_offset", F.lit(messages_per_step))
    joined_df = feed.pairs(feed.results(), athletes).withColumn(
        "step_offset", step_offset
    )
    stream_df = joined_df.select(*GROUP_KEYS, *step_cols, *total_cols, "msg_time")
    return start_foreach_batch(stream_df, process_batch, "append", feed.settings)


def get_snapshot_as_of(journal: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest state of each group at or before ``as_of``."""
    latest_df = latest_per_key(
        journal.filter(F.col("timestamp") <= as_of), GROUP_KEYS, SNAPSHOT_ID
    )
    return latest_df.drop("batch_id", *SNAPSHOT_ID)


def _aggregate_totals(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *merge_totals_exprs(MEASURES), F.max(time_col).alias(time_col)
    )


def _with_step_timestamp(step_totals: DataFrame) -> DataFrame:
    """Timestamp each step with its partition's running maximum ``msg_time`` at the step's end."""
    order_by = ["step_offset", F.desc("msg_time")]
    offset_block = F.shiftright("step_offset", _OFFSET_BLOCK_BITS)
    timestamped_df = running_max(
        step_totals, ["msg_partition"], order_by, offset_block, "msg_time", "timestamp"
    )
    return timestamped_df.drop("msg_time")


def _prepend_opening_totals(opening_totals: DataFrame, steps: DataFrame) -> DataFrame:
    """Union the opening totals (null step columns) with the steps, clamped to later timestamps."""
    max_opening_millis = opening_totals.agg(F.unix_millis(F.max("timestamp"))).first()[
        0
    ]
    min_timestamp = F.timestamp_millis(F.lit(max_opening_millis).cast("long") + 1)
    clamped_steps = steps.withColumn(
        "timestamp", F.greatest("timestamp", min_timestamp)
    )
    return clamped_steps.unionByName(opening_totals, allowMissingColumns=True)
