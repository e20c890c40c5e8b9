"""Streaming query setup: checkpoints, triggers, state store config and multi-sink writes."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeflume.plans.messages import publish_summary
from lakeflume.scratch import cached
from lakeflume.sources.parquet import KeyedTable, ParquetTable
from lakeflume.sources.tables import Table, get_writer_count
from lakeflume.sources.topics import Topic

_log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the changelog on each commit; full snapshots are uploaded in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamResources:
    """Resources owned by a running query: upstream feeder queries and cached DataFrames."""

    feeders: list[StreamingQuery] = field(default_factory=list)
    caches: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Stop the feeder queries and unpersist the cached DataFrames."""
        while self.feeders:
            self.feeders.pop().stop()
        while self.caches:
            self.caches.pop().unpersist()


class ManagedQuery(StreamingQuery):
    """A streaming query that propagates feeder failures and releases resources on termination."""

    def __init__(self, query: StreamingQuery, resources: StreamResources) -> None:
        super().__init__(query._jsq)
        self._supports = resources

    def processAllAvailable(self) -> None:
        for feeder in self._supports.feeders:
            feeder.processAllAvailable()
        super().processAllAvailable()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            while timeout is None and not super().awaitTermination(1):
                if errors := [
                    error for f in self._supports.feeders if (error := f.exception())
                ]:
                    self.stop()
                    raise errors[0]
            return super().awaitTermination(timeout)
        finally:
            if not self.isActive:
                self._supports.release()

    def stop(self) -> None:
        super().stop()
        self._supports.release()


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    Attributes:
        checkpoint: Shared checkpoint directory for the job's offsets and state.
        max_messages: Maximum number of messages per micro-batch. Unlimited by default.
        until_stopped: Keep waiting for new input. By default the job terminates once it has
            processed all data that was available at startup.
        cache_athletes: Read the athletes from the database once instead of in every micro-batch.
            Updates are then only visible after a restart, as is always the case for file sources.
        hot_athletes: Athlete IDs that may skew the stream, in addition to the placeholder IDs.
    """

    checkpoint: str
    max_messages: int | None = None
    until_stopped: bool = False
    cache_athletes: bool = False
    hot_athletes: Sequence[int] = ()
    supports: StreamResources = field(
        default_factory=StreamResources, init=False, repr=False, compare=False
    )

    @property
    def has_many_batches(self) -> bool:
        """Whether a single run may process more than one micro-batch."""
        return self.until_stopped or self.max_messages is not None


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    settings: StreamSettings,
    large_state: bool = False,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A failure may replay a batch.

    Set ``large_state`` if the state grows with the number of messages. State is then stored in
    RocksDB on executor disks instead of on the heap, unless the session sets its own provider.
    """

    def process_and_log(batch_df: DataFrame, batch_id: int) -> None:
        start = time.monotonic()
        process_batch(batch_df, batch_id)
        _log.info(
            "Delivered micro-batch %d in %.1f s", batch_id, time.monotonic() - start
        )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_and_log)
    return _start_query(stream_df.sparkSession, writer, settings, large_state)


def start_append_stream(
    stream_df: DataFrame, table: ParquetTable, settings: StreamSettings
) -> StreamingQuery:
    """Append each row to a table exactly once. The query must be the table's only writer."""
    table.schema = stream_df.schema
    writer = stream_df.writeStream.format("parquet").option("path", table.path)
    return _start_query(
        stream_df.sparkSession, writer.partitionBy(*table.partition_by), settings, False
    )


def start_upsert_stream(
    agg_df: DataFrame,
    table: KeyedTable,
    settings: StreamSettings,
    large_state: bool = False,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting only the changed groups."""

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.upsert(updates_df)

    return start_foreach_batch(agg_df, upsert_batch, "update", settings, large_state)


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the ``with`` block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def fan_out(batch_df: DataFrame, *sinks: Callable[[DataFrame], None]) -> None:
    """Write a micro-batch to each sink in order, caching it to avoid recomputation."""
    with cached(batch_df):
        for sink in sinks:
            sink(batch_df)


def write_summary_to_sinks(summary_df: DataFrame, topic: Topic, table: Table) -> None:
    """Coalesce the summary based on row count, publish it to a topic, then append it to a table."""
    with cached(summary_df):
        coalesced_df = summary_df.coalesce(get_writer_count(summary_df.count()))
        publish_summary(coalesced_df, topic)
        table.append(coalesced_df)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: StreamSettings,
    large_state: bool,
) -> StreamingQuery:
    if not settings.until_stopped:
        writer = writer.trigger(availableNow=True)
    # AQE cannot repartition state, so default the shuffle partitions to the number of cores.
    defaults = {_SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
    if large_state:
        defaults |= _LARGE_STATE_CONFIG
    try:
        with _session_defaults(spark, defaults):
            query = writer.option("checkpointLocation", settings.checkpoint).start()
    except Exception:
        settings.supports.release()
        raise
    return ManagedQuery(query, settings.supports)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A query copies the session config at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
