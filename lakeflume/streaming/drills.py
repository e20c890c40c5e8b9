"""Fault injection for verifying checkpoint recovery of a stream with two sinks."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from lakeflume.sources.tables import Table
from lakeflume.sources.topics import Topic
from lakeflume.streaming.feed import ResultFeed
from lakeflume.streaming.summary import start_live_summary


class FailingTable:
    """A table wrapper that fails every write after the first ``max_writes``."""

    def __init__(self, table: Table, max_writes: int) -> None:
        self.table = table
        self.writes_left = max_writes
        self.has_refused = False

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, df: DataFrame) -> None:
        if self.writes_left == 0:
            self.has_refused = True
            raise ConnectionError("rehearsed outage of the table")
        self.writes_left -= 1
        self.table.append(df)


def simulate_table_outage(
    feed: ResultFeed,
    athletes: DataFrame,
    topic: Topic,
    table: Table,
    after_snapshots: int = 0,
) -> None:
    """Fail the live summary with a snapshot in the topic but not the table, then restart it."""
    failing_table = FailingTable(table, after_snapshots)
    try:
        start_live_summary(feed, athletes, topic, failing_table).awaitTermination()
    except StreamingQueryException:
        if not failing_table.has_refused:
            raise
    start_live_summary(feed, athletes, topic, table).awaitTermination()
