"""Temporary lake, topics and tables for a single query run."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from lakeflume import scratch
from lakeflume.sources.dataset import RESULT_TOPIC, Dataset
from lakeflume.sources.parquet import HistoryTable, Lake, ParquetTable
from lakeflume.sources.topics import FileTopic, Topic
from lakeflume.streaming.feed import ResultFeed
from lakeflume.streaming.runner import StreamSettings

# Default timestamp at which to split the messages when replaying a topic in two phases.
CUTOVER = datetime(2025, 3, 10, tzinfo=UTC)


class Workspace:
    """An input dataset and a new scratch folder for output.

    ``max_messages`` limits the micro-batch size of the streams that run in this workspace.
    """

    def __init__(
        self,
        spark: SparkSession,
        sf_dir: str,
        label: str,
        max_messages: int | None = None,
    ) -> None:
        self.spark = spark
        self.data = Dataset(spark, sf_dir)
        self.folder = scratch.create_scratch_folder(spark, label)
        self.lake = Lake.at(spark, self.folder)
        self.settings = StreamSettings(self.path("checkpoint"), max_messages)

    def path(self, name: str) -> str:
        """Return a path in the scratch folder."""
        return f"{self.folder}/{name}"

    def empty_folder(self, name: str) -> str:
        """Like ``path``, but create the folder if missing so it can be read before any write."""
        scratch.ensure_folder(self.spark, self.path(name))
        return self.path(name)

    def table(self, name: str) -> ParquetTable:
        """Return a Parquet table in the scratch folder."""
        return ParquetTable(self.spark, self.path(name))

    def history(self, name: str) -> HistoryTable:
        """Return a snapshot history table in the scratch folder."""
        return HistoryTable(self.spark, self.path(name))

    def topic(self, name: str) -> FileTopic:
        """Return an output topic in the scratch folder."""
        return FileTopic(self.spark, self.path(name))

    def inbox(self) -> FileTopic:
        """Return an initially empty input topic in the scratch folder."""
        return FileTopic(
            self.spark, self.empty_folder("inbox"), self.settings.max_messages
        )

    def feed(
        self, topic: Topic | None = None, until_stopped: bool = False
    ) -> ResultFeed:
        """Return a checkpointed feed from ``topic``, defaulting to the dataset's result topic."""
        settings = replace(self.settings, until_stopped=until_stopped)
        return ResultFeed(topic or self.data.topic(RESULT_TOPIC), settings)
