"""Message topics backed by Kafka or a directory of Parquet files.

Both implementations read rows in ``MESSAGE_SCHEMA`` and publish ``msg_key`` and ``msg_value``.
"""

import math
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflume.functions.rows import partition_row_index
from lakeflume.schemas import MESSAGE_SCHEMA

_KAFKA_COLUMNS = ("partition", "offset", "timestamp", "key", "value")
_MESSAGES_PER_TASK = 5_000_000
_SAMPLE_WINDOW_MILLIS = 24 * 3600 * 1000
_MAX_SAMPLE_FILES = 64


class Topic(Protocol):
    """A log of messages."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    def glimpse(self) -> DataFrame:
        """Return a representative sample, at a cost independent of the topic's age."""

    def stream(self, max_messages: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with at most ``max_messages`` per micro-batch.

        Messages deleted before they are read are skipped without failing the stream.
        """

    def publish(self, messages: DataFrame) -> None:
        """Publish one message per row."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are connector options, such as ``kafka.security.protocol``, and override defaults.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self._read()

    def glimpse(self) -> DataFrame:
        """Read the topic's first day and the past 24 hours, where new and resumed streams start."""
        if (first_row := self.read().select(F.unix_millis("msg_time")).first()) is None:
            return self.read()
        first_day_end = (first_row[0] or 0) + _SAMPLE_WINDOW_MILLIS
        last_day_options = {
            "startingTimestamp": str(
                max(int(time.time() * 1000) - _SAMPLE_WINDOW_MILLIS, first_day_end)
            ),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return self._read(endingTimestamp=str(first_day_end)).union(
            self._read(**last_day_options)
        )

    def stream(self, max_messages: int | None = None) -> DataFrame:
        options = self._read_options()
        if max_messages is not None:
            options["maxOffsetsPerTrigger"] = str(max_messages)
        return _to_messages(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records = messages.select("msg_key", "msg_value").toDF("key", "value")
        records.write.save(format="kafka", **options)

    def _read(self, **range_options: str) -> DataFrame:
        return _to_messages(
            self.spark.read.load(format="kafka", **self._read_options() | range_options)
        )

    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Without these options, read parallelism is limited to one task per Kafka partition.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **self.options,
        }


def build_sasl_plain_options(
    user: str, password: str, protocol: str = "SASL_SSL"
) -> dict[str, str]:
    """Build ``KafkaTopic`` options for SASL/PLAIN authentication."""

    def quote_jaas_value(value: str) -> str:
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

    login_module = "org.apache.kafka.common.security.plain.PlainLoginModule"
    return {
        "kafka.security.protocol": protocol,
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            f"{login_module} required username={quote_jaas_value(user)} password={quote_jaas_value(password)};"
        ),
    }


def _to_messages(records: DataFrame) -> DataFrame:
    return (
        records.select(*_KAFKA_COLUMNS).toDF(*MESSAGE_SCHEMA.names).to(MESSAGE_SCHEMA)
    )


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic, used to archive a Kafka topic or to run without a broker.

    Streams read whole files. A topic written with ``segment_messages`` (maximum messages per file)
    supports small micro-batches directly; ``streaming.segments`` splits other topics into segments.
    """

    spark: SparkSession
    path: str
    segment_messages: int | None = None

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_since(self, previous_df: DataFrame) -> DataFrame:
        """Read the messages added since ``read`` returned ``previous_df``."""
        new_files = set(self.read().inputFiles()) - set(previous_df.inputFiles())
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(*map(unquote, new_files))

    def glimpse(self) -> DataFrame:
        """Read messages from an evenly spaced sample of the topic's files."""
        messages = self.read()
        files = sorted(map(unquote, messages.inputFiles()))
        if len(files) <= _MAX_SAMPLE_FILES:
            return messages
        step = math.ceil(len(files) / _MAX_SAMPLE_FILES)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(*files[::step])

    def stream(self, max_messages: int | None = None) -> DataFrame:
        # The default maxFileAge would skip files moved in with a week-old modification time.
        options = {"ignoreMissingFiles": True, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(**options)
        if max_messages is not None:
            reader = reader.option(
                "maxFilesPerTrigger", self._files_holding(max_messages)
            )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def publish(self, messages: DataFrame) -> None:
        """Publish messages without a shuffle, mapping each Spark partition to a topic partition.

        Offsets start at the current time in nanoseconds, so they increase across calls without
        reading the log. This leaves offset gaps between calls.
        """
        self.append(
            messages.select(
                F.spark_partition_id().cast("long").alias("msg_partition"),
                (time.time_ns() + partition_row_index()).alias("msg_offset"),
                F.current_timestamp().alias("msg_time"),
                F.col("msg_key").cast("binary"),
                F.col("msg_value").cast("binary"),
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages from another topic, preserving partitions, offsets and timestamps."""
        writer = messages.select(*MESSAGE_SCHEMA.names).write
        writer.option("maxRecordsPerFile", self.segment_messages or 0).parquet(
            self.path, "append"
        )

    def _files_holding(self, max_messages: int) -> int:
        max_messages_per_file = self.segment_messages or self._largest_file()
        if max_messages_per_file > max_messages:
            raise ValueError(
                f"a file of {self.path} holds up to {max_messages_per_file} messages, more than the "
                f"{max_messages} of a micro-batch; only a stream that had a limit from its first "
                "start cuts files into smaller segments"
            )
        return max_messages // max_messages_per_file

    def _largest_file(self) -> int:
        counts_by_file = self.read().groupBy("_metadata.file_path").count()
        return counts_by_file.agg(F.max("count")).first()[0] or 1
