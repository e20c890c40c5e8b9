"""Parquet table abstractions and the medallion data lake built on them."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeflume import scratch
from lakeflume.functions.times import utc_day_number
from lakeflume.parallel import run_per_table
from lakeflume.sources.tables import get_writer_count

_WHOLE, _PARTITIONS = "static", "dynamic"
_SETTLED = "_SETTLED"


class ParquetTable:
    """A Parquet table in a single directory, optionally partitioned by ``partition_by``.

    Concurrent writers are not supported. The schema that was provided, or last read or written,
    is cached so that reads skip schema inference and also work when there are no data files.

    Parquet has no atomic overwrite. Rows derived from the table itself are therefore staged in a
    hidden sibling directory, which ``recover`` uses to complete an interrupted rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether any write to the table has completed."""
        return any(scratch.entries(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the table's current data files."""
        if self.schema is None:
            df = self.spark.read.parquet(self.path)
            self.schema = df.schema
            return df
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .to(self.schema.toNullable())
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self.recover()
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. ``df`` must not be derived from this table."""
        self.recover()
        self._write(df, "overwrite", _WHOLE)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, committing once all tasks have succeeded."""
        self.recover()
        self._write(df, "overwrite", _PARTITIONS)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with rows derived from it. Call ``recover`` before reading them."""
        with scratch.staged(df, _WHOLE, self._redo_folder()) as staged_df:
            self._write(staged_df, "overwrite", _WHOLE)

    def rewrite_partitions(
        self, df: DataFrame, repartition: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Like ``rewrite``, for the partitions in ``df``. ``repartition`` runs before the write."""
        with scratch.staged(df, _PARTITIONS, self._redo_folder()) as staged_df:
            self._write(repartition(staged_df), "overwrite", _PARTITIONS)

    def recover(self) -> ParquetTable:
        """Complete any interrupted rewrite and return the table."""
        for name in list(scratch.entries(self.spark, self._redo_folder())):
            staged_path = f"{self._redo_folder()}/{name}"
            is_fully_staged = scratch.exists(self.spark, f"{staged_path}/_SUCCESS")
            if is_fully_staged and not scratch.exists(
                self.spark, f"{staged_path}/{_SETTLED}"
            ):
                overwrite_mode = _PARTITIONS if _PARTITIONS in name else _WHOLE
                self._write(
                    self.spark.read.parquet(staged_path), "overwrite", overwrite_mode
                )
                scratch.ensure_folder(self.spark, f"{staged_path}/{_SETTLED}")
        return self

    def _redo_folder(self) -> str:
        parent, name = posixpath.split(self.path.rstrip("/"))
        return posixpath.join(parent, f"_{name}.redo")

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str = _WHOLE) -> None:
        if overwrite_mode == _PARTITIONS and not self.partition_by:
            raise ValueError(f"the table at {self.path} has no partition columns")
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, mode, self.partition_by or None)
        self.schema = df.schema


class HistoryTable:
    """Timestamped snapshots, partitioned by day for cheap access to the latest one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.stored = ParquetTable(spark, path, partition_by=["day"])

    def read(self) -> DataFrame:
        """Read all snapshots."""
        return self.stored.read().drop("day")

    def last_day(self) -> DataFrame:
        """Read the latest day partition without listing files in the other partitions."""
        partitions = scratch.entries(self.stored.spark, self.stored.path)
        latest_partition = max(
            partitions, key=lambda name: int(name.removeprefix("day=")), default=None
        )
        if latest_partition is None:
            return self.read()
        path = f"{self.stored.path}/{latest_partition}"
        partition_table = ParquetTable(self.stored.spark, path, self.stored.schema)
        return partition_table.read().drop("day")

    def append(self, df: DataFrame) -> None:
        """Append rows. ``timestamp`` must not be null."""
        self.stored.append(df.withColumn("day", utc_day_number("timestamp")))


class MicroBatchTable:
    """A streaming sink table with one partition per micro-batch.

    A retried micro-batch overwrites its partition, so each row is stored exactly once.
    The table must therefore be used with a single checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        storage_schema = StructType([*schema, StructField("batch_id", LongType())])
        self.schema = schema
        self.stored = ParquetTable(
            spark, path, storage_schema, partition_by=["batch_id"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition, keeping only the columns in the table schema."""
        partition_table = ParquetTable(
            self.stored.spark, f"{self.stored.path}/batch_id={batch_id}"
        )
        partition_table.replace(batch_df.select(*self.schema.names))

    def read(self) -> DataFrame:
        """Read all micro-batches."""
        return self.stored.read().drop("batch_id")


class KeyedTable:
    """A table with one row per key, where an upsert rewrites only the affected shards.

    ``shard`` must be a non-null integer expression over the keys. It defaults to one of ``shards``
    hash buckets. For time-based keys, prefer sharding by day to avoid rewriting older data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        shard: Column | None = None,
        shards: int = 8,
    ) -> None:
        self.stored = ParquetTable(spark, path, partition_by=["shard"])
        self.keys = list(keys)
        self.shard = F.pmod(F.hash(*keys), F.lit(shards)) if shard is None else shard

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self.stored.read().drop("shard")

    def upsert(self, updates: DataFrame) -> None:
        """Upsert rows using null-safe key matching. The operation is idempotent."""
        with scratch.cached(updates.withColumn("shard", self.shard)) as df:
            shard_counts = dict(df.groupBy("shard").count().collect())
            max_row_count = sum(shard_counts.values())
            if self.stored.recover().exists():
                self.stored.schema = df.schema
                existing_df = self.stored.read().filter(
                    F.col("shard").isin(list(shard_counts))
                )
                max_row_count += existing_df.count()
                df = df.unionByName(self._unchanged(existing_df, df))
            # Range partitioning keeps a small shard in one file and splits large ones across tasks.
            partition_args = (
                get_writer_count(max_row_count),
                "shard",
                F.hash(*self.keys),
            )
            self.stored.rewrite_partitions(
                df, lambda staged_df: staged_df.repartitionByRange(*partition_args)
            )

    def _unchanged(self, existing_df: DataFrame, updates: DataFrame) -> DataFrame:
        join_key = F.struct(*self.keys).alias("_key")
        return (
            existing_df.select("*", join_key)
            .join(updates.select(join_key), "_key", "left_anti")
            .drop("_key")
        )


@dataclass(frozen=True)
class Layer:
    """A directory of tables, each stored at ``<folder>/<name><suffix>``."""

    spark: SparkSession
    folder: str
    suffix: str = ""

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}{self.suffix}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> ParquetTable:
        """Return the table with the given name."""
        return ParquetTable(self.spark, self.path(name), schema, partition_by)

    def replace(self, dfs_by_name: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite the named tables in parallel and return DataFrames over the written data."""

        def overwrite_table(name: str) -> DataFrame:
            table = self.table(name)
            table.replace(dfs_by_name[name])
            return table.read()

        return run_per_table(self.spark, dfs_by_name, overwrite_table)


@dataclass(frozen=True)
class Lake:
    """A medallion lake: bronze (raw), silver (cleaned and deduplicated) and gold (aggregated)."""

    bronze: Layer
    silver: Layer
    gold: Layer

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Lake:
        """Return a lake with ``bronze``, ``silver`` and ``gold`` directories under ``root``."""
        return cls(
            *(Layer(spark, f"{root}/{name}") for name in ("bronze", "silver", "gold"))
        )
