"""Resolve command-line locations to tables and topics."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeflume.operators.cleaning import cast_to_schema
from lakeflume.schemas import SCAN_KEYS, TABLE_SCHEMAS
from lakeflume.sources.database import DatabaseTable, KeyCuts, KeyRanges
from lakeflume.sources.parquet import HistoryTable, ParquetTable
from lakeflume.sources.tables import Table
from lakeflume.sources.topics import (
    FileTopic,
    KafkaTopic,
    Topic,
    build_sasl_plain_options,
)

_DATABASE_PREFIX = "db:"
_KAFKA_PREFIX = "kafka:"


@dataclass(frozen=True)
class Connections:
    """A Spark session with database and Kafka connection settings.

    ``db:NAME`` refers to a database table and ``kafka:NAME`` to a Kafka topic. Any other
    location is a directory. Passwords are never stored, only the names of environment variables.
    """

    spark: SparkSession
    sections: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None) -> Connections:
        """Load settings from a TOML file. Without one, only directory locations can be used."""
        return cls(spark, tomllib.loads(Path(path).read_text("utf-8")) if path else {})

    def table(self, location: str, partition_column: str | None = None) -> Table:
        """Return the table at a location. Database reads are partitioned by ``partition_column``.

        Settings in ``[database.tables.NAME]`` override those in ``[database]``.
        """
        if not location.startswith(_DATABASE_PREFIX):
            return ParquetTable(self.spark, location)
        name = location.removeprefix(_DATABASE_PREFIX)
        db_config = self._section("database", location)
        config = {
            "key": partition_column,
            **db_config,
            **db_config.get("tables", {}).get(name, {}),
        }
        options = _get_credentials(config) | _parse_options(config)
        write_options = {
            key: config[key] for key in ("columns", "direct") if key in config
        }
        return DatabaseTable(
            self.spark,
            config["url"],
            name,
            options,
            _parse_partitioning(config),
            **write_options,
        )

    def history(self, location: str) -> Table:
        """Return the snapshot history table at a location. Directories are partitioned by day."""
        is_directory = not location.startswith(_DATABASE_PREFIX)
        return (
            HistoryTable(self.spark, location) if is_directory else self.table(location)
        )

    def read(self, location: str, table_name: str) -> DataFrame:
        """Read the athletes or results table at a location, casting ``athlete_id`` to bigint."""
        df = self.table(location, SCAN_KEYS[table_name]).read()
        return cast_to_schema(df, [TABLE_SCHEMAS[table_name]["athlete_id"]])

    def topic(self, location: str) -> Topic:
        """Return the Kafka or file-backed topic at a location."""
        if not location.startswith(_KAFKA_PREFIX):
            return FileTopic(self.spark, location)
        config = self._section("kafka", location)
        auth_options = (
            build_sasl_plain_options(**_get_credentials(config))
            if "user" in config
            else {}
        )
        name = location.removeprefix(_KAFKA_PREFIX)
        return KafkaTopic(
            self.spark, config["servers"], name, auth_options | _parse_options(config)
        )

    def _section(self, name: str, location: str) -> Mapping[str, Any]:
        if name not in self.sections:
            raise ValueError(
                f"{location} needs a [{name}] section in the --connections file"
            )
        return self.sections[name]


def _parse_partitioning(config: Mapping[str, Any]) -> KeyRanges | KeyCuts | None:
    if config["key"] is None:
        return None
    if "cuts" in config:
        return KeyCuts(config["key"], config["cuts"])
    num_partitions = config.get("ranges", KeyRanges.count)
    return KeyRanges(
        config["key"], num_partitions, config.get("lower"), config.get("upper")
    )


def _get_credentials(config: Mapping[str, Any]) -> dict[str, str]:
    if "user" not in config:
        return {}
    env_var = config["password_variable"]
    if env_var not in os.environ:
        raise ValueError(
            f"set the environment variable {env_var} to {config['user']}'s password"
        )
    return {"user": config["user"], "password": os.environ[env_var]}


def _parse_options(config: Mapping[str, Any]) -> dict[str, str]:
    return {name: str(value) for name, value in config.get("options", {}).items()}
