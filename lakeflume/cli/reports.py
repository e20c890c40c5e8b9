"""Commands that preview tables, export datasets and run the queries in ``lakeflume.queries``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from lakeflume import queries
from lakeflume.cli.connections import Connections
from lakeflume.operators.cleaning import cast_to_schema
from lakeflume.schemas import ATHLETES, RESULTS, TABLE_SCHEMAS
from lakeflume.sources.console import show
from lakeflume.sources.dataset import (
    LINE_ARCHIVES,
    RESULT_TOPIC,
    SUMMARY_TOPIC,
    Dataset,
)
from lakeflume.sources.line_archive import landed_lines


def _find_queries() -> Iterator[tuple[str, Callable]]:
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]:
                yield name, function


QUERIES = dict(_find_queries())


def show_table(site: Connections, table: str) -> None:
    """Print 20 rows of a table."""
    show(site.table(table).read(), table)


def export(
    site: Connections,
    dataset: str,
    athletes: str | None = None,
    results: str | None = None,
    landing: str | None = None,
    result_topic: str | None = None,
    summary_topic: str | None = None,
) -> None:
    """Export the given tables, landing files and topics to a dataset directory for querying."""
    dfs_by_name = {}
    for name, location in {ATHLETES: athletes, RESULTS: results}.items():
        if location:
            dfs_by_name[name] = cast_to_schema(
                site.read(location, name), TABLE_SCHEMAS[name]
            )
        if landing:
            dfs_by_name[LINE_ARCHIVES[name]] = landed_lines(site.spark, landing, name)
    for name, location in {
        RESULT_TOPIC: result_topic,
        SUMMARY_TOPIC: summary_topic,
    }.items():
        if location:
            dfs_by_name[name] = site.topic(location).read()
    Dataset(site.spark, dataset).layer.replace(dfs_by_name)


def query(
    site: Connections, name: str, dataset: str, output: str | None = None
) -> None:
    """Run a report or job on a dataset, then print the result or write it to a new directory."""
    result_df = QUERIES[name](site.spark, dataset)
    if output is None:
        show(result_df, name)
    else:
        result_df.write.parquet(output, mode="errorifexists")


COMMANDS = (show_table, export, query)
