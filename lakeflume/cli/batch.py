"""Batch commands that build the lake, run incremental loads and populate topics and tables."""

from pyspark.sql import DataFrame

from lakeflume.cli.connections import Connections
from lakeflume.plans import deliveries, medallion, messages
from lakeflume.plans.gold import GoldTable
from lakeflume.plans.silver import SilverResults
from lakeflume.schemas import ATHLETES, RESULT_SCHEMA, RESULTS, TABLE_SCHEMAS
from lakeflume.sources.csv_files import (
    BACKSLASH_ESCAPED,
    DOUBLED_QUOTES,
    resolve_landing_path,
    read_csv,
)
from lakeflume.sources.line_archive import landed_lines
from lakeflume.sources.parquet import Lake, ParquetTable

CSV_DIALECTS = {"backslash": BACKSLASH_ESCAPED, "doubled": DOUBLED_QUOTES}


def build_lake(
    site: Connections,
    landing: str,
    lake: str,
    declared: bool = False,
    quoting: str = "backslash",
    start_at: str = "bronze",
) -> None:
    """Run the bronze, silver and gold stages in order, stopping at the first failure."""
    schemas = TABLE_SCHEMAS if declared else None
    medallion.build_lake(
        landing, Lake.at(site.spark, lake), schemas, CSV_DIALECTS[quoting], start_at
    )


def bronze(
    site: Connections,
    landing: str,
    lake: str,
    declared: bool = False,
    quoting: str = "backslash",
) -> None:
    """Load raw CSV files from the landing zone into bronze."""
    layer = Lake.at(site.spark, lake).bronze
    schemas = TABLE_SCHEMAS if declared else None
    medallion.load_bronze(
        landing, layer, schemas=schemas, dialect=CSV_DIALECTS[quoting]
    )


def strict_bronze(site: Connections, landing: str, lake: str, quarantine: str) -> None:
    """Load valid CSV lines into bronze and quarantine the rest with a rejection reason."""
    lines_by_table = {
        table: landed_lines(site.spark, landing, table) for table in TABLE_SCHEMAS
    }
    layer = Lake.at(site.spark, lake).bronze
    deliveries.load_bronze_strict(
        lines_by_table, layer, ParquetTable(site.spark, quarantine)
    )


def silver(site: Connections, lake: str) -> None:
    """Build silver by normalizing text and deduplicating rows from the bronze tables."""
    layers = Lake.at(site.spark, lake)
    medallion.refine_silver(layers.bronze, layers.silver)


def gold(site: Connections, lake: str) -> None:
    """Compute average height and weight by sport, medal, sex and country from silver."""
    layers = Lake.at(site.spark, lake)
    medallion.summarize_gold(layers.silver, layers.gold)


def merge_athletes(site: Connections, landing: str, lake: str) -> None:
    """Upsert athletes from the landing zone into silver, keeping the latest record for each."""
    target_table = Lake.at(site.spark, lake).silver.table(ATHLETES)
    deliveries.merge_athletes(target_table, landed_lines(site.spark, landing, ATHLETES))


def refresh_gold(site: Connections, landing: str, lake: str) -> None:
    """Append new results from the landing zone to silver and update the gold averages."""
    _get_gold_table(site, lake).refresh(_read_landing_results(site, landing))


def replace_editions(site: Connections, landing: str, lake: str) -> None:
    """Overwrite the silver results for the years present in the landing zone."""
    SilverResults.of(Lake.at(site.spark, lake).silver).replace_years(
        _read_landing_results(site, landing)
    )


def apply_delivery(site: Connections, landing: str, lake: str) -> None:
    """Upsert incoming athletes, overwrite results for the incoming years and refresh gold."""
    lines_by_table = {
        table: landed_lines(site.spark, landing, table) for table in TABLE_SCHEMAS
    }
    deliveries.apply_delivery(lines_by_table, Lake.at(site.spark, lake))


def compact_silver(
    site: Connections, silver_results: str, file_rows: int = 5_000_000
) -> None:
    """Compact the silver results into a few files per year, sorted by contest."""
    SilverResults(site.spark, silver_results).compact(file_rows)


def publish_results(site: Connections, results: str, result_topic: str) -> None:
    """Publish all results to the result topic, keyed by contest."""
    messages.publish_results(site.read(results, RESULTS), site.topic(result_topic))


def publish_missing(site: Connections, results: str, result_topic: str) -> None:
    """Publish only the results that are missing from the result topic."""
    messages.publish_missing_results(
        site.read(results, RESULTS), site.topic(result_topic)
    )


def publish_gold(site: Connections, lake: str, summary_topic: str) -> None:
    """Publish the gold averages to the summary topic."""
    messages.publish_summary(
        _get_gold_table(site, lake).averages(), site.topic(summary_topic)
    )


def refill_summary(site: Connections, summary_topic: str, summary_table: str) -> None:
    """Backfill a table by appending all parseable messages from the summary topic."""
    messages.backfill_summary_table(
        site.topic(summary_topic).read(), site.history(summary_table)
    )


def _get_gold_table(site: Connections, lake: str) -> GoldTable:
    layers = Lake.at(site.spark, lake)
    return GoldTable(layers.silver, layers.gold)


def _read_landing_results(site: Connections, landing: str) -> DataFrame:
    return read_csv(
        site.spark, resolve_landing_path(site.spark, landing, RESULTS), RESULT_SCHEMA
    )


COMMANDS = (
    build_lake,
    bronze,
    strict_bronze,
    silver,
    gold,
    merge_athletes,
    refresh_gold,
    replace_editions,
    apply_delivery,
    compact_silver,
    publish_results,
    publish_missing,
    publish_gold,
    refill_summary,
)
