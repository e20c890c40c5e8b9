"""Batch medallion pipeline: landing CSV files to bronze, bronze to silver, silver to gold.

Each stage reads only the previous stage's output and overwrites its own tables, so it can be
run independently and is safe to rerun.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from lakeflume.operators.cleaning import cast_to_schema, refine
from lakeflume.parallel import run_per_table
from lakeflume.plans.gold import GoldTable
from lakeflume.plans.silver import SilverResults
from lakeflume.schemas import ATHLETE_SCHEMA, ATHLETES, GOLD, RESULTS
from lakeflume.sources.console import show
from lakeflume.sources.csv_files import (
    BACKSLASH_ESCAPED,
    Dialect,
    resolve_landing_path,
    read_csv,
)
from lakeflume.sources.parquet import Lake, Layer
from lakeflume.sources.tables import Table

TABLES = (ATHLETES, RESULTS)
STAGES = ("bronze", "silver", "gold")

Schemas = Mapping[str, Iterable[StructField]]

_log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a ``build_lake`` stage fails. Pass ``stage`` as ``start_at`` to resume."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"the {stage} stage failed; the run can be resumed from there")
        self.stage = stage


def load_bronze(
    landing: str,
    bronze: Layer,
    tables: Sequence[str] = TABLES,
    schemas: Schemas | None = None,
    dialect: Dialect = BACKSLASH_ESCAPED,
) -> dict[str, DataFrame]:
    """Load raw data from ``<landing>/<table>/`` or ``<landing>/<table>.csv`` and return the tables.

    Column types not declared in ``schemas`` are inferred. If any table has no files, nothing is
    written.
    """

    def read_table(table: str) -> DataFrame:
        path = resolve_landing_path(bronze.spark, landing, table)
        return read_csv(bronze.spark, path, (schemas or {}).get(table, ()), dialect)

    return _preview_tables(
        bronze.replace(run_per_table(bronze.spark, tables, read_table)), bronze
    )


def refine_silver(
    bronze: Layer, silver: Layer, tables: Sequence[str] = TABLES
) -> dict[str, DataFrame]:
    """Normalize text, deduplicate bronze tables of any schema, and return the silver tables."""
    silver_tables = write_silver(
        lambda table: bronze.table(table).read(), silver, tables
    )
    return _preview_tables(
        {name: table.read() for name, table in silver_tables.items()}, silver
    )


def write_silver(
    read_table: Callable[[str], DataFrame],
    silver: Layer,
    tables: Sequence[str] = TABLES,
) -> dict[str, Table]:
    """Overwrite each silver table with cleaned, deduplicated rows from ``read_table``.

    Ids are cast to 64-bit integers.
    """

    def write_table(name: str) -> Table:
        df = read_table(name)
        if name == RESULTS:
            (table := SilverResults.of(silver)).load(df)
        else:
            id_fields = [
                ATHLETE_SCHEMA[column]
                for column in df.columns
                if column == "athlete_id"
            ]
            (table := silver.table(name)).replace(refine(cast_to_schema(df, id_fields)))
        return table

    return run_per_table(silver.spark, tables, write_table)


def summarize_gold(silver: Layer, gold: Layer) -> DataFrame:
    """Rebuild gold from the two silver tables and return the averages."""
    (table := GoldTable(silver, gold)).rebuild()
    return _preview_tables({GOLD: table.averages()}, gold)[GOLD]


def build_lake(
    landing: str,
    lake: Lake,
    schemas: Schemas | None = None,
    dialect: Dialect = BACKSLASH_ESCAPED,
    start_at: str = STAGES[0],
) -> DataFrame:
    """Run the stages in order from ``start_at``, stopping on failure, and return gold averages."""
    stages = {
        "bronze": lambda: load_bronze(
            landing, lake.bronze, schemas=schemas, dialect=dialect
        ),
        "silver": lambda: refine_silver(lake.bronze, lake.silver),
        "gold": lambda: summarize_gold(lake.silver, lake.gold),
    }
    for stage in STAGES[STAGES.index(start_at) :]:
        _log.info("Starting the %s stage", stage)
        try:
            stages[stage]()
        except Exception as error:
            raise StageFailed(stage) from error
    return GoldTable(lake.silver, lake.gold).averages()


def _preview_tables(tables: dict[str, DataFrame], layer: Layer) -> dict[str, DataFrame]:
    for name, df in tables.items():
        show(df, layer.path(name))
    return tables
