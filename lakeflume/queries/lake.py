"""Queries that build and incrementally update the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakeflume.operators.cleaning import (
    cast_to_schema,
    normalize_text,
    refine,
    union_with_label,
)
from lakeflume.operators.inference import infer_types
from lakeflume.parallel import run_per_table
from lakeflume.plans import deliveries, medallion
from lakeflume.plans.gold import GoldTable, compare_gold
from lakeflume.plans.silver import SilverResults
from lakeflume.queries import sql_fragments as sql
from lakeflume.queries.workspace import Workspace
from lakeflume.schemas import (
    ATHLETE_SCHEMA,
    ATHLETES,
    RESULT_SCHEMA,
    RESULTS,
    TABLE_SCHEMAS,
    build_string_schema,
)
from lakeflume.scratch import materialize
from lakeflume.sources.csv_files import read_raw_csv
from lakeflume.sources.dataset import LINE_ARCHIVES, Dataset
from lakeflume.sources.line_archive import parse_records

# Height is expected to be numeric in the landed files, unlike in the database.
LANDED_SCHEMAS = {
    ATHLETES: StructType(
        [
            StructField("height", DoubleType()) if f.name == "height" else f
            for f in ATHLETE_SCHEMA
        ]
    ),
    RESULTS: RESULT_SCHEMA,
}


def _populate_lake(workspace: Workspace) -> GoldTable:
    """Write the dataset's tables to silver and their averages to gold."""
    medallion.write_silver(workspace.data.raw, workspace.lake.silver)
    (gold := GoldTable(workspace.lake.silver, workspace.lake.gold)).rebuild()
    return gold


def landing_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed CSV files into bronze without cleaning, and return the union of both tables.

    Text columns are declared as strings so that their formatting is preserved even if every value
    looks numeric. The other types are inferred.
    """
    workspace = Workspace(spark, sf_dir, "bronze")
    string_fields = {
        table: [field for field in schema if field.dataType == StringType()]
        for table, schema in LANDED_SCHEMAS.items()
    }
    bronze = medallion.load_bronze(
        workspace.data.landing_folder(), workspace.lake.bronze, schemas=string_fields
    )
    typed_tables = {
        table: cast_to_schema(df, LANDED_SCHEMAS[table]) for table, df in bronze.items()
    }
    return union_with_label(typed_tables, "source_table")


BRONZE_TABLES_SQL = f"""
SELECT 'athlete_bio' AS source_table, * REPLACE ({sql.number("height")} AS height)
FROM {sql.LANDED_ATHLETES}
UNION ALL BY NAME
SELECT 'athlete_event_results' AS source_table, * FROM {sql.LANDED_RESULTS}
"""


def bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and deduplicate both tables, write them to silver, and return their union."""
    workspace = Workspace(spark, sf_dir, "silver")
    return union_with_label(
        medallion.refine_silver(workspace.data.layer, workspace.lake.silver),
        "source_table",
    )


SILVER_TABLES_SQL = f"""
SELECT 'athlete_bio' AS source_table, * FROM {sql.SILVER_ATHLETES}
UNION ALL BY NAME
SELECT 'athlete_event_results' AS source_table, * FROM {sql.SILVER_RESULTS}
"""


def silver_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both tables to silver, then write the mean height and weight per group to gold."""
    workspace = Workspace(spark, sf_dir, "gold")
    medallion.write_silver(workspace.data.raw, workspace.lake.silver)
    return medallion.summarize_gold(workspace.lake.silver, workspace.lake.gold)


GOLD_MEANS_SQL = (
    f"SELECT {sql.GROUP}, {sql.MEANS} FROM {sql.batch_pairs()} GROUP BY ALL"
)


def build_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full batch pipeline from the landed CSV files, and return the gold table."""
    workspace = Workspace(spark, sf_dir, "lake")
    return medallion.build_lake(
        workspace.data.landing_folder(), workspace.lake, TABLE_SCHEMAS
    )


_LANDED_PAIRS = sql.batch_pairs(
    sql.clean_and_deduplicate(sql.LANDED_ATHLETES, ATHLETE_SCHEMA),
    sql.clean_and_deduplicate(sql.LANDED_RESULTS, RESULT_SCHEMA),
)
LANDED_MEANS_SQL = f"SELECT {sql.GROUP}, {sql.MEANS} FROM {_LANDED_PAIRS} GROUP BY ALL"


def infer_landing_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the narrowest type of each landed column, so later loads can use an explicit schema."""
    landing_dir = Dataset(spark, sf_dir).landing_folder()

    def infer_table_types(table: str) -> DataFrame:
        return infer_types(read_raw_csv(spark, f"{landing_dir}/{table}"))

    return union_with_label(
        run_per_table(spark, TABLE_SCHEMAS, infer_table_types), "source_table"
    )


def _column_types_sql(table: str) -> str:
    columns = TABLE_SCHEMAS[table].names

    def build_type_expr(column: str) -> str:
        when_clauses = " ".join(
            f"WHEN count({sql.try_cast(column, candidate)}) = count({column}) THEN '{candidate}'"
            for candidate in ("int", "bigint", "double", "boolean", "date")
        )
        return f"CASE WHEN count({column}) = 0 THEN 'string' {when_clauses} ELSE 'string' END"

    return f"""
    SELECT '{table}' AS source_table, unnest({columns}) AS column_name,
           unnest(generate_series(1, {len(columns)}))::INT AS column_no,
           unnest([{", ".join(map(build_type_expr, columns))}]) AS inferred_type
    FROM {sql.parse_csv_records(LINE_ARCHIVES[table], build_string_schema(columns))}"""


LANDED_TYPES_SQL = " UNION ALL ".join(map(_column_types_sql, TABLE_SCHEMAS))


def quarantine_landing_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid lines into bronze, and return the quarantined lines with a rejection reason."""
    workspace = Workspace(spark, sf_dir, "quarantine")
    quarantine = workspace.table("quarantine")
    lines = {table: workspace.data.lines(table) for table in TABLE_SCHEMAS}
    deliveries.load_bronze_strict(lines, workspace.lake.bronze, quarantine)
    return quarantine.read()


_ID_FIELD = sql.try_cast("""trim(fields[id_place], '"')""", "bigint")
QUARANTINED_LINES_SQL = f"""
WITH lines AS (
    SELECT 'athlete_bio' AS source_table, 8 AS width, 1 AS id_place, * FROM bio_csv_lines
    UNION ALL
    SELECT 'athlete_event_results', 10, 2, * FROM results_csv_lines)
SELECT source_table, file_id, line_no,
       CASE WHEN regexp_full_match(line_text, '{sql.WHITESPACE_PATTERN}') THEN 'blank'
            WHEN NOT regexp_full_match(line_text || ',', '(({sql.QUOTED_FIELD_PATTERN}|[^",]*),)*')
                THEN 'bad_quoting'
            WHEN len(fields) < width THEN 'too_few_fields'
            WHEN len(fields) > width THEN 'too_many_fields'
            WHEN {_ID_FIELD} IS NULL THEN 'bad_athlete_id' END AS reason,
       line_text
FROM (SELECT *, {sql.split_csv_fields("line_text")} AS fields FROM lines)
WHERE line_no > 1 AND reason IS NOT NULL
"""


def merge_bio_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest landed record for each athlete into silver, and return the merged table."""
    workspace = Workspace(spark, sf_dir, "athlete-merge")
    athletes = workspace.lake.silver.table(ATHLETES)
    athletes.replace(refine(workspace.data.raw(ATHLETES)))
    deliveries.merge_athletes(athletes, workspace.data.lines(ATHLETES))
    return athletes.read()


MERGED_ATHLETES_SQL = f"""
WITH stored AS {sql.SILVER_ATHLETES},
     delivered AS {sql.cleaned(sql.LATEST_LANDED_ATHLETES, ATHLETE_SCHEMA)}
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN delivered USING (athlete_id)
UNION ALL SELECT *, 'replaced' FROM delivered SEMI JOIN stored USING (athlete_id)
UNION ALL SELECT *, 'inserted' FROM delivered ANTI JOIN stored USING (athlete_id)
"""


def refresh_gold_incrementally(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append landed results not yet in silver, then incrementally refresh and return gold."""
    workspace = Workspace(spark, sf_dir, "gold-refresh")
    gold = _populate_lake(workspace)
    gold.refresh(parse_records(workspace.data.lines(RESULTS), RESULT_SCHEMA))
    return gold.counted()


REFRESHED_GOLD_SQL = f"""
WITH stored AS {sql.SILVER_RESULTS},
     added AS (FROM {sql.clean_and_deduplicate(sql.LANDED_RESULTS, RESULT_SCHEMA)} EXCEPT FROM stored),
     results AS (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM added)
SELECT {sql.GROUP}, count(*) AS pair_count, count(*) FILTER (is_new) AS new_pair_count, {sql.MEANS}
FROM {sql.batch_pairs(results="results")} GROUP BY ALL
"""


def replace_landed_editions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load silver results, overwrite the year partitions with landed data, and return the table."""
    workspace = Workspace(spark, sf_dir, "editions")
    silver_results = SilverResults.of(workspace.lake.silver)
    silver_results.load(workspace.data.raw(RESULTS))
    silver_results.replace_years(
        parse_records(workspace.data.lines(RESULTS), RESULT_SCHEMA)
    )
    return silver_results.read()


REPLACED_EDITIONS_SQL = f"""
WITH delivered AS (
    FROM {sql.clean_and_deduplicate(sql.LANDED_RESULTS, RESULT_SCHEMA)} WHERE edition_year IS NOT NULL)
FROM delivered
UNION ALL BY NAME
FROM {sql.SILVER_RESULTS} ANTI JOIN delivered USING (edition_year)
"""


def apply_delivery_to_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate the landed athletes and results to gold, and return its groups before and after."""
    workspace = Workspace(spark, sf_dir, "delivery")
    gold = _populate_lake(workspace)
    before_df = materialize(gold.counted(), "earlier-gold")
    deliveries.apply_delivery(
        {table: workspace.data.lines(table) for table in TABLE_SCHEMAS}, workspace.lake
    )
    return compare_gold(before_df, gold.counted())


GOLD_BEFORE_AND_AFTER_SQL = f"""
SELECT {sql.GROUP}, count(*) FILTER (is_old) AS old_pair_count,
       avg(height) FILTER (is_old) AS old_avg_height, avg(weight) FILTER (is_old) AS old_avg_weight,
       count(*) FILTER (NOT is_old) AS pair_count,
       avg(height) FILTER (NOT is_old) AS avg_height, avg(weight) FILTER (NOT is_old) AS avg_weight
FROM (SELECT *, true AS is_old FROM {sql.batch_pairs()}
      UNION ALL BY NAME
      SELECT *, false AS is_old
      FROM {sql.batch_pairs(f"({MERGED_ATHLETES_SQL})", f"({REPLACED_EDITIONS_SQL})")})
GROUP BY ALL
"""


def preview_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per year, the rows a delivery would add and those a partition overwrite would drop."""
    dataset = Dataset(spark, sf_dir)
    landed_df = normalize_text(parse_records(dataset.lines(RESULTS), RESULT_SCHEMA))
    return deliveries.compute_delivery_impact(
        dataset.cleaned(RESULTS), materialize(landed_df, "delivery")
    )


DELIVERY_IMPACT_SQL = f"""
WITH stored AS {sql.SILVER_RESULTS},
     delivered AS {sql.clean_and_deduplicate(sql.LANDED_RESULTS, RESULT_SCHEMA)},
     compared AS (
         SELECT edition_year, 'new' AS effect FROM (FROM delivered EXCEPT FROM stored)
         UNION ALL SELECT edition_year, 'known' FROM (FROM delivered INTERSECT FROM stored)
         UNION ALL SELECT edition_year, 'undelivered' FROM (FROM stored EXCEPT FROM delivered))
SELECT edition_year, count(*) FILTER (effect = 'new') AS new_rows,
       count(*) FILTER (effect = 'known') AS known_rows,
       count(edition_year) FILTER (effect = 'undelivered') AS undelivered_rows
FROM compared GROUP BY edition_year HAVING new_rows + known_rows > 0
"""
