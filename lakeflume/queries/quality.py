"""Data quality reports for the athlete and result tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from lakeflume.plans import athletes, quality
from lakeflume.queries import sql_fragments as sql
from lakeflume.schemas import (
    ATHLETES,
    MEASURES,
    PLACEHOLDER_IDS,
    RESULTS,
    TABLE_SCHEMAS,
)
from lakeflume.sources.dataset import Dataset


def valid_athletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the athlete rows used by the streaming jobs: those with numeric height and weight."""
    return athletes.filter_measured_athletes(Dataset(spark, sf_dir).raw(ATHLETES))


MEASURED_ATHLETES_SQL = f"SELECT * FROM {sql.filter_measured('athlete_bio')}"


def rejected_athletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the athlete rows that streaming drops, with the reason and affected result count."""
    data = Dataset(spark, sf_dir)
    return quality.find_unmeasured_athletes(data.raw(ATHLETES), data.raw(RESULTS))


def _status_sql(measure: str) -> str:
    return f"""CASE WHEN coalesce(trim({measure}, ' '), '') = '' THEN 'missing'
                    WHEN {sql.number(measure)} IS NULL THEN 'not_numeric' ELSE 'ok' END"""


UNMEASURED_ATHLETES_SQL = f"""
SELECT athlete_id, height, weight,
       {_status_sql("height")} AS height_status, {_status_sql("weight")} AS weight_status,
       (SELECT count(*) FROM athlete_event_results r WHERE r.athlete_id = a.athlete_id)
           AS result_count
FROM athlete_bio a WHERE height_status <> 'ok' OR weight_status <> 'ok'
"""


def repair_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize measures written as ranges, with units, with a decimal comma or in metres."""
    measures_df = Dataset(spark, sf_dir).raw(ATHLETES).select("athlete_id", *MEASURES)
    return athletes.add_normalized_measures(measures_df)


def _lenient_number_sql(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d+,\d+') THEN replace({expr}, ',', '.')::DOUBLE
        WHEN regexp_full_match({expr}, '\d+(\.\d+)?(-|, )\d+(\.\d+)?')
            THEN list_avg(regexp_split_to_array({expr}, '-|, ')::DOUBLE[])
        ELSE {sql.number(expr)} END"""


NORMALIZED_MEASURES_SQL = f"""
WITH bare AS (SELECT *, regexp_replace({sql.clean("height")}, ' *cm$', '') AS h,
                        regexp_replace({sql.clean("weight")}, ' *kg$', '') AS w FROM athlete_bio),
     numbers AS (SELECT *, {_lenient_number_sql("h")} AS size, {_lenient_number_sql("w")} AS kg,
                        CASE WHEN size BETWEEN 1 AND 2.5 THEN size * 100 ELSE size END AS cm
                 FROM bare)
SELECT athlete_id, height, weight, CASE WHEN cm BETWEEN 100 AND 250 THEN cm END AS height_cm,
       CASE WHEN kg BETWEEN 25 AND 250 THEN kg END AS weight_kg
FROM numbers
"""


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column of both tables: null, blank and distinct counts, and maximum length."""
    return quality.compute_column_profiles(Dataset(spark, sf_dir).raw_tables())


def _profile_sql(table: str, field: StructField) -> str:
    name = field.name
    is_string = field.dataType == StringType()
    string_expr = name if is_string else "NULL::VARCHAR"
    return f"""
    SELECT '{table}' AS source_table, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({sql.clean(string_expr)} = '') AS blank_count,
           count(DISTINCT {name}) AS distinct_count,
           count(DISTINCT {sql.clean(name) if is_string else name}) AS cleaned_distinct_count,
           max(length({string_expr}))::INT AS max_length
    FROM {table}"""


COLUMN_PROFILES_SQL = " UNION ALL ".join(
    _profile_sql(table, field)
    for table, schema in TABLE_SCHEMAS.items()
    for field in schema
)


def duplicate_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows dropped by silver deduplication, per table and country."""
    return quality.count_dropped_duplicates(Dataset(spark, sf_dir).raw_tables())


def _dropped_duplicates_sql(table: str) -> str:
    schema = TABLE_SCHEMAS[table]
    raw_cols = ", ".join(schema.names)
    clean_cols = ", ".join(
        sql.clean(f.name) if f.dataType == StringType() else f.name for f in schema
    )
    return f"""
    SELECT '{table}' AS source_table, {sql.clean("t.country_noc")} AS country_noc,
           count(*) AS bronze_rows, count(*) - count(DISTINCT row({raw_cols})) AS exact_copies,
           count(DISTINCT row({raw_cols})) - count(DISTINCT row({clean_cols})) AS respelled_copies,
           count(DISTINCT row({clean_cols})) AS silver_rows
    FROM {table} t GROUP BY 1, 2"""


DROPPED_DUPLICATES_SQL = " UNION ALL ".join(map(_dropped_duplicates_sql, TABLE_SCHEMAS))


def conflicting_bios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find athletes with multiple silver rows, which cause join fan-out in gold."""
    data = Dataset(spark, sf_dir)
    return quality.find_conflicting_athletes(
        data.cleaned(ATHLETES), data.cleaned(RESULTS)
    )


def _varying_columns_sql(table: str) -> str:
    names = TABLE_SCHEMAS[table].names
    cases = (
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in names
    )
    return f"concat_ws(',', {', '.join(cases)})"


CONFLICTING_ATHLETES_SQL = f"""
WITH versions AS (
         SELECT athlete_id, count(*) AS version_count,
                {_varying_columns_sql(ATHLETES)} AS differing_columns
         FROM {sql.SILVER_ATHLETES} WHERE athlete_id IS NOT NULL GROUP BY athlete_id),
     counts AS (SELECT athlete_id, count(*) AS n FROM {sql.SILVER_RESULTS} GROUP BY ALL)
SELECT versions.*, coalesce(n, 0) AS result_count,
       result_count * (version_count - 1) AS surplus_pairs
FROM versions LEFT JOIN counts USING (athlete_id) WHERE version_count > 1
"""


def corrected_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find entries that have both an original and a corrected row, which gold overcounts."""
    return quality.find_conflicting_entries(Dataset(spark, sf_dir).cleaned(RESULTS))


CONFLICTING_ENTRIES_SQL = f"""
SELECT result_id, athlete_id, count(*) AS version_count,
       {_varying_columns_sql(RESULTS)} AS differing_columns
FROM {sql.SILVER_RESULTS}
WHERE result_id IS NOT NULL AND athlete_id NOT IN {list(PLACEHOLDER_IDS)}
GROUP BY result_id, athlete_id HAVING version_count > 1
"""


def join_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many results join to an athlete with both measures, per year and sport."""
    data = Dataset(spark, sf_dir)
    return quality.compute_join_coverage(data.raw(ATHLETES), data.raw(RESULTS))


JOIN_COVERAGE_SQL = f"""
SELECT edition_year, sport, count(*) AS result_count, {sql.JOIN_FAILURE_COUNTS},
       count(*) FILTER (is_measured) AS measured_count
FROM {sql.SILVER_RESULTS} LEFT JOIN {sql.ATHLETE_LOOKUP} USING (athlete_id) GROUP BY ALL
"""


def country_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count athletes competing for another country; batch and streaming group them differently."""
    data = Dataset(spark, sf_dir)
    return quality.count_country_mismatches(data.silver(ATHLETES), data.silver(RESULTS))


COUNTRY_MISMATCHES_SQL = f"""
SELECT bio_country_noc, country_noc, count(*) AS pair_count,
       count(DISTINCT athlete_id) AS athlete_count,
       min(edition_year) AS first_year, max(edition_year) AS last_year
FROM {sql.batch_pairs()}
WHERE bio_country_noc <> country_noc AND '' NOT IN (bio_country_noc, country_noc) GROUP BY ALL
"""


def reconcile_batch_and_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the averages computed under the batch rules and the streaming rules."""
    data = Dataset(spark, sf_dir)
    return quality.compare_batch_and_stream(data.raw(ATHLETES), data.raw(RESULTS))


BATCH_STREAM_COMPARISON_SQL = f"""
WITH entries AS (SELECT athlete_id, sport, medal FROM {sql.CLEAN_RESULTS}),
     pairs AS (
         SELECT true AS batch, {sql.GROUP}, height, weight FROM {sql.batch_pairs()}
         UNION ALL
         SELECT false, {sql.GROUP}, height, weight
         FROM {sql.stream_pairs("entries", sql.CLEAN_ATHLETES)})
SELECT {sql.GROUP},
       count(*) FILTER (batch) AS batch_pairs, count(*) FILTER (NOT batch) AS stream_pairs,
       avg(height) FILTER (batch) AS batch_avg_height,
       avg(height) FILTER (NOT batch) AS stream_avg_height,
       avg(weight) FILTER (batch) AS batch_avg_weight,
       avg(weight) FILTER (NOT batch) AS stream_avg_weight
FROM pairs GROUP BY ALL
"""
