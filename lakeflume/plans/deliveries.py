"""Incremental loading of delivered raw lines into an existing lake, without a full rebuild."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lakeflume import scratch
from lakeflume.functions.csv_text import (
    field_at,
    field_count,
    has_fields,
    is_valid_csv_line,
)
from lakeflume.functions.parsing import parse
from lakeflume.functions.text import is_blank
from lakeflume.operators.cleaning import (
    cast_to_schema,
    normalize_text,
    union_with_label,
)
from lakeflume.operators.joins import prefilter_by_keys
from lakeflume.operators.merging import compare_rows, drop_matching_keys
from lakeflume.parallel import run_per_table
from lakeflume.plans.gold import GoldTable
from lakeflume.plans.silver import SilverResults
from lakeflume.schemas import (
    ATHLETE_SCHEMA,
    ATHLETES,
    LINE_POSITION,
    RESULT_SCHEMA,
    RESULTS,
    TABLE_SCHEMAS,
)
from lakeflume.sources.line_archive import (
    drop_headers,
    get_latest_records,
    parse_records,
)
from lakeflume.sources.parquet import Lake, Layer, ParquetTable


def get_rejection_reason(line: Column, schema: StructType) -> Column:
    """Return why a lenient load would skip, pad, truncate or fail to join a line; null if valid."""
    num_fields = field_count(line)
    id_position = schema.names.index("athlete_id")
    athlete_id = parse(field_at(line, id_position), LongType())
    # Fast path: one regex match accepts nearly all lines. Any id of up to 18 digits fits in a long.
    return (
        F.when(has_fields(line, len(schema), id_position, r"\d{1,18}+"), None)
        .when(is_blank(line), "blank")
        .when(~is_valid_csv_line(line), "bad_quoting")
        .when(
            num_fields != len(schema),
            F.when(num_fields < len(schema), "too_few_fields").otherwise(
                "too_many_fields"
            ),
        )
        .when(athlete_id.isNull(), "bad_athlete_id")
    )


def load_bronze_strict(
    lines: Mapping[str, DataFrame], bronze: Layer, quarantine: ParquetTable
) -> None:
    """Overwrite bronze with each table's valid records, and the quarantine with rejected lines."""
    valid, rejected = {}, {}
    for table, raw_lines in lines.items():
        schema = TABLE_SCHEMAS[table]
        validated = drop_headers(raw_lines).select(
            *LINE_POSITION,
            get_rejection_reason(F.col("line_text"), schema).alias("reason"),
            "line_text"
        )
        valid[table] = parse_records(validated.filter(F.col("reason").isNull()), schema)
        rejected[table] = validated.filter(F.col("reason").isNotNull())
    bronze.replace(valid)
    quarantine.replace(union_with_label(rejected, "source_table"))


def merge_athletes(
    table: ParquetTable, lines: DataFrame, track_actions: bool = True
) -> None:
    """Upsert incoming athletes into silver; the latest record for an id replaces all its rows.

    With ``track_actions``, the ``merge_action`` column records whether this merge ``kept``,
    ``replaced`` or ``inserted`` each row.
    """
    existing = cast_to_schema(table.recover().read(), ATHLETE_SCHEMA).select(
        *ATHLETE_SCHEMA.names
    )
    latest = normalize_text(get_latest_records(lines, ATHLETE_SCHEMA, "athlete_id"))
    with scratch.staged(latest, "athlete-delivery") as upserts:
        unchanged = drop_matching_keys(existing, upserts, "athlete_id")
        if track_actions:
            existing_ids = existing.select(
                "athlete_id", F.lit("replaced").alias("merge_action")
            ).distinct()
            upserts = upserts.join(existing_ids, "athlete_id", "left").fillna(
                {"merge_action": "inserted"}
            )
            unchanged = unchanged.withColumn("merge_action", F.lit("kept"))
        table.rewrite(unchanged.unionByName(upserts))


def apply_delivery(lines: Mapping[str, DataFrame], lake: Lake) -> None:
    """Upsert incoming athletes, overwrite results for the incoming years, and rebuild gold.

    An updated athlete can affect groups in any year, so gold is fully recomputed from silver.
    Every step is idempotent, so the job can be rerun after a failure.
    """
    incoming_results = parse_records(lines[RESULTS], RESULT_SCHEMA)
    updates = {
        ATHLETES: lambda: merge_athletes(
            lake.silver.table(ATHLETES), lines[ATHLETES], False
        ),
        RESULTS: lambda: SilverResults.of(lake.silver).replace_years(incoming_results),
    }
    run_per_table(lake.silver.spark, updates, lambda table: updates[table]())
    GoldTable(lake.silver, lake.gold).rebuild()


def upsert_athletes(table: ParquetTable, incoming: DataFrame) -> None:
    """Upsert all incoming rows by ``athlete_id``, without cleaning or deduplicating them."""
    existing = table.recover().read()
    with scratch.cached(incoming.select(*existing.columns)) as upserts:
        table.rewrite(
            drop_matching_keys(existing, upserts, "athlete_id").unionByName(upserts)
        )


def compute_delivery_impact(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Summarize the effect of loading a delivery on each year it covers. Expects cleaned results.

    Of the distinct incoming rows, ``new_rows`` would be inserted and ``known_rows`` already exist.
    ``undelivered_rows`` counts the existing rows that overwriting the year would delete. Rows
    with a null year are never overwritten, so none of those are deleted.
    """
    is_delivered = F.col("is_delivered")
    is_stored = F.col("is_stored")
    return (
        compare_rows(incoming, prefilter_by_keys(existing, incoming, ["edition_year"]))
        .groupBy("edition_year")
        .agg(
            F.count_if(~is_stored).alias("new_rows"),
            F.count_if(is_delivered & is_stored).alias("known_rows"),
            F.count_if(~is_delivered & F.col("edition_year").isNotNull()).alias(
                "undelivered_rows"
            ),
        )
        .filter(F.col("new_rows") + F.col("known_rows") > 0)
    )
