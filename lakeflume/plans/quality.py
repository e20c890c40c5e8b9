"""Reports on data quality issues and their impact on the averages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.functions.measures import measure_status
from lakeflume.functions.text import clean_text, column, digest, fingerprint
from lakeflume.operators.cleaning import (
    cells,
    normalize_text,
    refine,
    drop_null_rows,
    union_with_label,
    get_text_columns,
)
from lakeflume.operators.joins import preaggregated_join, lookup_join
from lakeflume.operators.means import means_where
from lakeflume.plans.athletes import (
    build_athlete_lookup,
    build_join_outcome_counts,
    filter_measured_athletes,
)
from lakeflume.plans.summaries import RESULT_TRAITS, pair_totals
from lakeflume.schemas import GROUP_KEYS, MEASURES, PLACEHOLDER_IDS
from lakeflume.scratch import materialize

ENTRY_KEYS = ("result_id", "athlete_id")

_DIGEST_BYTES = 32


def compute_column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank and exact distinct counts and the maximum text length for every column.

    Counts are computed per raw value, then rolled up per cleaned value and per column. One scan
    covers all columns, and each distinct value is cleaned only once.
    """
    keys = ["source_table", "column_name"]
    row_count = F.col("rows")
    cleaned = F.col("cleaned")
    return (
        union_with_label(
            {name: _count_raw_values(df) for name, df in tables.items()}, "source_table"
        )
        .groupBy(*keys, "cleaned")
        .agg(
            F.sum(row_count).alias("rows"),
            F.max("length").alias("length"),
            F.count("*").alias("forms"),
        )
        .groupBy(*keys)
        .agg(
            F.sum(row_count).alias("row_count"),
            _sum_where(cleaned.isNull(), row_count).alias("null_count"),
            _sum_where(F.length(cleaned) == 0, row_count).alias("blank_count"),
            _sum_where(cleaned.isNotNull(), F.col("forms")).alias("distinct_count"),
            F.count(cleaned).alias("cleaned_distinct_count"),
            F.max("length").alias("max_length"),
        )
    )


def _count_raw_values(df: DataFrame) -> DataFrame:
    """Return the count (``rows``), ``length`` and ``cleaned`` form per column and raw value."""
    raw_value = F.col("text")
    is_text = F.col("column_name").isin(get_text_columns(df))
    # Add a zero-count null placeholder so every column is reported even if the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("rows")
    )
    return (
        cells(df)
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("rows"))
        .unionByName(placeholders, allowMissingColumns=True)
        .withColumn(
            "cleaned", F.when(is_text, clean_text(raw_value)).otherwise(raw_value)
        )
        .select(
            "column_name",
            "rows",
            F.when(is_text, F.length(raw_value)).alias("length"),
            _hash_if_long(F.col("cleaned")).alias("cleaned"),
        )
    )


def _hash_if_long(text: Column) -> Column:
    return F.when(F.octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        digest(text)
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))


def count_dropped_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count exact and post-normalization duplicates dropped in silver per raw table and country."""

    def count_duplicates(raw_df: DataFrame) -> DataFrame:
        variant_counts = raw_df.groupBy(*raw_df.columns).agg(
            F.count("*").alias("_rows")
        )
        return (
            normalize_text(variant_counts)
            .groupBy(*raw_df.columns)
            .agg(F.sum("_rows").alias("_rows"), F.count("*").alias("_spellings"))
            .groupBy("country_noc")
            .agg(
                F.sum("_rows").alias("bronze_rows"),
                F.sum(F.col("_rows") - F.col("_spellings")).alias("exact_copies"),
                F.sum(F.col("_spellings") - 1).alias("respelled_copies"),
                F.count("*").alias("silver_rows"),
            )
        )

    return union_with_label(
        {name: count_duplicates(df) for name, df in tables.items()}, "source_table"
    )


def find_unmeasured_athletes(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """Return the raw athlete rows that streaming jobs reject, with the reason and result count."""
    statuses = (measure_status(name).alias(f"{name}_status") for name in MEASURES)
    rejected = athletes.select("athlete_id", *MEASURES, *statuses).filter(
        (F.col("height_status") != "ok") | (F.col("weight_status") != "ok")
    )
    rejected_with_counts = lookup_join(
        rejected, _count_results_per_athlete(results), ["athlete_id"], "left"
    )
    return rejected_with_counts.fillna({"result_count": 0})


def find_conflicting_athletes(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """Find ids with conflicting rows, the columns that differ, and the resulting join fan-out.

    Expects cleaned tables. Only rows with duplicate ids are compared in full.
    """
    duplicate_ids = _find_duplicate_keys(
        drop_null_rows(athletes, ["athlete_id"]), ["athlete_id"]
    )
    hashed_athletes = athletes.withColumn("description", digest(F.col("description")))
    return (
        _find_conflicts(
            _get_distinct_rows_for_keys(hashed_athletes, duplicate_ids), ["athlete_id"]
        )
        .join(
            _count_results_per_athlete(
                _get_distinct_rows_for_keys(results, duplicate_ids)
            ),
            "athlete_id",
            "left",
        )
        .fillna({"result_count": 0})
        .withColumn(
            "surplus_pairs", F.col("result_count") * (F.col("version_count") - 1)
        )
    )


def find_conflicting_entries(
    results: DataFrame, placeholder_ids: Sequence[int] = PLACEHOLDER_IDS
) -> DataFrame:
    """Find athletes with conflicting rows in the same contest, and the columns that differ.

    Corrections are stored alongside the original row, so gold counts such an entry more than
    once. The ``placeholder_ids`` are excluded because each represents many people. Expects cleaned
    results.
    """
    is_identified = ~F.col("athlete_id").isin(list(placeholder_ids))
    entries = drop_null_rows(results, ENTRY_KEYS).filter(is_identified)
    return _find_conflicts(
        _get_distinct_rows_for_keys(entries, _find_duplicate_keys(entries, ENTRY_KEYS)),
        ENTRY_KEYS,
    )


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1)
    return materialize(duplicate_keys.drop("count"), "repeated-keys")


def _get_distinct_rows_for_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup_join(df, keys_df, keys_df.columns, "left_semi").distinct()


def _find_conflicts(distinct_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with multiple rows, with their ``version_count`` and ``differing_columns``."""

    def get_name_if_differing(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return F.when((F.min(name) != F.max(name)) | is_partially_null, name)

    non_key_columns = [name for name in distinct_df.columns if name not in keys]
    return (
        distinct_df.groupBy(*keys)
        .agg(
            F.count("*").alias("version_count"),
            F.concat_ws(",", *map(get_name_if_differing, non_key_columns)).alias(
                "differing_columns"
            ),
        )
        .filter(F.col("version_count") > 1)
    )


def _count_results_per_athlete(results: DataFrame) -> DataFrame:
    return results.groupBy("athlete_id").agg(F.count("*").alias("result_count"))


def compute_join_coverage(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """Count distinct results matching a measured athlete per year and sport. Expects raw tables."""
    entries = refine(results).select("athlete_id", "edition_year", "sport")
    athlete_lookup = build_athlete_lookup(athletes)
    return (
        lookup_join(
            entries, athlete_lookup, ["athlete_id"], "left", typical=lambda: results
        )
        .groupBy("edition_year", "sport")
        .agg(
            F.count("*").alias("result_count"),
            *build_join_outcome_counts("measured_count"),
        )
    )


def count_country_mismatches(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """Count pairs and athletes per home country and represented country, where the two differ.

    Expects silver tables.
    """
    home_countries = (
        athletes.filter(F.col("country_noc") != "")
        .groupBy("athlete_id", F.col("country_noc").alias("bio_country_noc"))
        .agg(F.count("*").alias("versions"))
    )
    entries = results.select("athlete_id", "country_noc", "edition_year")
    return (
        preaggregated_join(
            entries.filter(F.col("country_noc") != ""), home_countries, "athlete_id"
        )
        .filter(F.col("bio_country_noc") != F.col("country_noc"))
        .groupBy("bio_country_noc", "country_noc")
        .agg(
            F.sum(F.col("repeats") * F.col("versions")).alias("pair_count"),
            F.count_distinct("athlete_id").alias("athlete_count"),
            F.min("edition_year").alias("first_year"),
            F.max("edition_year").alias("last_year"),
        )
    )


def compare_batch_and_stream(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """Compare per-group means under the batch and streaming rules. Expects raw tables.

    The streaming rules keep duplicates, require both measures and group by home country. Both
    sides are unioned and aggregated together to avoid a full outer join on nullable keys.
    """
    batch = pair_totals(
        _select_silver_columns(athletes, ["athlete_id", "sex", *MEASURES]),
        _select_silver_columns(results, ["athlete_id", *RESULT_TRAITS]),
    )
    stream = pair_totals(
        normalize_text(filter_measured_athletes(athletes)),
        normalize_text(results),
        ["sport", "medal"],
        ["sex", "country_noc"],
    )
    sides = {"batch": batch, "stream": stream}
    metrics = {side: means_where(F.col("side") == side, MEASURES) for side in sides}
    return (
        union_with_label(sides, "side")
        .groupBy(*GROUP_KEYS)
        .agg(
            *(metrics[side]["pairs"].alias(f"{side}_pairs") for side in sides),
            *(
                metrics[side][m].alias(f"{side}_avg_{m}")
                for m in MEASURES
                for side in sides
            ),
        )
    )


def _select_silver_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean and deduplicate a raw table using the silver rules, and select ``columns``.

    The other columns are needed only for deduplication, so they are hashed into one fingerprint
    to reduce shuffle size.
    """
    text_columns = get_text_columns(raw_df)
    other_columns = raw_df.drop(*columns).columns
    cleaned = (
        clean_text(column(name)) if name in text_columns else column(name)
        for name in other_columns
    )
    return refine(
        raw_df.select(*columns, fingerprint(*cleaned).alias("_others"))
    ).select(*columns)
