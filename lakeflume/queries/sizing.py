"""Preview, sampling and estimation queries."""

from pyspark.sql import DataFrame, SparkSession

from lakeflume.plans import sizing
from lakeflume.queries import sql_fragments as sql
from lakeflume.schemas import RESULTS
from lakeflume.sources.console import preview
from lakeflume.sources.dataset import Dataset


def preview_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 20 arbitrary result rows for manual inspection."""
    return preview(Dataset(spark, sf_dir).raw(RESULTS))


def sample_results_by_sport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 200 results per sport, so small sports appear."""
    return sizing.sample_by_sport(Dataset(spark, sf_dir).raw(RESULTS))


def approx_distinct_athletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct athlete counts per sport and country, per sport and overall."""
    return sizing.estimate_distinct_athletes(Dataset(spark, sf_dir).cleaned(RESULTS))


EXACT_DISTINCT_ATHLETES_SQL = f"""
SELECT CASE grouping(sport, country_noc) WHEN 0 THEN 'country' WHEN 1 THEN 'sport' ELSE 'all' END
           AS grain,
       sport, country_noc, count(*) AS result_count, count(DISTINCT athlete_id) AS athletes
FROM {sql.CLEAN_RESULTS} WHERE athlete_id IS NOT NULL
GROUP BY ROLLUP (sport, country_noc) HAVING count(*) > 0
"""


def balanced_scan_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute key boundaries that split each database table into ten roughly equal partitions."""
    return sizing.compute_scan_boundaries(Dataset(spark, sf_dir).raw_tables())


def hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find athletes, contests, sports and countries that account for at least 1% of results."""
    return sizing.find_hot_result_keys(Dataset(spark, sf_dir).raw(RESULTS))


EXACT_KEY_COUNTS_SQL = """
SELECT column_name, key_value, count(*) AS row_count
FROM (UNPIVOT (SELECT athlete_id::VARCHAR AS athlete_id, result_id::VARCHAR AS result_id, sport,
                      country_noc FROM athlete_event_results)
      ON COLUMNS(*) INTO NAME column_name VALUE key_value)
GROUP BY ALL
"""
