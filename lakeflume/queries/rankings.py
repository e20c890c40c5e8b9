"""Ranking and career summary queries."""

from pyspark.sql import DataFrame, SparkSession

from lakeflume.plans import rankings
from lakeflume.queries import sql_fragments as sql
from lakeflume.schemas import ATHLETES, RESULTS
from lakeflume.sources.dataset import Dataset


def tallest_per_sport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten tallest athletes per sport and sex."""
    data = Dataset(spark, sf_dir)
    return rankings.rank_tallest_athletes(data.cleaned(ATHLETES), data.cleaned(RESULTS))


TALLEST_ATHLETES_SQL = f"""
SELECT sport, sex,
       row_number() OVER (PARTITION BY sport, sex ORDER BY height DESC, athlete_id)::INT AS place,
       athlete_id, height
FROM (SELECT sport, sex, athlete_id, max(height) AS height FROM {sql.batch_pairs()}
      WHERE height BETWEEN 100 AND 250 GROUP BY ALL)
QUALIFY place <= 10
"""


def medal_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank countries by medals for each edition year, counting each team medal once."""
    return rankings.compute_medal_standings(Dataset(spark, sf_dir).cleaned(RESULTS))


MEDAL_STANDINGS_SQL = f"""
SELECT edition_year, country_noc,
       count(DISTINCT result_id) FILTER (medal = 'gold') AS gold_count,
       count(DISTINCT result_id) FILTER (medal = 'silver') AS silver_count,
       count(DISTINCT result_id) FILTER (medal = 'bronze') AS bronze_count,
       rank() OVER (PARTITION BY edition_year
                    ORDER BY gold_count DESC, silver_count DESC, bronze_count DESC)::INT AS place
FROM {sql.CLEAN_RESULTS}
WHERE {sql.IS_MEDAL} AND result_id IS NOT NULL AND edition_year IS NOT NULL AND country_noc <> ''
GROUP BY edition_year, country_noc
"""


def athlete_careers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate results to one row per athlete: years, contests, medals and main sport."""
    return rankings.summarize_careers(Dataset(spark, sf_dir).silver(RESULTS))


CAREERS_SQL = f"""
SELECT athlete_id, min(edition_year) AS first_year, max(edition_year) AS last_year,
       count(DISTINCT edition_year) AS edition_count, count(DISTINCT result_id) AS contest_count,
       count(DISTINCT result_id) FILTER ({sql.IS_MEDAL}) AS medal_count,
       first(sport ORDER BY n DESC, sport) FILTER (sport <> '') AS main_sport
FROM (SELECT *, count(*) OVER (PARTITION BY athlete_id, sport) AS n FROM {sql.SILVER_RESULTS})
WHERE athlete_id IS NOT NULL GROUP BY athlete_id
"""
