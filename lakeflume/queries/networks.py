"""Graph queries on athletes: entity resolution, connected components and ranking."""

from pyspark.sql import DataFrame, SparkSession

from lakeflume.plans import networks
from lakeflume.queries import sql_fragments as sql
from lakeflume.schemas import ATHLETES, RESULTS
from lakeflume.sources.dataset import Dataset


def link_duplicate_athletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a single person id to each athlete registered under multiple ids."""
    return networks.assign_person_ids(Dataset(spark, sf_dir).cleaned(ATHLETES))


def teammate_circles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group team athletes into connected components of the teammate graph."""
    return networks.find_teammate_components(Dataset(spark, sf_dir).cleaned(RESULTS))


def athlete_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PageRank-style athlete scores that weight medals by opponent strength."""
    return networks.compute_strength_scores(Dataset(spark, sf_dir).cleaned(RESULTS))


_SCORING_ITERATIONS = ", ".join(
    f"""pots_{iteration} AS (
        SELECT result_id, sum(score / entered) AS pot
        FROM starts JOIN scores_{iteration} USING (athlete_id) GROUP BY ALL),
    scores_{iteration + 1} AS MATERIALIZED (
        SELECT athlete_id, 0.15 + 0.85 * coalesce(sum(pot / medallists) FILTER (won), 0) AS score
        FROM entries LEFT JOIN pots_{iteration} USING (result_id) GROUP BY ALL)"""
    for iteration in range(10)
)
STRENGTH_SCORES_SQL = f"""
WITH entries AS MATERIALIZED (
         SELECT *, count(*) FILTER (won) OVER (PARTITION BY result_id) AS medallists
         FROM (SELECT result_id, athlete_id, bool_or({sql.IS_MEDAL}) AS won FROM {sql.CLEAN_RESULTS}
               WHERE result_id IS NOT NULL AND athlete_id IS NOT NULL GROUP BY ALL)),
     starts AS MATERIALIZED (
         SELECT *, count(*) OVER (PARTITION BY athlete_id) AS entered
         FROM entries WHERE medallists > 0),
     scores_0 AS (SELECT DISTINCT athlete_id, 1::DOUBLE AS score FROM entries),
     {_SCORING_ITERATIONS}
SELECT athlete_id, count(*) FILTER (won) AS medal_count, score
FROM entries JOIN scores_10 USING (athlete_id) GROUP BY ALL
"""
