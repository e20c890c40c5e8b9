"""ML models on body measurements. The reference SQL defines the rows, excluding model outputs."""

from pyspark.sql import DataFrame, SparkSession

from lakeflume.plans import models
from lakeflume.queries import sql_fragments as sql
from lakeflume.schemas import ATHLETES, RESULTS
from lakeflume.sources.dataset import Dataset


def impute_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing athlete weights with a model trained on height and sex."""
    return models.predict_weights(Dataset(spark, sf_dir).silver(ATHLETES))


WEIGHT_SPLITS_SQL = f"""
SELECT *, CASE WHEN weight IS NULL THEN 'missing'
               WHEN athlete_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_split
FROM (SELECT athlete_id, sex, height, if(weight BETWEEN 25 AND 250, weight, NULL) AS weight
      FROM {sql.cast_measures(sql.SILVER_ATHLETES)}
      WHERE athlete_id IS NOT NULL AND height BETWEEN 100 AND 250)
"""


def predict_medals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a medal classifier on editions before 2012, and score entries from 2012 onward."""
    dataset = Dataset(spark, sf_dir)
    return models.predict_medal_probabilities(
        dataset.silver(ATHLETES), dataset.raw(RESULTS)
    )


SCORED_ENTRIES_SQL = f"""
SELECT result_id, athlete_id, edition_year, sport, sex, country_noc, is_team_sport, height, weight,
       {sql.IS_MEDAL} AS won_medal
FROM {sql.batch_pairs()} WHERE edition_year >= 2012 AND {sql.IS_PLAUSIBLE}
"""


def physique_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster athletes into six body types by height and weight."""
    return models.cluster_body_types(Dataset(spark, sf_dir).silver(ATHLETES))


PLAUSIBLE_ATHLETES_SQL = f"""
SELECT athlete_id, height, weight FROM {sql.cast_measures(sql.SILVER_ATHLETES)} WHERE {sql.IS_PLAUSIBLE}
"""
