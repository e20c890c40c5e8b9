"""Summary statistics, percentiles and outliers for height and weight."""

from pyspark.sql import DataFrame, SparkSession

from lakeflume.plans import distributions
from lakeflume.queries import sql_fragments as sql
from lakeflume.schemas import ATHLETES, RESULTS
from lakeflume.sources.dataset import Dataset


def physique_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute min, max, exact quartiles, mean and standard deviation per sport, sex and measure."""
    dataset = Dataset(spark, sf_dir)
    return distributions.spread(dataset.silver(ATHLETES), dataset.silver(RESULTS))


MEASURE_SPREAD_SQL = f"""
SELECT sport, sex, measure, count(*) AS value_count, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1_value, quantile_cont(v, 0.5) AS median_value,
       quantile_cont(v, 0.75) AS q3_value, max(v) AS max_value, avg(v) AS mean_value,
       stddev_samp(v) AS std_dev
FROM {sql.PAIR_VALUES} GROUP BY ALL
"""


def approx_gold_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the median and the 5th and 95th percentiles of both measures per gold group."""
    dataset = Dataset(spark, sf_dir)
    return distributions.compute_gold_percentiles(
        dataset.silver(ATHLETES), dataset.silver(RESULTS)
    )


GOLD_PERCENTILES_SQL = f"""
SELECT {sql.GROUP}, measure, n AS value_count, vs[(5 * n + 99) // 100] AS p05,
       vs[(50 * n + 99) // 100] AS p50, vs[(95 * n + 99) // 100] AS p95
FROM (SELECT {sql.GROUP}, measure, count(*) AS n, list(v ORDER BY v) AS vs
      FROM {sql.PAIR_VALUES} GROUP BY ALL)
"""


def physique_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find extreme IQR outliers per sport and sex, which are likely data errors."""
    dataset = Dataset(spark, sf_dir)
    return distributions.find_outliers(
        dataset.cleaned(ATHLETES), dataset.cleaned(RESULTS)
    )


MEASURE_OUTLIERS_SQL = f"""
WITH observed AS (SELECT DISTINCT sport, sex, athlete_id, measure, v FROM {sql.PAIR_VALUES})
SELECT sport, sex, athlete_id, measure, v AS measure_value,
       quantile_disc(v, 0.25) OVER peers AS q1_value, quantile_disc(v, 0.75) OVER peers AS q3_value
FROM observed WINDOW peers AS (PARTITION BY sport, sex, measure)
QUALIFY v < q1_value - 3 * (q3_value - q1_value) OR v > q3_value + 3 * (q3_value - q1_value)
"""


def clipped_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute means per sport and sex after removing outliers by iterative 3-sigma clipping."""
    dataset = Dataset(spark, sf_dir)
    return distributions.clipped(dataset.silver(ATHLETES), dataset.silver(RESULTS))


_CLIPPING_PASSES = ", ".join(
    f"""kept_{iteration + 1} AS (
        FROM kept_{iteration} WINDOW peers AS (PARTITION BY sport, sex, measure)
        QUALIFY min(v) OVER peers = max(v) OVER peers
                OR abs(v - avg(v) OVER peers) <= 3 * stddev_samp(v) OVER peers)"""
    for iteration in range(10)
)
CLIPPED_MEANS_SQL = f"""
WITH kept_0 AS (
    SELECT sport, sex, measure, v, count(*) OVER (PARTITION BY sport, sex, measure) AS value_count
    FROM {sql.PAIR_VALUES}), {_CLIPPING_PASSES}
SELECT sport, sex, measure, value_count, count(*) AS kept_count, avg(v) AS clipped_mean
FROM kept_10 GROUP BY ALL
"""


def bmi_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count athletes per sport, sex and integer BMI bucket."""
    dataset = Dataset(spark, sf_dir)
    return distributions.compute_bmi_histogram(
        dataset.cleaned(ATHLETES), dataset.cleaned(RESULTS)
    )


BMI_HISTOGRAM_SQL = f"""
SELECT sport, sex, floor((10000 * weight) / (height * height))::INT AS bmi,
       count(DISTINCT athlete_id) AS athlete_count
FROM {sql.batch_pairs()} WHERE {sql.IS_PLAUSIBLE} GROUP BY ALL
"""
