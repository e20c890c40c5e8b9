"""Distribution statistics for athlete heights and weights.

Reports use histograms of the finite measures, so a group's individual athlete-result pairs are
never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume.functions.measures import body_mass_index
from lakeflume.operators import histograms
from lakeflume.operators.joins import preaggregated_join, null_safe_lookup_join
from lakeflume.plans.athletes import cast_finite_measures, filter_plausible_athletes
from lakeflume.plans.summaries import RESULT_TRAITS
from lakeflume.schemas import GROUP_KEYS, MEASURES
from lakeflume.scratch import materialize

SPORT_KEYS = ("sport", "sex", "measure")


def _count_measure_values(athletes: DataFrame) -> DataFrame:
    """Count ``rows`` per athlete id, sex, ``measure`` and distinct finite value."""
    return (
        cast_finite_measures(athletes)
        .unpivot(["athlete_id", "sex"], MEASURES, "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("athlete_id", "sex", "measure", "value")
        .agg(F.count("*").alias("rows"))
    )


def _build_pair_histogram(
    athletes: DataFrame, results: DataFrame, result_columns: Sequence[str]
) -> DataFrame:
    """Count athlete-result pairs per value, grouped by ``result_columns``, sex and measure."""
    entries = results.select("athlete_id", *result_columns)
    pairs = preaggregated_join(entries, _count_measure_values(athletes), "athlete_id")
    frequency = F.col("repeats") * F.col("rows")
    return histograms.histogram(pairs, [*result_columns, "sex", "measure"], frequency)


def spread(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """Compute min, max, exact quartiles, mean and standard deviation per sport and sex.

    Expects silver tables.
    """
    return (
        histograms.with_cumulative_ranks(
            _build_pair_histogram(athletes, results, ["sport"]), SPORT_KEYS
        )
        .groupBy(*SPORT_KEYS)
        .agg(
            F.sum("frequency").alias("value_count"),
            F.min("value").alias("min_value"),
            histograms.interpolated_quantile(0.25).alias("q1_value"),
            histograms.interpolated_quantile(0.5).alias("median_value"),
            histograms.interpolated_quantile(0.75).alias("q3_value"),
            F.max("value").alias("max_value"),
            F.first("group_mean").alias("mean_value"),
            histograms.standard_deviation().alias("std_dev"),
        )
    )


def compute_gold_percentiles(
    athletes: DataFrame, results: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute nearest-rank percentiles of both measures per gold group. Expects silver tables."""
    keys = [*GROUP_KEYS, "measure"]
    return (
        histograms.with_cumulative_ranks(
            _build_pair_histogram(athletes, results, RESULT_TRAITS), keys
        )
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("value_count"),
            *(
                histograms.nearest_rank_quantile(p).alias(f"p{p:02d}")
                for p in percentiles
            ),
        )
    )


def clipped(
    athletes: DataFrame,
    results: DataFrame,
    num_std_devs: float = 3,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute means per sport and sex after iterative sigma clipping. Expects silver tables."""
    histogram = _build_pair_histogram(athletes, results, ["sport"])
    return histograms.clipped_mean(histogram, SPORT_KEYS, num_std_devs, max_iterations)


def find_outliers(
    athletes: DataFrame, results: DataFrame, iqr_multiplier: float = 3
) -> DataFrame:
    """Find measures more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their sport and sex.

    Each distinct value of an athlete counts once per sport, so the inputs must be cleaned but
    need not be deduplicated.
    """
    athlete_sports = results.select("athlete_id", "sport").distinct()
    values = _count_measure_values(athletes).drop("rows")
    observations = materialize(
        athlete_sports.join(values, "athlete_id"), "observations"
    )
    quartiles = (
        histograms.with_cumulative_ranks(
            histograms.histogram(observations, SPORT_KEYS, F.lit(1)), SPORT_KEYS
        )
        .groupBy(*SPORT_KEYS)
        .agg(
            histograms.nearest_rank_quantile(25).alias("q1_value"),
            histograms.nearest_rank_quantile(75).alias("q3_value"),
        )
    )
    value = F.col("value")
    q1 = F.col("q1_value")
    q3 = F.col("q3_value")
    return (
        null_safe_lookup_join(
            observations, materialize(quartiles, "quartiles"), SPORT_KEYS
        )
        .filter(
            (value < q1 - iqr_multiplier * (q3 - q1))
            | (value > q3 + iqr_multiplier * (q3 - q1))
        )
        .select(
            "sport",
            "sex",
            "athlete_id",
            "measure",
            value.alias("measure_value"),
            q1,
            q3,
        )
    )


def compute_bmi_histogram(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """Count distinct athletes per sport, sex and integer BMI bucket. Expects cleaned tables."""
    bmi_bucket = (
        F.floor(body_mass_index(F.col("height"), F.col("weight")))
        .cast("int")
        .alias("bmi")
    )
    athlete_bmis = (
        filter_plausible_athletes(athletes)
        .select("athlete_id", "sex", bmi_bucket)
        .distinct()
    )
    return (
        results.select("athlete_id", "sport")
        .distinct()
        .join(athlete_bmis, "athlete_id")
        .groupBy("sport", "sex", "bmi")
        .agg(F.count("*").alias("athlete_count"))
    )
