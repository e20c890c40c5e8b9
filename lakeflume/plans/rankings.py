"""Athlete and country rankings, and athlete career summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeflume.functions.measures import is_plausible
from lakeflume.functions.medals import MEDALS, won_medal
from lakeflume.operators.cleaning import drop_null_rows
from lakeflume.operators.ordered import top_n_per_group
from lakeflume.plans.athletes import cast_measures


def rank_tallest_athletes(
    athletes: DataFrame, results: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the ``top_n`` athletes by plausible height per sport and sex. Expects cleaned tables."""
    heights = (
        cast_measures(athletes)
        .filter(is_plausible("height"))
        .groupBy("athlete_id", "sex")
        .agg(F.max("height").alias("height"))
    )
    entrants = (
        results.select("athlete_id", "sport").distinct().join(heights, "athlete_id")
    )
    order_by = [F.desc("height"), "athlete_id"]
    top_athletes = top_n_per_group(entrants, ["sport", "sex"], order_by, top_n, "place")
    return top_athletes.select("sport", "sex", "place", "athlete_id", "height")


def compute_medal_standings(results: DataFrame) -> DataFrame:
    """Rank countries per year by gold, then silver, then bronze medals. Expects cleaned results.

    Each medal counts once per country and contest, regardless of teammates or duplicate rows.
    """
    medal_counts = {
        f"{medal}_count": F.count_if(F.col("medal") == medal) for medal in MEDALS
    }
    rank_window = Window.partitionBy("edition_year").orderBy(*map(F.desc, medal_counts))
    return (
        drop_null_rows(results, ["result_id", "edition_year"])
        .filter(won_medal() & (F.col("country_noc") != ""))
        .select("edition_year", "country_noc", "result_id", "medal")
        .distinct()
        .groupBy("edition_year", "country_noc")
        .agg(*(count.alias(name) for name, count in medal_counts.items()))
        .withColumn("place", F.rank().over(rank_window))
    )


def summarize_careers(results: DataFrame) -> DataFrame:
    """Summarize each athlete's active years, contests, medals and most frequent sport.

    A grouping-sets aggregation finds each athlete's distinct years, contests and sports, spreading
    the work across tasks even when an athlete id is a hot key. A second aggregation only counts
    them. Expects silver results.
    """
    dimensions = ["edition_year", "result_id", "sport"]
    sport_sort_key = F.when(F.col("sport") != "", F.struct(-F.col("rows"), "sport"))
    return (
        drop_null_rows(results, ["athlete_id"])
        .groupingSets(
            [["athlete_id", dimension] for dimension in dimensions],
            "athlete_id",
            *dimensions,
        )
        .agg(F.count("*").alias("rows"), F.bool_or(won_medal()).alias("won"))
        .groupBy("athlete_id")
        .agg(
            F.min("edition_year").alias("first_year"),
            F.max("edition_year").alias("last_year"),
            F.count("edition_year").alias("edition_count"),
            F.count("result_id").alias("contest_count"),
            F.count_if(F.col("result_id").isNotNull() & F.col("won")).alias(
                "medal_count"
            ),
            F.min(sport_sort_key)["sport"].alias("main_sport"),
        )
    )
