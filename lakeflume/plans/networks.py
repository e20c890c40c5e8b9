"""Graph analytics on athletes: entity resolution, teammate components and PageRank scores."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume.functions.medals import won_medal
from lakeflume.operators.cleaning import drop_null_rows
from lakeflume.operators.components import connected_components, build_star_edges
from lakeflume.operators.flows import UniformFlowGraph
from lakeflume.operators.joins import lookup_join
from lakeflume.scratch import materialize

BASE_SCORE = 0.15
DAMPING = 0.85
_ITERATIONS_PER_PLAN = 5


def _link_by_shared_keys(
    vertices: DataFrame, members: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    edges = build_star_edges(members, group_keys, "athlete_id")
    return connected_components(vertices.select("athlete_id"), edges)


def assign_person_ids(athletes: DataFrame) -> DataFrame:
    """Assign one ``person_id`` to ids transitively linked by matching ``full_name`` and ``born``.

    Expects cleaned athletes.
    """
    athletes_with_id = drop_null_rows(athletes, ["athlete_id"])
    match_candidates = athletes_with_id.filter(
        (F.col("full_name") != "") & (F.col("born") != "")
    )
    components = _link_by_shared_keys(
        athletes_with_id, match_candidates, ["full_name", "born"]
    )
    return components.toDF("athlete_id", "person_id", "id_count")


def find_teammate_components(results: DataFrame) -> DataFrame:
    """Assign a ``circle_id`` to each connected component of teammates. Expects cleaned results."""
    members = drop_null_rows(results, ["result_id", "athlete_id"]).filter(
        F.col("is_team_sport") & (F.col("country_noc") != "")
    )
    components = _link_by_shared_keys(members, members, ["result_id", "country_noc"])
    return components.toDF("athlete_id", "circle_id", "circle_size")


def compute_strength_scores(results: DataFrame, iterations: int = 10) -> DataFrame:
    """Run PageRank on the athlete-contest graph, so medals against strong entrants score higher.

    Scores start at 1. Each iteration distributes an athlete's score evenly across the contests
    they entered, then each contest's total across its medallists. Contests without a medallist are
    excluded. Expects cleaned results, and returns ``athlete_id``, ``medal_count`` and ``score``.
    """
    entries = materialize(
        drop_null_rows(results, ["result_id", "athlete_id"])
        .groupBy("result_id", "athlete_id")
        .agg(F.bool_or(won_medal()).alias("won")),
        "entries",
    )
    medal_edges = entries.filter("won")
    medal_contests = medal_edges.select("result_id").distinct()
    entry_edges = materialize(
        lookup_join(entries, medal_contests, ["result_id"], "left_semi"), "starts"
    )
    with (
        closing(
            UniformFlowGraph(entry_edges, "athlete_id", "result_id")
        ) as entry_graph,
        closing(
            UniformFlowGraph(medal_edges, "result_id", "athlete_id")
        ) as medal_graph,
    ):
        # Only medallists have incoming edges, so all others share a default score and need no row.
        scores = entries.select("athlete_id", F.lit(1.0).alias("amount")).limit(0)
        default_score = 1.0
        for iteration in range(1, iterations + 1):
            contributions = medal_graph.send(
                entry_graph.send(scores, default=default_score)
            )
            scores = contributions.withColumn(
                "amount", BASE_SCORE + DAMPING * F.col("amount")
            )
            default_score = BASE_SCORE
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    return (
        entries.groupBy("athlete_id")
        .agg(F.count_if("won").alias("medal_count"))
        .join(scores, "athlete_id", "left")
        .select(
            "athlete_id",
            "medal_count",
            F.nvl("amount", F.lit(default_score)).alias("score"),
        )
    )
