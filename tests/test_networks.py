"""Tests for connected components against a pure Python breadth-first search."""

import random
from collections import defaultdict
from itertools import pairwise

from lakeflume.operators.components import _contract_edges, connected_components
from lakeflume.queries import networks
from lakeflume.queries import sql_fragments as sql
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    create_df,
    settings,
    fetch_sql_rows,
)

SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


def components(nodes, groups) -> list[tuple]:
    """Return ``(node, min node, component size)`` per node, connecting each group's members."""
    neighbours = defaultdict(set)
    for group in groups:
        for source, target in pairwise(group):
            neighbours[source].add(target)
            neighbours[target].add(source)
    labelled, unvisited = [], set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        min_node = min(component)
        labelled += [(node, min_node, len(component)) for node in component]
    return labelled


def test_finds_chain_and_hub_components_split_across_tasks(spark):
    rng = random.Random(1)
    chain = list(pairwise(rng.sample(range(-300, 300), 600)))
    hub = [(2**63 - 1, leaf) for leaf in range(1000, 1400)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = chain + hub + random_edges + random_edges[:20] + [(5000, 5000)]
    rng.shuffle(edges)
    nodes = [node for edge in edges for node in edge] + [6000]
    with settings(spark, SMALL_BATCH_CONF):
        labelled = connected_components(
            create_df(spark, "id long", [(node,) for node in nodes]),
            create_df(spark, "source long, target long", edges),
            chunk_edges=64,
        )
        assert_same_rows(labelled, components(nodes, edges))


def test_contraction_roots_are_independent_of_edge_order(spark):
    edges = list(pairwise(range(500)))
    orderings = (edges, random.Random(2).sample(edges, len(edges)))
    with settings(spark, SMALL_BATCH_CONF):
        graphs = [
            create_df(spark, "source long, target long", rows).coalesce(1)
            for rows in orderings
        ]
        assert_same_rows(
            *(_contract_edges(graph, 0, 64).select("node", "root") for graph in graphs)
        )


def test_duplicate_athletes_are_linked_transitively_by_name_and_birth_date(
    spark, any_dataset
):
    from_clause = f"FROM {sql.CLEAN_ATHLETES} WHERE athlete_id IS NOT NULL"
    ids = [
        row[0]
        for row in fetch_sql_rows(any_dataset, f"SELECT athlete_id {from_clause}")
    ]
    match_groups = fetch_sql_rows(
        any_dataset,
        f"""SELECT list(athlete_id) {from_clause} AND full_name <> '' AND born <> ''
            GROUP BY full_name, born""",
    )
    expected = components(ids, [row[0] for row in match_groups])
    assert_same_rows(networks.link_duplicate_athletes(spark, any_dataset), expected)


def test_teammate_circles_are_connected_components_of_shared_teams(spark, any_dataset):
    statement = f"""
        SELECT list(athlete_id) FROM {sql.CLEAN_RESULTS}
        WHERE is_team_sport AND country_noc <> ''
              AND athlete_id IS NOT NULL AND result_id IS NOT NULL
        GROUP BY result_id, country_noc"""
    teams = [row[0] for row in fetch_sql_rows(any_dataset, statement)]
    expected = components([member for team in teams for member in team], teams)
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(networks.teammate_circles(spark, any_dataset), expected)
