"""Tests for graph operators against brute force, on topologies that break naive algorithms."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from patentloom import Corpus
from patentloom.operators import traversal
from patentloom.operators.communities import iter_label_passes
from patentloom.operators.components import connected_components, assign_group_ids
from patentloom.operators.pagerank import _build_transition_edges, pagerank
from patentloom.operators.traversal import compute_hop_distances
from patentloom.plans.network import (
    collaboration_distance,
    inventor_communities,
    inventor_influence,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import create_df, write_tables

MEMBERSHIP_SCHEMA = "team string, id string"


def build_sample_memberships() -> list[tuple[str, str]]:
    """Return the (team, member) rows of a sample graph.

    The graph has small random teams, three overlapping large teams, a star, an isolated pair
    and an isolated node.
    """
    rng = random.Random(1)
    teams = [rng.sample(range(150), rng.choice([1, 2, 2, 3])) for _ in range(90)]
    teams += [
        range(0, 30),
        range(20, 45),
        range(25, 35),
        [0, 1],
        [0, 44],
        [200, 201],
        [202],
    ]
    teams += [[300, leaf] for leaf in range(301, 340)]
    return [(f"t{i}", f"i{member}") for i, team in enumerate(teams) for member in team]


def build_adjacency(memberships) -> dict[str, set[str]]:
    teams = defaultdict(set)
    adjacency = defaultdict(set)
    for team, member in memberships:
        teams[team].add(member)
    for members in teams.values():
        for src, dst in itertools.permutations(members, 2):
            adjacency[src].add(dst)
    return dict(adjacency)


def bfs_distances(adjacency: dict[str, set[str]], source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def assert_solves_pagerank(result_df, memberships) -> None:
    adjacency = build_adjacency(memberships)
    index = {node: i for i, node in enumerate(adjacency)}
    src, dst = np.array(
        [(index[a], index[b]) for a in adjacency for b in adjacency[a]]
    ).T
    degrees, scores = np.bincount(src), np.ones(len(index))
    for _ in range(200):
        scores = 0.15 + 0.85 * np.bincount(dst, (scores / degrees)[src])
    rows = collect_rows(result_df)
    assert sorted(row[:2] for row in rows) == sorted(
        (n, len(adj)) for n, adj in adjacency.items()
    )
    assert max(abs(score / scores[index[node]] - 1) for node, _, score in rows) < 0.01


@pytest.mark.parametrize("edges_at_once", [3, 10_000])
def test_connected_components_match_bfs(spark, settings, many_tasks, edges_at_once):
    chain = [
        (f"link{i}", f"c{i + offset:04d}") for i in range(300) for offset in (0, 1)
    ]
    memberships = build_sample_memberships() + chain + build_sample_memberships()[:20]
    adjacency = build_adjacency(memberships)
    expected = [(node, min(bfs_distances(adjacency, node))) for node in adjacency]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_at_once)}):
        labels_df = connected_components(
            create_df(spark, memberships, MEMBERSHIP_SCHEMA),
            "team",
            "id",
            batches_at_once=1,
        )
    components_df = assign_group_ids(labels_df.select("id"), labels_df, "id", "part")
    assert_same_rows(components_df.drop("part_size"), expected)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_hop_distances_match_bfs(spark, many_tasks, broadcast_rows):
    source_df = create_df(spark, [("i7",)], "id string")
    hops_df = compute_hop_distances(
        source_df,
        create_df(spark, build_sample_memberships(), MEMBERSHIP_SCHEMA),
        "team",
        "id",
        broadcast_rows,
    )
    assert_same_rows(
        hops_df,
        bfs_distances(build_adjacency(build_sample_memberships()), "i7").items(),
    )


def test_deep_traversal_prunes_visited_memberships(spark, monkeypatch):
    chain = [(f"link{i}", f"c{i + offset}") for i in range(9) for offset in (0, 1)]
    clique = [("crowd", member) for member in ["c0", *map(str, range(300))]]
    materialized = []
    materialize_counted = traversal.materialize_counted

    def materialize_spy(df):
        materialized.append(materialize_counted(df))
        return materialized[-1]

    monkeypatch.setattr(traversal, "materialize_counted", materialize_spy)
    source_df = create_df(spark, [("0",)], "id string")
    hops_df = compute_hop_distances(
        source_df, create_df(spark, chain + clique, MEMBERSHIP_SCHEMA), "team", "id"
    )
    assert_same_rows(
        hops_df, bfs_distances(build_adjacency(chain + clique), "0").items()
    )
    row_counts = [count for _, count in materialized]
    assert (
        row_counts[0] == 319
        and row_counts[1] < len(chain)
        and sum(row_counts) < 2 * row_counts[0]
    )


def test_source_falls_back_to_max_id_when_no_inventor_has_patents(spark, tmp_path):
    folder = write_tables(
        tmp_path, raw_inventors=[(None, "a"), (None, "b"), ("P1", None)]
    )
    assert_same_rows(collaboration_distance(spark, folder), [("a", None), ("b", 0)])


@pytest.mark.parametrize("large_group", [2, 9])
def test_pagerank_is_independent_of_large_group_threshold(spark, large_group):
    scores_df = pagerank(
        create_df(spark, build_sample_memberships(), MEMBERSHIP_SCHEMA),
        "team",
        "id",
        large_group=large_group,
    )
    assert_solves_pagerank(scores_df, build_sample_memberships())


def test_edge_count_is_linear_for_overlapping_large_teams(spark):
    """Use a grid's rows and columns as teams, so each node is in a unique pair of large teams."""
    cells = itertools.product(range(30), repeat=2)
    memberships = [
        (team, 30 * row + column)
        for row, column in cells
        for team in (row, 100 + column)
    ]
    memberships += [(200, member) for member in range(15)]
    edges = _build_transition_edges(
        create_df(spark, memberships, "team long, node long"), "team", large_group=10
    )
    assert edges.direct.count() + edges.relayed.count() < 5 * len(memberships)
    scores_df = pagerank(
        create_df(spark, memberships, "team long, id long"),
        "team",
        "id",
        large_group=10,
    )
    assert_solves_pagerank(scores_df, memberships)


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_influence_is_within_one_percent_of_reference_pagerank(spark, request, folder):
    folder = request.getfixturevalue(folder)
    memberships = collect_rows(Corpus.open(spark, folder).inventor_links)
    assert_solves_pagerank(inventor_influence(spark, folder), memberships)


def test_community_detection_recovers_synthetic_teams(spark, tmp_path):
    rng = random.Random(2)
    teams = [[f"{letter}{i}" for i in range(6)] for letter in "abcde"]
    triples = [list(itertools.combinations(team, 3)) for team in teams]
    patents = [
        triple for candidates in triples for triple in rng.sample(candidates, 12)
    ]
    patents += [
        [team[0], next_team[1]] for team, next_team in itertools.pairwise(teams)
    ]
    memberships = [
        (f"P{i}", member) for i, team in enumerate(patents) for member in team
    ]
    edge_case_rows = [("P0", None), (None, "idle"), ("alone", "solo"), *memberships[:5]]
    folder = write_tables(tmp_path, raw_inventors=memberships + edge_case_rows)
    communities_df = inventor_communities(spark, folder)
    expected = [(member, team[0], 6) for team in teams for member in team]
    assert_same_rows(
        communities_df, [*expected, ("idle", "idle", 1), ("solo", "solo", 1)]
    )


@pytest.mark.parametrize("graph", ["chain", "generated"])
def test_label_propagation_converges_and_stays_stable(spark, settings, data_dir, graph):
    chain = [(f"link{i}", f"c{i + offset:02}") for i in range(15) for offset in (0, 1)]
    generated_df = (
        Corpus.open(spark, data_dir).inventor_links.distinct().toDF("team", "id")
    )
    memberships_df = (
        create_df(spark, chain, MEMBERSHIP_SCHEMA) if graph == "chain" else generated_df
    )
    passes = iter_label_passes(memberships_df, "team", "id")
    change_counts = []
    with settings({"spark.sql.shuffle.partitions": "2"}):
        while change_counts[-2:] != [0, 0]:
            change_counts.append(next(passes)[1])
        assert [num_changed for _, num_changed in itertools.islice(passes, 2)] == [0, 0]
    assert graph == "generated" or change_counts[12] > 0


def test_communities_are_small_and_contain_most_edges(spark, data_dir):
    labels = dict(
        collect_rows(inventor_communities(spark, data_dir).drop("community_size"))
    )
    adjacency = build_adjacency(
        collect_rows(Corpus.open(spark, data_dir).inventor_links)
    )
    is_internal = [
        labels[src] == labels[dst] for src in adjacency for dst in adjacency[src]
    ]
    assert sum(is_internal) / len(is_internal) > 0.8
    assert max(Counter(labels.values()).values()) < 0.05 * len(labels)


@pytest.mark.parametrize("query", [inventor_influence, inventor_communities])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
