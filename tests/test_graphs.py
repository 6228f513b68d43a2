"""Brute-force checks of overlapping pairs, connected components, PageRank and the plans that use them."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from chartwork.operators import components
from chartwork.operators.overlap import find_overlapping_pairs
from chartwork.operators.pagerank import pagerank
from chartwork.plans import clinical
from chartwork.session import session_settings
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    sort_rows,
    create_df,
    rows_of,
    written_plans,
)


def find_connected_components(nodes, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(nodes)
    while unvisited:
        members = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - members
            members = members | frontier
        unvisited -= members
        yield members


def solve_pagerank(nodes, weights):
    node_index = {node: n for n, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


@pytest.fixture(params=["typical", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("at_least", [2, 3, 4])
def test_overlapping_pairs_match_brute_force(spark, at_least):
    rng = random.Random(at_least)
    group_sizes = [400, 300, 280, 60, 60, 60, *[5] * 80, 1]
    memberships = [
        (item, group)
        for group, n in enumerate(group_sizes)
        for item in rng.sample(range(400), n)
    ]
    groups_by_item = defaultdict(set)
    for item, group in memberships:
        groups_by_item[item].add(group)
    expected = [
        (
            a,
            b,
            len(groups_by_item[a]),
            len(groups_by_item[b]),
            len(groups_by_item[a] & groups_by_item[b]),
        )
        for a, b in combinations(range(400), 2)
        if len(groups_by_item[a] & groups_by_item[b]) >= at_least
    ]
    memberships_df = create_df(
        spark,
        "who int, place int",
        memberships + memberships[:50] + [(None, 0), (0, None)],
    )
    assert (
        rows_of(find_overlapping_pairs(memberships_df, "who", "place", at_least))
        == expected
    )


def test_overlapping_pairs_avoid_pair_explosion_on_skewed_group(spark):
    skewed_group_df = spark.range(200_000).selectExpr("id AS who", "-1L AS place")
    small_group_df = spark.range(2).selectExpr("id AS who", "0L AS place")
    assert rows_of(
        find_overlapping_pairs(skewed_group_df.union(small_group_df), "who", "place", 2)
    ) == [(0, 1, 2, 2, 2)]


def test_connected_components_converges_quickly_on_chain_and_star(spark):
    chain_df = spark.range(4096).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(10_000, 20_000).selectExpr("id AS a", "15000L AS b")
    with mock.patch.object(
        components, "_merge_targets", wraps=components._merge_targets
    ) as merge_spy:
        labels_df = components.connected_components(chain_df.union(star_df))
    component_stats_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert rows_of(component_stats_df.drop("component")) == [
        (0, 4096, 4097),
        (10_000, 19_999, 10_000),
    ]
    assert merge_spy.call_count <= 14


@pytest.mark.parametrize("shape", ["ring with a chord", "no edges", "funnel"])
def test_pagerank_matches_linear_system_solution(spark, shape):
    weights = {
        "ring with a chord": {(n, (n + 1) % 15): 1 for n in range(15)} | {(0, 7): 3},
        "no edges": {},
        "funnel": {(n, 0): n for n in range(1, 15)},
    }[shape]
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(spark, "source bigint, target bigint, weight bigint", rows)
    scores = dict(pagerank(spark.range(16).toDF("node"), edges_df).collect())
    assert scores == pytest.approx(solve_pagerank(range(16), weights), abs=1e-9)


def test_pagerank_splits_high_degree_node_and_shuffles_only_scores(spark, monkeypatch):
    monkeypatch.setattr("chartwork.operators.pagerank._LINKS_PER_SLICE", 4)
    monkeypatch.setattr("chartwork.operators.pagerank._LINKS_PER_PARTITION", 20)
    weights = {(0, n): n for n in range(1, 20)} | {(n, 0): 1 for n in range(1, 10)}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(spark, "source bigint, target bigint, weight bigint", rows)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        scores = dict(pagerank(spark.range(20).toDF("node"), edges_df).collect())
    assert scores == pytest.approx(solve_pagerank(range(20), weights), abs=1e-9)
    iteration_plans = [plan for plan in plans if "partial_max(slices" in plan]
    assert iteration_plans
    for plan in iteration_plans:
        shuffles = re.findall(
            r"Exchange hashpartitioning\(node#\w+, slice#\w+, \d+\), ENSURE_REQUIREMENTS",
            plan,
        )
        assert len(shuffles) == plan.count("SortMergeJoin") == 4


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_pagerank_iterations_do_not_shuffle_edges_or_string_ids(spark, broadcast_limit):
    node_ids = [letter * 36 for letter in "abcd"]
    weights = {
        (node_id, node_ids[0]): weight for weight, node_id in enumerate(node_ids[1:], 1)
    }
    nodes_df = create_df(
        spark, "node string", [(node_id,) for node_id in [*node_ids, None]]
    )
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(spark, "source string, target string, weight bigint", rows)
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with session_settings(spark, settings), written_plans() as plans:
        scores = dict(pagerank(nodes_df, edges_df).collect())
    assert scores == pytest.approx(solve_pagerank(node_ids, weights), abs=1e-9)
    iteration_plans = [plan for plan in plans if "partial_max(slices" in plan]
    assert iteration_plans
    for plan in iteration_plans:
        shuffles = re.findall(
            r"hashpartitioning\(node#\w+, slice#\w+, \d+\), ENSURE_REQUIREMENTS", plan
        )
        assert len(shuffles) == plan.count("SortMergeJoin") == 4
        assert "node:bigint" in plan and ":string" not in plan


def test_practitioner_handover_rank(spark, folder):
    encounters = connect_duckdb(folder).sql(
        "SELECT DISTINCT patient_id, encounter_date, id, practitioner_id FROM encounter"
    )
    sorted_encounters = sorted(
        encounter for encounter in encounters.fetchall() if None not in encounter
    )
    handovers = Counter(
        (previous[3], current[3])
        for previous, current in zip(sorted_encounters, sorted_encounters[1:])
        if previous[0] == current[0] and previous[3] != current[3]
    )
    incoming_counts = Counter(target for _, target in handovers.elements())
    outgoing_counts = Counter(source for source, _ in handovers.elements())
    scores = solve_pagerank(
        sorted({encounter[3] for encounter in sorted_encounters}), handovers
    )
    assert rows_of(clinical.practitioner_handover_rank(spark, folder)) == [
        (
            practitioner,
            incoming_counts[practitioner],
            outgoing_counts[practitioner],
            pytest.approx(score, abs=1e-9),
        )
        for practitioner, score in scores.items()
    ]


def test_patient_identity_clusters(spark, folder):
    def build_match_keys(identifier, telecom, name, birth_date):
        identifier, telecom, name = (
            (t or "").strip(" ").lower() for t in (identifier, telecom, name)
        )
        return identifier, telecom, name and birth_date and (name, birth_date)

    records = connect_duckdb(folder).sql(
        "SELECT id, identifier, telecom, name, birth_date FROM patient"
    )
    keys_by_patient = {
        patient: build_match_keys(*rest) for patient, *rest in records.fetchall()
    }
    edges = [
        (a, b)
        for a, b in combinations(keys_by_patient, 2)
        if any(
            left and left == right
            for left, right in zip(keys_by_patient[a], keys_by_patient[b])
        )
    ]
    expected = [
        (patient, min(members), len(members))
        for members in find_connected_components(keys_by_patient, edges)
        for patient in members
    ]
    assert_same_rows(
        rows_of(clinical.patient_identity_clusters(spark, folder)), sort_rows(expected)
    )


def test_care_network_components(spark, folder):
    contacts = connect_duckdb(folder).sql(
        "SELECT patient_id, practitioner_id FROM encounter"
        " UNION SELECT patient_id, practitioner_id FROM medication_request"
    )
    edges = [
        (("patient", a), ("staff", b))
        for a, b in contacts.fetchall()
        if None not in (a, b)
    ]
    expected = []
    for members in find_connected_components(
        {node for edge in edges for node in edge}, edges
    ):
        practitioners = [
            node_id for node_type, node_id in members if node_type == "staff"
        ]
        edge_count = sum(patient in members for patient, _ in edges)
        expected.append(
            (
                min(practitioners),
                len(practitioners),
                len(members) - len(practitioners),
                edge_count,
            )
        )
    assert rows_of(clinical.care_network_components(spark, folder)) == sort_rows(
        expected
    )
