"""Weighted PageRank.

When dangling nodes distribute their score uniformly, the scores are proportional to the
solution of ``value = 1 + damping * inflow(value)``, so no step needs a global sum. Each step is a
join and an aggregation. A cycle snapshots the values every few steps, then restarts from the linear
combination of snapshots with the smallest residual (reduced rank extrapolation). On graphs with loosely
connected clusters this takes about a third as many steps as plain power iteration.

The links are partitioned once and cached; only values are shuffled. A high-degree node's links are split
into slices, and its value is replicated to each. Nodes use integer IDs until the end, so a step shuffles
at most one narrow row per link and one per slice, regardless of the length of node names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, pmod, xxhash64

from chartwork.operators.groups import drop_null_rows
from chartwork.operators.joins import lookup_join
from chartwork.operators.keys import assign_keys
from chartwork.sources.scratch import cached, materialize, materialize_steps

_SLICE_KEYS = ["node", "slice"]
_LINKS_PER_SLICE = 100_000
_LINKS_PER_PARTITION = 1_000_000
# Spark doesn't treat a single partition as partitioned by key, and would shuffle it for every join.
_MIN_PARTITIONS = 2
_STEPS_PER_SNAPSHOT = 4
# The columns that hold a cycle's starting values and its six snapshots.
_VALUE_COLUMNS = [f"value_{index}" for index in range(7)]
_DELTA_EXPRS = [
    f"({later} - {earlier})"
    for earlier, later in zip(_VALUE_COLUMNS, _VALUE_COLUMNS[1:])
]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from edges with a ``source``, ``target`` and ``weight``.

    Scores sum to 1, and each is accurate to within ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance < 1e-13:
        raise ValueError(
            "PageRank needs 0 <= damping < 1 and a tolerance of at least 1e-13"
        )
    node_ids = assign_keys(
        drop_null_rows(nodes, "node").select(col("node").alias("name")),
        "node",
        ["name"],
    )
    links = materialize(_links(node_ids, edges, damping))
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        _MIN_PARTITIONS, parallelism, 1 + links.count() // _LINKS_PER_PARTITION
    )
    with cached(
        links.repartition(num_partitions, *_SLICE_KEYS).sortWithinPartitions(
            _SLICE_KEYS
        )
    ) as cached_links:
        # Populate the cache first: joins can only reuse its partitioning once it has been computed.
        cached_links.count()
        scores = _run_power_iteration(cached_links, damping, tolerance)
    return scores.join(node_ids, "node").select(col("name").alias("node"), "score")


def _run_power_iteration(
    links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    state = links.filter("base > 0").select(
        "node", "slices", lit(1 / (1 - damping)).alias("value")
    )
    # The residual shrinks by this factor between snapshots, which bounds the remaining error.
    decay = damping**_STEPS_PER_SNAPSHOT
    total = 1.0
    min_residual = np.inf
    converged = state.isEmpty()
    while not converged:
        snapshots = materialize_steps(
            links.sparkSession, partial(_snapshots, state, links)
        )
        state, residual, total = _extrapolate(snapshots)
        converged = residual * decay / (1 - decay) <= tolerance * total
        if not converged and not residual < min_residual:
            raise ArithmeticError(
                "PageRank has stopped converging; weights must be finite and positive"
            )
        min_residual = residual
    return state.select("node", (col("value") / total).alias("score"))


def _links(node_ids: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the links, each contributing ``base`` plus a ``share`` of its source's value per step.

    A self-loop on every node supplies the base of 1, so no node is dropped between steps. The self-loop
    also stores the node's number of ``slices``. Both endpoints of a link use the IDs in ``node_ids``.
    """
    edges = edges.selectExpr("source AS name", "target AS target_name", "weight")
    num_slices = ceil(count("*") / _LINKS_PER_SLICE).alias("slices")
    outgoing = edges.groupBy("name").agg(F.sum("weight").alias("outgoing"), num_slices)
    sources = materialize(node_ids.join(outgoing, "name", "left"))
    targets = node_ids.selectExpr("name AS target_name", "node AS target")
    transitions = lookup_join(
        lookup_join(edges, targets, "target_name", "inner"), sources, "name", "inner"
    ).select(
        "node",
        pmod(xxhash64("target"), "slices").alias("slice"),
        "target",
        lit(0.0).alias("base"),
        (damping * col("weight") / col("outgoing")).alias("share"),
    )
    self_loops = sources.selectExpr(
        "node",
        "0L AS slice",
        "node AS target",
        "1D AS base",
        "0D AS share",
        "coalesce(slices, 1) AS slices",
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _snapshots(state: DataFrame, links: DataFrame) -> DataFrame:
    """Run the steps of one cycle, one Spark job per snapshot, and return each node's ``_VALUE_COLUMNS``."""
    snapshots = state.withColumnRenamed("value", _VALUE_COLUMNS[0])
    for name in _VALUE_COLUMNS[1:]:
        for _ in range(_STEPS_PER_SNAPSHOT):
            values = state.selectExpr(
                "node", "explode(sequence(0L, slices - 1)) AS slice", "value"
            )
            # A sort-merge join reuses the links' partitioning; a broadcast would collect one side to the driver.
            contributions = links.join(values.hint("merge"), _SLICE_KEYS).groupBy(
                col("target").alias("node")
            )
            state = contributions.agg(
                F.max("slices").alias("slices"),
                expr("sum(base + share * value) AS value"),
            )
        state = materialize(state)
        snapshots = snapshots.join(
            state.select("node", col("value").alias(name)), "node"
        )
    return snapshots


def _extrapolate(snapshots: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the best linear combination of the snapshots, its L1 residual and the sum of its values."""
    dot_products = [
        f"sum({left} * {right})" for left in _DELTA_EXPRS for right in _DELTA_EXPRS
    ]
    gram = np.reshape(
        snapshots.selectExpr(*dot_products).first(), (len(_DELTA_EXPRS), -1)
    )
    ridge = (1e-15 * np.trace(gram) or 1.0) * np.eye(len(gram))
    least_squares = np.linalg.solve(gram + ridge, np.ones(len(gram)))

    # The last snapshot alone always reduces the residual, so using it as a fallback guarantees convergence.
    candidate_weights = [least_squares / least_squares.sum(), np.eye(len(gram))[-1]]
    value_exprs = [
        _weighted_sum_sql(weights, _VALUE_COLUMNS[1:]) for weights in candidate_weights
    ]
    delta_exprs = [
        _weighted_sum_sql(weights, _DELTA_EXPRS) for weights in candidate_weights
    ]
    sum_exprs = [
        f"array(sum(abs({delta})), sum({value}))"
        for delta, value in zip(delta_exprs, value_exprs)
    ]
    (residual, total), best_expr = min(
        zip(snapshots.selectExpr(*sum_exprs).first(), value_exprs)
    )
    return (
        snapshots.selectExpr("node", "slices", f"{best_expr} AS value"),
        residual,
        total,
    )


def _weighted_sum_sql(weights: np.ndarray, terms: Sequence[str]) -> str:
    return " + ".join(
        f"{weight:.17e}D * {term}" for weight, term in zip(weights, terms)
    )
