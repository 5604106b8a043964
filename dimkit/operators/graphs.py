"""Connected components and PageRank for graphs with string or integer node IDs.

Both run in passes of joins and partial aggregations, so a node's neighbours are never collected in a single
task. Each pass is checkpointed to shared storage, so losing an executor recomputes at most one pass.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from dimkit.operators.joins import join_on_id
from dimkit.sources.storage import create_parquet, materialize, scratch_space

_STEPS_PER_PASS = 10


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` with its ``root``, the smallest ID in its component.

    Root nodes are omitted. Implements the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The number of passes is logarithmic in the path length.
    """
    oriented_edges = input_edges.filter("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = oriented_edges.distinct()
    with scratch_space(input_edges.sparkSession, "passes") as scratch_dir:
        for pass_index in count():
            edges = create_parquet(edges, f"{scratch_dir}/{pass_index}")
            if _is_star_forest(edges):
                return materialize(edges, "components")
            edges = _small_star(_large_star(edges))


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest ID that its root points to."""
    next_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_on_id(edges, next_roots, "root").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its other roots to the node's smallest root."""
    joined = join_on_id(edges, _min_root_per_node(edges), "node", "inner")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(points) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges ``(source, target, weight)``.

    Dangling nodes distribute their score uniformly. This only rescales the solution of
    ``x = 1 + damping * inflow(x)``, so iterations need no global sum and each pass chains several in one job.
    Reduced rank extrapolation between passes roughly halves the number of iterations. The algorithm stops when an
    iteration's L1 residual is at most ``tolerance`` times the total score.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    with scratch_space(edges.sparkSession, "passes") as scratch_dir:
        transitions = create_parquet(
            _build_transitions(edges, damping), f"{scratch_dir}/flows"
        )
        return materialize(
            _iterate_until_converged(transitions, damping, tolerance, scratch_dir),
            "scores",
        )


def _iterate_until_converged(
    transitions: DataFrame, damping: float, tolerance: float, scratch_dir: str
) -> DataFrame:
    scores = transitions.filter("keeps").select(
        col("source").alias("node"), lit(1.0).alias("x0")
    )
    last_column = f"x{_STEPS_PER_PASS}"
    previous_residual = np.inf
    use_extrapolation = True
    for pass_index in count():
        iterates = create_parquet(
            _run_power_iterations(scores, transitions), f"{scratch_dir}/{pass_index}"
        )
        total_score, residual, gram_matrix = _measure_convergence(iterates)
        if not total_score or residual <= tolerance * total_score:
            return iterates.select(
                "node", (col(last_column) / lit(total_score)).alias("score")
            )
        # Plain power iteration guarantees this convergence rate; disable extrapolation if it does worse.
        use_extrapolation &= residual <= previous_residual * damping**_STEPS_PER_PASS
        previous_residual = residual
        scores = iterates.selectExpr(
            "node",
            f"{_build_extrapolation_expr(gram_matrix) if use_extrapolation else last_column} AS x0",
        )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability (``share``).

    Also adds one self-loop per node, flagged by ``keeps``, to carry earlier iterates forward.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = join_on_id(edges, out_weights, "source", "inner").select(
        "source",
        "target",
        (col("weight") / col("outgoing") * damping).alias("share"),
        lit(False).alias("keeps"),
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return transitions.union(nodes.select("node", "node", lit(0.0), lit(True)))


def _run_power_iterations(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass of power iterations from ``x0`` and return all iterates as columns ``x0, x1, ...``."""
    transitions = transitions.withColumnRenamed("source", "node")
    for step in range(_STEPS_PER_PASS):
        previous_iterates = [
            expr(f"sum(x{i}) FILTER (WHERE keeps) AS x{i}") for i in range(step + 1)
        ]
        scores = (
            join_on_id(transitions, scores, "node", "inner")
            .groupBy(col("target").alias("node"))
            .agg(*previous_iterates, expr(f"1 + sum(share * x{step}) AS x{step + 1}"))
        )
    return scores


def _measure_convergence(
    iterates: DataFrame,
) -> tuple[float | None, float | None, np.ndarray]:
    """Return the total score, the last iteration's L1 residual and the Gram matrix of the per-iteration deltas."""
    deltas = [f"(x{step + 1} - x{step})" for step in range(_STEPS_PER_PASS)]
    step_stats = (
        iterates.selectExpr(
            "*", f"posexplode(array({', '.join(deltas)})) AS (step, move)"
        )
        .groupBy("step")
        .agg(
            F.sum(f"x{_STEPS_PER_PASS}").alias("total"),
            F.sum(F.abs("move")).alias("movement"),
            array(*(expr(f"sum(move * {delta})") for delta in deltas)).alias(
                "products"
            ),
        )
    )
    rows = sorted(step_stats.collect())
    if not rows:
        return None, None, np.empty(0)
    return rows[-1].total, rows[-1].movement, np.array([row.products for row in rows])


def _build_extrapolation_expr(gram_matrix: np.ndarray) -> str:
    """Build a SQL expression for the weighted mean of the iterates that minimises the norm of their combined deltas."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return " + ".join(
        f"{weight:.17e} * x{step + 1}"
        for step, weight in enumerate(weights / weights.sum())
    )
