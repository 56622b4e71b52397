"""Harmonic interpolation on a graph: impute each missing value as the mean of its neighbors.

Each unknown node gives one linear equation: its degree times its value, minus the values of its unknown neighbors,
equals its ``load``, the sum of its known neighbors. Each connected component of unknown nodes is an independent system.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, zeroifnull

from tractwise.operators.graph import connected_components
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.partitioning import with_block_id
from tractwise.storage.folders import materialize

# The solvers stop when the residual falls to this fraction of its initial value.
_CONVERGENCE_TOLERANCE = 1e-12


def impute_from_neighbors(
    links: DataFrame, known: DataFrame, block_nodes: int = 100_000
) -> DataFrame:
    """Return ``(node, n_neighbors, n_known, estimate)`` for each node in ``links`` with no known value.

    ``links`` lists each undirected edge ``(source, target)`` once and ``known`` has ``(node, value)``. The estimate
    is null in components of unknown nodes with no known neighbor. Components of up to ``block_nodes`` nodes are
    solved in a single task; larger ones use the distributed solver.
    """
    symmetric = links.select(
        stack(lit(2), "source", "target", "target", "source").alias("node", "neighbor")
    )
    arcs = materialize(
        symmetric.join(known, "node", "left_anti").join(
            known.toDF("neighbor", "value"), "neighbor", "left"
        )
    )
    unknown_arcs = arcs.where(col("value").isNull()).select("node", "neighbor")
    components = connected_components(
        unknown_arcs.where(col("node") < col("neighbor")).toDF("source", "target")
    )
    nodes = arcs.groupBy("node").agg(
        count("*").alias("degree"),
        count("value").alias("n_known"),
        zeroifnull(F.sum("value")).alias("load"),
    )
    nodes = nodes.join(components, "node", "left").withColumn(
        "block", coalesce("component", "node")
    )
    sizes = nodes.groupBy("block").agg(
        count("*").alias("size"), (F.sum("n_known") > 0).alias("anchored")
    )
    nodes = materialize(skew_aware_join(nodes, sizes, ["block"]))

    solvable = nodes.where("anchored")
    fits_in_block = col("size") <= block_nodes
    small = solvable.where(fits_in_block)
    solved = _solve_blocks(
        small, unknown_arcs.join(small.select("node", "block"), "node")
    )
    if not (large := solvable.where(~fits_in_block)).isEmpty():
        large = with_block_id(
            large.select("component", "node", "degree", "load"),
            ["component", "node"],
            block_nodes,
        )
        solved = solved.unionByName(
            _solve_across_blocks(large.drop("component"), unknown_arcs)
        )
    return nodes.join(solved, "node", "left").select(
        "node",
        col("degree").alias("n_neighbors"),
        "n_known",
        col("solution").alias("estimate"),
    )


def _solve_across_blocks(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Run distributed conjugate gradient with a block Jacobi preconditioner. ``load`` holds the residual."""
    node_blocks = nodes.select("node", "block")
    arcs = materialize(
        arcs.join(node_blocks, "node").join(
            node_blocks.toDF("neighbor", "neighbor_block"), "neighbor"
        )
    )
    intra_block_arcs = arcs.where(col("block") == col("neighbor_block"))
    state = nodes.withColumns({"estimate": lit(0.0), "direction": lit(0.0)})
    direction, errors = col("direction"), []
    while True:
        state = materialize(state.join(_solve_blocks(state, intra_block_arcs), "node"))
        error = state.agg(F.sum(col("load") * col("solution"))).first()[0]
        beta = error / errors[-1] if errors else 0.0
        errors.append(error)
        if not error > errors[0] * _CONVERGENCE_TOLERANCE**2:
            return state.select("node", col("estimate").alias("solution"))
        state = state.withColumn("direction", col("solution") + beta * direction)
        neighbor_directions = arcs.join(
            state.select(col("node").alias("neighbor"), "direction"), "neighbor"
        )
        state = state.join(
            neighbor_directions.groupBy("node").agg(F.sum(direction).alias("around")),
            "node",
        )
        state = materialize(
            state.withColumn("effect", col("degree") * direction - col("around"))
        )
        alpha = error / state.agg(F.sum(direction * col("effect"))).first()[0]
        state = state.withColumns(
            {
                "estimate": col("estimate") + alpha * direction,
                "load": col("load") - alpha * col("effect"),
            }
        ).drop("solution", "around", "effect")


def _solve_blocks(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    schema = nodes.select("node", col("load").alias("solution")).schema
    node_groups = nodes.select("block", "node", "degree", "load").groupBy("block")
    arc_groups = (
        arcs.select("block", "node", "neighbor")
        .toDF("block", "source", "target")
        .groupBy("block")
    )
    return node_groups.cogroup(arc_groups).applyInArrow(_solve_block, schema)


def _solve_block(nodes: pa.Table, arcs: pa.Table) -> pa.Table:
    sources, targets = (
        pc.index_in(arcs[name], nodes["node"]).to_numpy()
        for name in ("source", "target")
    )
    degree = nodes["degree"].to_numpy()
    residual = nodes["load"].to_numpy().copy()
    solution = np.zeros(len(nodes))
    direction = residual / degree
    error = initial_error = residual @ direction
    while error > initial_error * _CONVERGENCE_TOLERANCE**2:
        laplacian_product = degree * direction - np.bincount(
            sources, direction[targets], len(nodes)
        )
        alpha = error / (direction @ laplacian_product)
        solution += alpha * direction
        residual -= alpha * laplacian_product
        prev_error = error
        error = residual @ (residual / degree)
        direction = residual / degree + error / prev_error * direction
    return pa.table({"node": nodes["node"], "solution": solution})
