"""Reachability algorithms for graphs stored as ``(source, target)`` edge lists.

Each iteration is materialized before the next begins, so losing an executor costs at most one iteration. Where it
helps, a task processes a bounded block of neighboring edges at once, which takes far fewer iterations than
advancing one hop at a time.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.partitioning import with_block_id
from tractwise.storage.folders import materialize

BLOCK_LINKS = 500_000


def transitive_closure(links: DataFrame) -> DataFrame:
    """Return ``(source, target, hops)`` with the minimum hop count for each pair of distinct nodes joined by a path.

    A shortest path of ``k + 1`` to ``2k`` edges is a path of exactly ``k`` followed by one of at most ``k``, so each
    iteration doubles the maximum path length.
    """
    not_self_loop = col("source") != col("target")
    paths = new_paths = materialize(
        links.where(not_self_loop).distinct().withColumn("hops", lit(1))
    )
    max_hops = 1
    while not (longest := new_paths.where(col("hops") == max_hops)).isEmpty():
        prefixes = longest.select("source", col("target").alias("middle"))
        extended = prefixes.join(
            paths.withColumnRenamed("source", "middle"), "middle"
        ).where(not_self_loop)
        shortest = extended.groupBy("source", "target").agg(
            (F.min("hops") + max_hops).alias("hops")
        )
        new_paths = materialize(shortest.join(paths, ["source", "target"], "left_anti"))
        paths = paths.unionByName(new_paths)
        max_hops = 2 * max_hops
    return paths


def shortest_depths(
    starts: DataFrame, links: DataFrame, block_links: int = BLOCK_LINKS
) -> DataFrame:
    """Return ``(node, depth)`` with the minimum hop count for every node reachable from a ``node`` in ``starts``.

    Each iteration searches the blocks containing the frontier and merges the results into one materialized depth table.
    """
    links = with_block_id(links.distinct(), ["source"], block_links)
    node_blocks = links.select(col("source").alias("node"), "block").distinct()
    depths = starts.select("node", lit(0).alias("depth"))
    frontier = depths.join(node_blocks, "node")
    while True:
        active_links = links.join(
            frontier.select("block").distinct(), "block", "left_semi"
        )
        # Both sides derive from links, so re-alias one side to avoid ambiguous columns in the cogroup.
        cogrouped = active_links.groupBy("block").cogroup(
            frontier.toDF(*frontier.columns).groupBy("block")
        )
        reached = cogrouped.applyInArrow(_search_block, frontier.schema)
        # Existing depths have a null block and win ties, so only strictly shorter paths keep a non-null block.
        shortest = reached.unionByName(depths, allowMissingColumns=True).groupBy("node")
        shortest = shortest.agg(
            F.min(struct("depth", col("block").alias("found_in"))).alias("best")
        )
        materialized = materialize(shortest.select("node", "best.*"))
        depths = materialized.drop("found_in")
        frontier = (
            materialized.join(node_blocks, "node")
            .where(col("block") != col("found_in"))
            .drop("found_in")
        )
        if frontier.isEmpty():
            return depths


def connected_components(links: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Return ``(node, component)`` for every node in ``links``. Each component is labeled with an arbitrary member.

    Each block of edges is contracted to one root per local component. Nodes shared between blocks connect their
    roots, forming a much smaller graph for the next iteration. This repeats until all edges fit in one block.
    """
    links = materialize(links.select("source", "target"))
    levels = []
    schema = links.select(
        col("source").alias("node"), col("source").alias("root")
    ).schema
    collapse = partial(_collapse_blocks, block_links=block_links)
    while links.count() > block_links:
        blocks = links.repartitionByRange("source").sortWithinPartitions("source")
        roots = materialize(blocks.mapInArrow(collapse, schema))
        levels.append(roots.groupBy("node").agg(F.min("root").alias("component")))
        links = (
            roots.join(levels[-1], "node")
            .select("component", "root")
            .toDF("source", "target")
        )
        links = materialize(links.where(col("source") != col("target")).distinct())
    top_level = materialize(links.coalesce(1).mapInArrow(collapse, schema)).toDF(
        "node", "component"
    )
    return reduce(_relabel, reversed(levels), top_level)


def _relabel(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        fine, coarse.toDF("component", "merged"), ["component"], "left"
    )
    return joined.select("node", coalesce("merged", "component").alias("component"))


def _search_block(links: pa.Table, seeds: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from the seed nodes over one block's edges."""
    adjacency = defaultdict(list)
    for source, target in zip(links["source"].to_pylist(), links["target"].to_pylist()):
        adjacency[source].append(target)
    queue = sorted(zip(seeds["depth"].to_pylist(), seeds["node"].to_pylist()))
    depths = {}
    while queue:
        depth, node = heapq.heappop(queue)
        if node not in depths:
            depths[node] = depth
            for target in adjacency[node]:
                heapq.heappush(queue, (depth + 1, target))
    block_ids = pa.repeat(links["block"][0], len(depths))
    return pa.table(
        {"node": list(depths), "depth": list(depths.values()), "block": block_ids},
        seeds.schema,
    )


def _collapse_blocks(
    batches: Iterator[pa.RecordBatch], block_links: int
) -> Iterator[pa.RecordBatch]:
    block = []
    for batch in batches:
        for start in range(0, len(batch), block_links):
            block.append(batch.slice(start, block_links))
            if sum(map(len, block)) >= block_links:
                yield _local_roots(block)
                block = []
    if block:
        yield _local_roots(block)


def _local_roots(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[name] for name in ("source", "target") for batch in block]
    ).dictionary_encode()
    # Choose roots by hash. Using the minimum id would shrink a sorted chain by only one node per iteration.
    hash_order = np.argsort(
        pd.util.hash_array(endpoints.dictionary.to_numpy(zero_copy_only=False))
    )
    sources, targets = np.argsort(hash_order)[endpoints.indices.to_numpy()].reshape(
        2, -1
    )
    root = np.arange(len(hash_order))
    while (root[sources] != root[targets]).any():
        low, high = np.sort([root[sources], root[targets]], axis=0)
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
