"""Approximate nearest neighbor search that probes only the top-ranked clusters of chunks for each request.

The index is split into fixed-size shards, and each shard's chunks are clustered with spherical k-means. A cluster's
mean and variance are used to estimate its maximum score for a request. Each request is routed to the clusters with the
highest estimates, and each cluster scores its requests in one matrix multiplication. Every shard is probed the same
way, so recall stays stable as the corpus grows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tractwise.operators.retrieval import (
    BLOCK_CHUNKS,
    BLOCK_REQUESTS,
    CHUNK_KEY,
    VECTOR_COLUMNS,
    Candidates,
    search_blocks,
    to_dense,
    serialize_batch,
    prefix_masks,
    score_lower_bounds,
)

_KMEANS_PASSES = 6
_CANDIDATES_PER_HIT = 12


def build_shards(
    chunks: DataFrame, shard_chunks: int = BLOCK_CHUNKS, cluster_chunks: int = 16
) -> DataFrame:
    """Build one serialized ``block`` per shard, with its chunks sorted by ``cluster``.

    Chunks are assigned to shards by key hash, so the result is independent of input partitioning.
    """
    shard = pmod(
        xxhash64(*CHUNK_KEY), lit(math.ceil(chunks.count() / shard_chunks) or 1)
    )
    shard_groups = chunks.select(
        *CHUNK_KEY, *VECTOR_COLUMNS, shard.alias("shard")
    ).groupBy("shard")
    return shard_groups.applyInArrow(
        lambda table: _build_shard(table.drop("shard"), cluster_chunks), "block binary"
    )


def approximate_matches(
    shards: DataFrame,
    requests: DataFrame,
    probe_fraction: float = 0.15,
    block_requests: int = BLOCK_REQUESTS,
) -> DataFrame:
    """Return hits with exact scores, searching about ``probe_fraction`` of the chunks matching each request's prefix.

    If that finds too few matches, the rest of the shard is searched too, so pruning never reduces the hit count.
    """
    return search_blocks(
        shards, requests, partial(_probe_clusters, probe_fraction), block_requests
    )


def _build_shard(table: pa.Table, cluster_chunks: int) -> pa.Table:
    block = serialize_batch(_cluster_chunks(table, cluster_chunks))
    # Workers are reused, so each one's Arrow memory pool would otherwise retain the shard's temporary buffers.
    pa.default_memory_pool().release_unused()
    return pa.table({"block": [block]})


def _cluster_chunks(table: pa.Table, cluster_chunks: int) -> pa.RecordBatch:
    (chunks,) = (
        table.sort_by([(name, "ascending") for name in CHUNK_KEY])
        .combine_chunks()
        .to_batches()
    )
    vectors = to_dense(chunks, chunks["dimensions"].flatten().unique(), np.float32)
    centroids = vectors[::cluster_chunks]
    for _ in range(_KMEANS_PASSES):
        labels = (vectors @ centroids.T).argmax(axis=1)
        sums = (labels == np.arange(len(centroids))[:, None]) @ vectors
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return chunks.append_column("cluster", pa.array(labels)).take(
        np.argsort(labels, kind="stable")
    )


def _probe_clusters(
    share: float, chunks: pa.RecordBatch, requests: pa.RecordBatch
) -> Candidates:
    dimensions = requests["dimensions"].flatten().unique()
    limits = requests["max_hits"].to_numpy().astype(np.int64)
    queries, (masks, prefix_idx) = to_dense(requests, dimensions), prefix_masks(
        requests, chunks
    )
    _, starts = np.unique(chunks["cluster"].to_numpy(), return_index=True)
    clusters = np.split(to_dense(chunks, dimensions), starts[1:])
    cluster_masks = np.split(masks, starts[1:], axis=1)
    n_eligible = np.add.reduceat(masks, starts, axis=1)[prefix_idx]
    max_scores = np.zeros(n_eligible.shape)
    n_matches = np.zeros(len(requests), int)
    cluster_scores = []

    def score_clusters(probe_mask: np.ndarray) -> None:
        for cluster_idx in np.flatnonzero(probe_mask.any(axis=0)):
            query_idx = np.flatnonzero(probe_mask[:, cluster_idx])
            scores = (
                clusters[cluster_idx]
                @ queries[query_idx].T
                * cluster_masks[cluster_idx][prefix_idx[query_idx]].T
            )
            max_scores[query_idx, cluster_idx] = scores.max(axis=0)
            n_matches[query_idx] += (scores > 0).sum(axis=0)
            cluster_scores.append((query_idx, starts[cluster_idx], scores))

    selected = _select_clusters(
        queries,
        clusters,
        n_eligible,
        np.maximum(share * n_eligible.sum(axis=1), _CANDIDATES_PER_HIT * limits),
    )
    score_clusters((n_eligible > 0) & selected)
    score_clusters((n_eligible > 0) & ~selected & (n_matches < limits)[:, None])

    thresholds = score_lower_bounds(max_scores, limits)
    hits = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for query_idx, start, scores in cluster_scores:
        rows, columns = np.nonzero(scores > thresholds[query_idx])
        hits.append((query_idx[columns], start + rows, scores[rows, columns]))
    return tuple(map(np.concatenate, zip(*hits)))


def _select_clusters(
    queries: np.ndarray,
    clusters: list[np.ndarray],
    n_eligible: np.ndarray,
    min_chunks: np.ndarray,
) -> np.ndarray:
    """Return a mask of clusters to probe per request, taken in rank order to cover ``min_chunks`` eligible chunks."""
    sizes = np.array([len(vectors) for vectors in clusters])
    means = np.array([vectors.sum(axis=0) for vectors in clusters]) / sizes[:, None]
    mean_squares = (
        np.array([np.einsum("ij,ij->j", vectors, vectors) for vectors in clusters])
        / sizes[:, None]
    )
    # The maximum of n normal samples is about sqrt(2 ln n) standard deviations above their mean.
    estimates = queries @ means.T + np.sqrt(
        2 * np.log(sizes) * (queries**2 @ np.maximum(mean_squares - means**2, 0).T)
    )
    order = np.argsort(-estimates.round(6), axis=1, kind="stable")
    ranked_counts = np.take_along_axis(n_eligible, order, axis=1)
    selected = np.empty(order.shape, bool)
    np.put_along_axis(
        selected,
        order,
        ranked_counts.cumsum(axis=1) - ranked_counts < min_chunks[:, None],
        axis=1,
    )
    return selected
