"""Batch top-k chunk retrieval by sparse vector dot product.

Chunks are ``(file_name, pos, dimensions, weights)`` and requests are
``(request_id, path_prefix, max_hits, dimensions, weights)``. Dimensions may be numbers or terms. Hits are
``(request_id, hit_no, file_name, pos, score)``: chunks that match the path prefix and score above 0, ranked by score
rounded to six decimals, then by file name and position.

Both sides are serialized into blocks of bounded size. Each block pair is scored by matrix multiplication, and only
each request's top hits per block are shuffled. Scoring works the same way regardless of the number of requests.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    zeroifnull,
)

from tractwise.functions.arrow import set_default_batch_size
from tractwise.functions.numbers import array_sum
from tractwise.operators.partitioning import (
    get_broadcast_threshold,
    repartition_small_scan,
    estimate_partition_count,
)
from tractwise.operators.ranking import top_per_group
from tractwise.storage.folders import materialize

CHUNK_KEY = ["file_name", "pos"]
VECTOR_COLUMNS = ["dimensions", "weights"]
BLOCK_REQUESTS, BLOCK_CHUNKS = 1024, 4096

_HIT_SCHEMA = "request_id bigint, max_hits int, file_name string, pos int, score double"
_MATRIX_CELLS = 1 << 22
_ROW_BATCH_SIZE = 256

#: Parallel arrays of request indices, chunk indices and scores. Indices are relative to their blocks.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]
BlockScorer = Callable[[pa.RecordBatch, pa.RecordBatch], Candidates]


def exact_matches(
    chunks: DataFrame, requests: DataFrame, block_requests: int = BLOCK_REQUESTS
) -> DataFrame:
    """Return the exact top hits for each request using brute-force search."""
    # Sort so that a retried task produces the same blocks.
    vectors = chunks.select(*CHUNK_KEY, *VECTOR_COLUMNS).sortWithinPartitions(
        *CHUNK_KEY
    )
    blocks = vectors.mapInArrow(
        partial(_serialize_blocks, BLOCK_CHUNKS), "block binary"
    )
    return search_blocks(blocks, requests, _score_exhaustively, block_requests)


def search_blocks(
    blocks: DataFrame, requests: DataFrame, scorer: BlockScorer, block_requests: int
) -> DataFrame:
    """Run ``scorer`` on every pair of serialized chunk ``block`` and request block, and rank the hits.

    If the request blocks fit within the session's broadcast threshold, they are broadcast so the join does not shuffle
    the chunks. Otherwise the join is salted: each request block is replicated enough to spread the chunks over all tasks.
    """
    set_default_batch_size(blocks.sparkSession)
    valid_requests = requests.where(
        (col("max_hits") > 0) & (array_size("dimensions") > 0)
    )
    valid_requests = valid_requests.select(
        "request_id", "path_prefix", "max_hits", *VECTOR_COLUMNS
    )
    request_blocks = valid_requests.mapInArrow(
        partial(_serialize_requests, block_requests), "asked binary, most_hits long"
    )
    request_blocks = materialize(
        request_blocks.withColumn("group", monotonically_increasing_id())
    )
    size = zeroifnull(F.sum(length("asked")))
    group_ids, max_hits, request_bytes = request_blocks.agg(
        collect_list("group"), F.max("most_hits"), size
    ).first()

    chunk_blocks = blocks.select(
        "block", explode(lit(np.array(group_ids, np.int64))).alias("group")
    )
    if request_bytes <= get_broadcast_threshold(blocks.sparkSession):
        pairs = (
            repartition_small_scan(chunk_blocks) if len(group_ids) > 1 else chunk_blocks
        ).join(broadcast(request_blocks), "group")
    else:
        num_salts = math.ceil(estimate_partition_count(blocks) / (len(group_ids) or 1))
        # Spark estimates both sides at their pre-explode size, so without the hint it might broadcast the replicated rows.
        salted_requests = request_blocks.withColumn(
            "lane", explode(sequence(lit(0), lit(num_salts - 1)))
        ).hint("shuffle_hash")
        pairs = chunk_blocks.withColumn(
            "lane", pmod(F.hash("block"), lit(num_salts))
        ).join(salted_requests, ["group", "lane"])
    scored = pairs.select("block", "asked").mapInArrow(
        partial(_score_pairs, scorer), _HIT_SCHEMA
    )
    ranked = top_per_group(scored, ["request_id"], hit_order(), max_hits or 1, "hit_no")
    return ranked.where(col("hit_no") <= col("max_hits")).select(
        "request_id", "hit_no", *CHUNK_KEY, "score"
    )


def postings(vectors: DataFrame) -> DataFrame:
    """Explode each sparse vector into one row per ``(dimension, weight)`` entry."""
    entries = inline(arrays_zip("dimensions", "weights")).alias("dimension", "weight")
    return vectors.select("*", entries).drop("dimensions", "weights")


def hit_order() -> list[Column]:
    """Return the sort keys for hits. Scores are rounded to six decimals so summation order does not affect ranking."""
    return [-floor(col("score") * 1e6 + 0.5), col("file_name"), col("pos")]


def dot_with(vector: np.ndarray) -> Column:
    """Return the dot product of each row's sparse vector with a dense vector."""
    weights_sql = ", ".join(f"{weight!r}D" for weight in vector.tolist())
    return array_sum(
        expr(
            f"zip_with(dimensions, weights, (d, weight) -> weight * array({weights_sql})[d])"
        )
    )


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, batch.schema) as writer:
        writer.write(batch)
    return stream.getvalue().to_pybytes()


def prefix_masks(
    requests: pa.RecordBatch, chunks: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask of matching chunks per distinct path prefix, and each request's index into the masks."""
    prefixes = requests["path_prefix"].fill_null("").dictionary_encode()
    masks = [
        pc.starts_with(chunks["file_name"], prefix).to_numpy(False)
        for prefix in prefixes.dictionary.to_pylist()
    ]
    return np.array(masks), prefixes.indices.to_numpy()


def to_dense(
    vectors: pa.RecordBatch, dimensions: pa.Array, dtype: type = np.float64
) -> np.ndarray:
    """Convert sparse vectors to rows of a dense matrix, keeping only the given dimensions."""
    matrix = np.zeros((len(vectors), len(dimensions)), dtype)
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        batch = vectors.slice(start, _ROW_BATCH_SIZE)
        row_idx = np.repeat(
            start + np.arange(len(batch)),
            batch["dimensions"].value_lengths().to_numpy(),
        )
        col_idx = (
            pc.index_in(batch["dimensions"].flatten(), dimensions)
            .fill_null(-1)
            .to_numpy()
        )
        mask = col_idx >= 0
        matrix[row_idx[mask], col_idx[mask]] = (
            batch["weights"].flatten().to_numpy()[mask]
        )
    return matrix


def score_lower_bounds(scores: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return a strict lower bound on each row's top ``limits[i]`` positive scores, allowing for ``hit_order`` rounding."""
    k = min(limits.max(), scores.shape[1])
    top_scores = np.sort(np.partition(scores, -k)[:, -k:])
    return np.maximum(
        top_scores[np.arange(len(top_scores)), -np.minimum(limits, k)] * (limits <= k)
        - 2e-6,
        0,
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``size`` rows. The last batch may be smaller."""
    pending = []
    for batch in _slice_batches(batches, size):
        pending.append(batch)
        if sum(map(len, pending)) >= size:
            combined = pa.concat_batches(pending)
            yield combined[:size]
            pending = [combined[size:]]
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def _serialize_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"block": [serialize_batch(batch)]})
        for batch in _rebatch(batches, size)
    )


def _serialize_requests(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch(batches, size):
        yield pa.record_batch(
            {
                "asked": [serialize_batch(batch)],
                "most_hits": [pc.max(batch["max_hits"]).as_py()],
            }
        )


def _score_pairs(
    scorer: BlockScorer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (
        pair for batch in batches for pair in zip(batch["block"], batch["asked"])
    ):
        chunks, requests = (
            pa.ipc.open_stream(serialized.as_py()).read_next_batch()
            for serialized in pair
        )
        yield _select_top_hits(chunks, requests, scorer(chunks, requests))


def _score_exhaustively(chunks: pa.RecordBatch, requests: pa.RecordBatch) -> Candidates:
    masks, prefix_idx = prefix_masks(requests, chunks)
    dim_batches = _slice_batches(
        [requests["dimensions"].flatten().unique()],
        _MATRIX_CELLS // max(len(chunks), len(requests)),
    )
    scores = (
        sum(to_dense(requests, dims) @ to_dense(chunks, dims).T for dims in dim_batches)
        * masks[prefix_idx]
    )
    request_idx, chunk_idx = np.nonzero(
        scores > score_lower_bounds(scores, requests["max_hits"].to_numpy())[:, None]
    )
    return request_idx, chunk_idx, scores[request_idx, chunk_idx]


def _select_top_hits(
    chunks: pa.RecordBatch, requests: pa.RecordBatch, candidates: Candidates
) -> pa.RecordBatch:
    """Return the top ``max_hits`` candidates per request, ranked as in ``hit_order``."""
    request_idx, chunk_idx, scores = candidates
    chunk_key_ranks = np.argsort(
        pc.sort_indices(chunks, [(name, "ascending") for name in CHUNK_KEY]).to_numpy()
    )
    sort_idx = np.lexsort(
        (chunk_key_ranks[chunk_idx], -np.floor(scores * 1e6 + 0.5), request_idx)
    )
    hit_ranks = np.arange(len(request_idx)) - np.searchsorted(
        request_idx[sort_idx], request_idx[sort_idx]
    )
    top_idx = sort_idx[
        hit_ranks < requests["max_hits"].to_numpy()[request_idx[sort_idx]]
    ]
    return pa.record_batch(
        {
            **{
                name: requests[name].take(request_idx[top_idx])
                for name in ("request_id", "max_hits")
            },
            **{name: chunks[name].take(chunk_idx[top_idx]) for name in CHUNK_KEY},
            "score": scores[top_idx],
        }
    )
