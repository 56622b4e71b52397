"""Count 63-bit keys extracted from texts, such as words or byte contexts, and sum their weights per document.

The weight table grows with the corpus, so it is never collected in full. A fixed number of the most frequent keys (the
head) covers nearly all occurrences and is broadcast. This also removes the skewed keys from the join on the long tail.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, log2

from tractwise.llm.arrays import Ragged, run_starts
from tractwise.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    Materializer,
    select_keyed_texts,
    join_lookup,
    iter_text_blocks,
    text_or_empty,
    with_text_metrics,
)

HEAD_KEYS = 1 << 18
_MAX_PENDING_KEYS = 1 << 21

KeyExtractor = Callable[[Ragged], Ragged]


def count_keys(
    docs: DataFrame, is_training: Column, extract_keys: KeyExtractor
) -> DataFrame:
    """Count each ``key``'s occurrences in all documents (``seen``) and in those matching ``is_training`` (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            flags = batch["training"].to_numpy(zero_copy_only=False)
            for keys in map(extract_keys, iter_text_blocks(batch["text"])):
                block_flags, flags = np.split(flags, [len(keys.sizes)])
                pending.append(
                    np.unique(
                        keys.values << 1 | np.repeat(block_flags, keys.sizes),
                        return_counts=True,
                    )
                )
                if sum(len(counts) for _, counts in pending) >= _MAX_PENDING_KEYS:
                    yield _merge_counts(pending)
                    pending = []
        if pending:
            yield _merge_counts(pending)

    texts = docs.select(
        text_or_empty().alias("text"), is_training.eqNullSafe(True).alias("training")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "key long, seen long, count long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("count").alias("count")
    )


def sum_weights(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    head_keys: int,
    store: Materializer,
) -> DataFrame:
    """Return ``n_keys`` and the summed key weights for each distinct ``DOCUMENT_KEY_COLUMNS`` value.

    Every column of ``table`` except ``key`` and ``seen`` is treated as a weight.
    """
    weight_names = table.drop("key", "seen").columns
    head = _select_frequent_keys(table, head_keys).toArrow()
    # Append a zero weight for keys outside the head, which ``get_indexer`` maps to index -1.
    weights = {name: np.append(head[name].to_numpy(), 0.0) for name in weight_names}
    head_broadcast = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(head["key"].to_numpy().astype(np.uint64)), weights)
    )

    def sum_head_weights(texts: Ragged) -> dict:
        keys, (index, columns) = extract_keys(texts), head_broadcast.value
        positions = index.get_indexer(keys.values)
        sums = {name: keys.sums(column[positions]) for name, column in columns.items()}
        return {
            **sums,
            "n_keys": keys.sizes,
            "rare": keys.where(positions < 0).to_lists(),
        }

    schema = ", ".join(
        [
            "n_keys long",
            "rare array<long>",
            *(f"{name} double" for name in weight_names),
        ]
    )
    head_sums = store(
        with_text_metrics(select_keyed_texts(docs), sum_head_weights, schema)
        .drop("text")
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
    )
    # Force a sort-merge join: Spark estimates the rare keys' size from the compressed arrays and might broadcast them.
    rare_weights = join_lookup(
        head_sums.select(*DOCUMENT_KEY_COLUMNS, explode("rare").alias("key")),
        table.hint("merge"),
        ["key"],
    )
    contributions = head_sums.drop("rare").unionByName(
        rare_weights.select(*DOCUMENT_KEY_COLUMNS, *weight_names),
        allowMissingColumns=True,
    )
    return contributions.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("n_keys", *weight_names))
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Merge partial counts by key. The lowest bit of each packed key flags occurrences in training documents."""
    packed_keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(packed_keys)
    keys = packed_keys[order] >> 1
    sorted_counts = counts[order]
    is_training = packed_keys[order] & 1 == 1
    starts = np.flatnonzero(run_starts(keys))
    totals = {
        "seen": np.add.reduceat(sorted_counts, starts),
        "count": np.add.reduceat(sorted_counts * is_training, starts),
    }
    return pa.record_batch({"key": keys[starts].view(np.int64), **totals})


def _select_frequent_keys(table: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent keys, using a log-scale histogram to avoid a global sort."""
    frequency_bucket = floor(8 * log2("seen"))
    cumulative_keys, min_bucket = 0, np.inf
    for bucket, n_keys in sorted(
        table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (cumulative_keys := cumulative_keys + n_keys) <= limit:
            min_bucket = bucket
    return table.where(frequency_bucket >= min_bucket)
