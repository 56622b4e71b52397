"""An embedding model fitted to the corpus using latent semantic analysis (Deerwester et al., 1990)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.models.embedding import TEXTS_PER_CALL, HashingEmbedder

_TERM_COUNT_EMBEDDER = HashingEmbedder()


@dataclass(frozen=True)
class TopicEmbedder:
    """Project term counts onto the corpus's top latent topics, so co-occurring words get similar embeddings."""

    projection: np.ndarray

    def __call__(self, texts: list[str]) -> np.ndarray:
        return np.log1p(_TERM_COUNT_EMBEDDER(texts)) @ self.projection


def fit_topics(texts: DataFrame, topics: int = 256) -> TopicEmbedder:
    """Fit a topic embedder to a single-column DataFrame of texts.

    Each task accumulates a term co-occurrence matrix whose size is independent of the corpus, and
    the matrices are summed with ``treeAggregate``.
    """
    partial_sums = texts.mapInArrow(_sum_co_occurrences, "sums binary").rdd.map(
        lambda row: np.frombuffer(row.sums)
    )
    sums = np.zeros(
        (_TERM_COUNT_EMBEDDER.dimensions + 2, _TERM_COUNT_EMBEDDER.dimensions)
    )
    sums.flat = partial_sums.treeAggregate(0.0, np.add, np.add, depth=4)
    co_occurrences = sums[:-2]
    doc_freq = sums[-2]
    n_texts = sums[-1]
    idf = np.log((n_texts + 1) / (doc_freq + 0.5))
    eigenvalues, eigenvectors = np.linalg.eigh(co_occurrences * np.outer(idf, idf))
    eigenvectors = eigenvectors * (eigenvalues > eigenvalues[-1] * 1e-10)
    return TopicEmbedder(idf[:, None] * eigenvectors[:, -topics:])


def _sum_co_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(
        (_TERM_COUNT_EMBEDDER.dimensions + 2, _TERM_COUNT_EMBEDDER.dimensions)
    )
    for texts in batched(
        (text for batch in batches for text in batch[0].to_pylist()), TEXTS_PER_CALL
    ):
        log_counts = np.log1p(_TERM_COUNT_EMBEDDER(list(texts)))
        sums[:-2] += log_counts.T @ log_counts
        sums[-2] += (log_counts > 0).sum(axis=0)
        sums[-1] += len(texts)
    yield pa.record_batch({"sums": [sums.tobytes()]})
