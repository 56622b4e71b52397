"""Embedding models. A model is any picklable callable that maps a list of texts to a matrix with one row per text."""

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Embedder = Callable[[list[str]], np.ndarray]

TEXTS_PER_CALL = 256
_TERM = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class HashingEmbedder:
    """Embed term counts using feature hashing (Weinberger et al., 2009). Similarity is lexical, not semantic."""

    dimensions: int = 1024

    def __call__(self, texts: list[str]) -> np.ndarray:
        tokenized = [split_terms(text) for text in texts]
        term_to_index = {
            term: int.from_bytes(
                hashlib.md5(term.encode(), usedforsecurity=False).digest()[:4]
            )
            % self.dimensions
            for term in set().union(*tokenized)
        }
        hashed = (
            np.fromiter(map(term_to_index.get, terms), np.intp, len(terms))
            for terms in tokenized
        )
        return np.array(
            [np.bincount(indices, minlength=self.dimensions) for indices in hashed],
            float,
        )


def split_terms(text: str) -> list[str]:
    """Lowercase the text and split it into alphanumeric terms."""
    return _TERM.findall(text.lower())


def embed(text: Column, embedder: Embedder) -> Column:
    """Embed the text as a sparse unit vector: a struct of its non-zero ``dimensions`` and their ``weights``."""

    def embed_batch(texts: pa.Array) -> pa.Array:
        batches = batched(texts.fill_null("").to_pylist(), TEXTS_PER_CALL)
        return pa.concat_arrays(
            [_sparse_unit_vectors(embedder(list(batch))) for batch in batches]
        )

    return arrow_udf(
        embed_batch, "struct<dimensions: array<int>, weights: array<double>>"
    )(text)


def _sparse_unit_vectors(matrix: np.ndarray) -> pa.StructArray:
    matrix = np.asarray(matrix, float)
    rows, dimensions = np.nonzero(matrix)
    weights = matrix[rows, dimensions] / np.linalg.norm(matrix, axis=1)[rows]
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (dimensions.astype(np.int32), weights)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["dimensions", "weights"])
