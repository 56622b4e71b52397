"""Vectorized shingling and set sketches for blocks of texts."""

import numpy as np

from tractwise.llm.arrays import (
    Ragged,
    lower_ascii,
    mix,
    ngram_hashes,
    run_starts,
    word_hashes,
)

PARITY_BITS = 1024


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words is padded to one shingle. A text with no words has no shingles.
    """
    words = word_hashes(lower_ascii(texts))
    padding = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    shingles = ngram_hashes(Ragged.of_sizes(padded, words.sizes + padding), width)
    for row in np.split(shingles.values, shingles.offsets[1:-1]):
        row.sort()
    return shingles.where(run_starts(shingles.values, shingles.rows))


def super_minhash(sets: Ragged, size: int) -> np.ndarray:
    """Compute a SuperMinHash signature (Ertl 2017) of ``size`` values for each set.

    Each element permutes the signature slots and generates the candidate ``j + r`` for its ``j``-th slot, with ``r``
    uniform in [0, 1). Having exactly one low value per element, rather than a random number, reduces variance. Rank
    ``j`` cannot improve on an earlier rank, so processing of a set stops once all its slots are filled.
    """
    unset = np.iinfo(np.uint64).max
    signatures = np.full((len(sets.sizes), size), unset, np.uint64)
    rows = sets.rows
    states = sets.values
    active_sets = sets.sizes > 0
    permutations = starts = None
    for rank in range(size):
        states = mix(states)
        # One Fisher-Yates step. The low bits select the swap index, and the remaining bits give the fraction r.
        slots = rank + ((states & 0xFFFFFF) * (size - rank) >> 24).view(np.int64)
        if rank:
            permutations[starts + slots], slots = (
                permutations[starts + rank],
                permutations[starts + slots],
            )
        np.minimum.at(
            signatures.ravel(), rows * size + slots, states >> 24 | rank << 40
        )
        active_sets[active_sets] = (signatures[active_sets] == unset).any(axis=1)
        if not active_sets.any():
            break
        is_active = active_sets[rows]
        rows, states = rows[is_active], states[is_active]
        # Large sets finish after the first step, so only elements of small sets need their permutations stored.
        permutations, starts = (
            (permutations, starts[is_active])
            if rank
            else _init_permutations(slots[is_active], size)
        )
    return signatures


def _init_permutations(slots: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-element permutations as a flat array, along with their start offsets."""
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(slots)
    )
    starts = np.arange(len(slots)) * size
    permutations[starts + slots] = 0
    return permutations, starts


def band_buckets(signatures: np.ndarray, bands: int) -> Ragged:
    """Hash each signature band to an LSH bucket, salted by position so that each band hashes differently."""
    count, size = signatures.shape
    salted_hashes = mix(mix(signatures) + np.arange(size, dtype=np.uint64))
    return matrix_to_ragged(salted_hashes.reshape(count, bands, -1).sum(axis=2))


def set_digests(sets: Ragged) -> Ragged:
    """Compute an order-independent 128-bit digest of each set."""
    hashes = mix(sets.values)
    return matrix_to_ragged(
        np.stack(
            [sets.sums(hashes, np.uint64), sets.sums(mix(hashes), np.uint64)], axis=1
        )
    )


def parity_sketches(sets: Ragged) -> Ragged:
    """Build a parity bitmap for each set, in which every element toggles one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    bit_indices = sets.rows * PARITY_BITS + (sets.values % PARITY_BITS).view(np.int64)
    bits = np.zeros(len(sets.sizes) * PARITY_BITS, np.uint8)
    np.add.at(bits, bit_indices, np.uint8(1))
    return matrix_to_ragged(np.packbits(bits & 1).reshape(-1, PARITY_BITS // 8))


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
