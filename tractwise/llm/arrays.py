"""Vectorized NumPy operations on batches of texts and their word hashes, avoiding per-row Python loops."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows. Row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(
            values, np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build one row of bytes per Arrow string or binary value. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> "Ragged":
        """Build one row of consecutive integers for each start and size."""
        offsets = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def sums(self, weights: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum ``weights`` per row. ``weights`` must be aligned with ``values``."""
        totals = np.zeros(len(self.offsets) - 1, dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_lists(self) -> pa.Array:
        """Convert each row to an Arrow list. uint64 hashes are viewed as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most ``limit``. An oversized row gets its own slice."""
    totals = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first row and wherever any column differs from the previous row."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values."""
    return np.diff(np.flatnonzero(run_starts(*columns)), append=len(columns[0]))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including one past the end, with zero padding."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))


def lower_ascii(texts: Ragged) -> Ragged:
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values + is_upper * np.uint8(32), texts.offsets)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)


def find_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets, grouped by text, and the lengths of the maximal runs of True in ``mask``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    last_indices = np.flatnonzero(mask & ~continues_run[1:])
    return (
        Ragged(starts, np.searchsorted(starts, texts.offsets)),
        last_indices - starts + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = sliding_uint64(data)
    hashes = (
        mix(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    chunk_indices = Ragged.ranges(1, (lengths[long_spans] - 1) // 8)
    spans = np.repeat(long_spans, chunk_indices.sizes)
    byte_offsets = 8 * chunk_indices.values
    chunks = (
        windows[starts[spans] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - byte_offsets, 8)]
    )
    hashes[long_spans] += chunk_indices.sums(
        mix(mix(chunks) + byte_offsets.view(np.uint64)), np.uint64
    )
    return hashes


def word_hashes(texts: Ragged) -> Ragged:
    """Split each text on ASCII whitespace and hash each word."""
    starts, lengths = find_runs(texts, is_word_byte(texts.values))
    return Ragged(hash_spans(texts.values, starts.values, lengths), starts.offsets)


def sliding_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Extend sliding-window hashes from ``covered`` items to ``width`` items by repeatedly doubling the window."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix(hashes[:-step] ^ np.uint64(covered)) + hashes[step:]
        covered = covered + step
    return hashes


def ngram_hashes(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` words in each row, in order."""
    starts = Ragged.ranges(words.offsets[:-1], np.maximum(words.sizes - width + 1, 0))
    return Ragged(sliding_hashes(words.values, width)[starts.values], starts.offsets)
