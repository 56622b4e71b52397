"""Split texts into overlapping chunks at structural boundaries."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, posexplode_outer, sha2

from tractwise.functions.arrow import apply_scalar_udf, set_default_batch_size

CHUNK_SIZE, CHUNK_OVERLAP = 1500, 200
# Markdown split points in priority order: before a heading, paragraph, line or word.
MARKDOWN_SEPARATORS = ("\n#", "\n\n", "\n", " ")


def chunk_texts(
    documents: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    separators: tuple[str, ...] = MARKDOWN_SEPARATORS,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode ``text`` into one row per chunk, replacing it with ``pos``, ``chunk_text`` and a SHA-256 ``chunk_id``.

    Lengths are in code points. With ``keep_empty``, a document with no chunks yields one row with null chunk columns.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"The overlap ({overlap}) must be at least 0 and below the chunk size ({size})."
        )
    set_default_batch_size(documents.sparkSession)
    split = partial(split_text, size=size, overlap=overlap, separators=separators)
    explode = posexplode_outer if keep_empty else posexplode
    chunks = documents.select(
        "*",
        explode(apply_scalar_udf(split, "array<string>", "text")).alias(
            "pos", "chunk_text"
        ),
    )
    return chunks.drop("text").withColumn("chunk_id", sha2("chunk_text", 256))


def split_text(
    text: str,
    size: int,
    overlap: int,
    separators: tuple[str, ...] = MARKDOWN_SEPARATORS,
) -> list[str]:
    """Split the text at separators and merge the pieces into chunks, each overlapping the end of the previous one."""
    offsets = [0, *_piece_ends(text, 0, len(text), size, separators)]
    chunks, start_idx, end_idx = [], 0, 0
    while end_idx + 1 < len(offsets):
        start_idx = bisect_left(
            offsets,
            max(offsets[end_idx] - overlap, offsets[end_idx + 1] - size),
            start_idx,
        )
        end_idx = bisect_right(offsets, offsets[start_idx] + size) - 1
        chunks.append(text[offsets[start_idx] : offsets[end_idx]])
    return [chunk for chunk in chunks if chunk.strip()]


def _piece_ends(
    text: str, start: int, end: int, size: int, separators: tuple[str, ...]
) -> Iterator[int]:
    """Yield piece end offsets, splitting before the first separator and recursing on oversized pieces with the rest."""
    if end - start <= size:
        yield end
    elif not separators:
        yield from range(start + 1, end + 1)
    else:
        split_pos = text.find(separators[0], start, end)
        while split_pos != -1:
            if split_pos > start:
                yield from _piece_ends(text, start, split_pos, size, separators[1:])
            start = split_pos
            split_pos = text.find(separators[0], split_pos + len(separators[0]), end)
        yield from _piece_ends(text, start, end, size, separators[1:])
