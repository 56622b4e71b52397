"""Exact substring deduplication: remove long passages that occur more than once in a corpus (Lee et al. 2022)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, flatten, lit

from tractwise.functions.arrow import apply_scalar_udf
from tractwise.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize,
    select_keyed_texts,
    join_lookup,
    text_or_empty,
    with_struct_fields,
    working_tables,
)
from tractwise.llm.repeats import SHARD_PASSAGES, RepeatSearch, merged

_REMOVAL_SCHEMA = "removed array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_passages: int = SHARD_PASSAGES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``removed`` (the merged byte spans), ``kept_bytes`` (the remaining bytes) and ``kept_text`` (those bytes
    decoded, dropping partial characters). All occurrences are removed, so no tie-breaking is needed. Occurrences may
    overlap or be in the same document. Matching runs on the input only, not on the text left after removal.

    Texts shorter than ``min_bytes`` are unchanged, and nulls become empty. Duplicate rows of at least ``min_bytes`` are
    emptied. Null and duplicate ids, column name conflicts and empty tables follow the conventions in ``tractwise.llm``.
    """
    streams = select_keyed_texts(docs).select(
        *DOCUMENT_KEY_COLUMNS, col("text").cast("binary").alias("data")
    )
    streams = streams.withColumns(
        dict.fromkeys(["scope", "owner"], lit(0).cast("long"))
    )
    with working_tables() as store:
        spans = RepeatSearch(min_bytes, shard_passages=shard_passages).spans(
            streams, DOCUMENT_KEY_COLUMNS, store
        )
        spans_by_doc = materialize(
            spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                collect_list(array("start", "end")).alias("removed")
            )
        )
    # UDFs over the same columns share a Python worker. Passing one's result to the other would need a second worker.
    inputs = text_or_empty().cast("binary"), flatten("removed")
    kept_text = apply_scalar_udf(
        lambda *row: _cut(*row)[1].decode(errors="ignore"), "string", *inputs
    )
    docs = join_lookup(docs, spans_by_doc, document_key(), "left").withColumn(
        "kept_text", kept_text
    )
    return with_struct_fields(
        docs,
        apply_scalar_udf(_cut, _REMOVAL_SCHEMA, *inputs),
        ["removed", "kept_bytes"],
    )


def _cut(data: bytes, edges: list[int] | None) -> tuple[list[tuple[int, int]], bytes]:
    if not edges:
        return [], data
    removed_spans = merged(list(zip(edges[::2], edges[1::2])))
    starts, ends = zip(*removed_spans)
    return removed_spans, b"".join(
        data[start:end] for start, end in zip((0, *ends), (*starts, len(data)))
    )
