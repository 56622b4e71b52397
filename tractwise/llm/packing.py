"""Best-fit bin packing of token pieces into training sequences, planned from a histogram of piece lengths.

Pieces of the same length are interchangeable, as are sequences with the same remaining capacity. Best-fit decreasing
can therefore run on counts (Krell et al. 2021), at a cost that depends on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tractwise.llm.frames import broadcast_if_small, materialize
from tractwise.sources.inputs import create_literal_df

_MAX_BROADCAST_RUNS = 1_000_000


class SlotRun(NamedTuple):
    """An assignment of equal-length ``pieces``, from ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Compute best-fit decreasing slot assignments from a histogram of piece lengths.

    Each length adds at most two ranges of identically packed sequences, so there are at most ``2 * capacity ** 2``
    runs.
    """
    runs, next_sequence_id = [], 0
    sequence_ranges: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while n_remaining := count - rank:
            best_fit_index = bisect_left(sequence_ranges, (length,))
            if best_fit_index < len(sequence_ranges):
                free_space, first_sequence, n_sequences = sequence_ranges.pop(
                    best_fit_index
                )
            else:
                free_space = capacity
                first_sequence = next_sequence_id
                n_sequences = -(-n_remaining // (capacity // length))
                next_sequence_id += n_sequences
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    n_filled * per_sequence,
                    per_sequence,
                    first_sequence,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_sequence
            insort(
                sequence_ranges,
                (free_space - per_sequence * length, first_sequence, n_filled),
            )
            if n_filled < n_sequences:
                insort(
                    sequence_ranges,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``(doc_id, piece, length)``. Sequences are filled without gaps.

    Every row gets its own slot, even with a null or duplicate id. Pieces of equal length are assigned to slots in an
    order determined by their ids. Other columns pass through unless they share a name with an output column, and empty
    input returns no rows. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``; ``token_pieces``
    never produces such lengths.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized_pieces = materialize(
        pieces.select(col("length").cast("long"), struct("*").alias("row"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    schema = ", ".join(f"{name} long" for name in SlotRun._fields)
    plan = broadcast_if_small(
        create_literal_df(pieces.sparkSession, plan_slots(histogram, capacity), schema),
        _MAX_BROADCAST_RUNS,
    )
    slots = (
        _rank_within_length(materialized_pieces)
        .join(plan, "length")
        .withColumn("slot", expr("rank - first_rank"))
    )
    return slots.where("slot >= 0 AND slot < pieces").select(
        "row.*",
        expr("first_sequence + slot DIV per_sequence").alias("sequence_id"),
        expr("first_offset + slot % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Salting avoids skew, since most pieces may be full length."""
    n_salts = 8 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn(
        "salt", pmod(xxhash64("row.doc_id", "row.piece"), lit(n_salts))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    rank_in_salt = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", col("earlier") + rank_in_salt - 1
    )
