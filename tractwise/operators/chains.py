"""Traversal of forward-linked chains, such as the offsets of a paginated API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr, inline, lit, when

from tractwise.functions.arrow import apply_scalar_udf
from tractwise.storage.folders import materialize

_VISITS_TYPE = "array<struct<entry: bigint, position: bigint, step_no: bigint>>"


def follow_chains(
    starts: DataFrame, steps: DataFrame, span: int = 1 << 18, fan_out: int = 1 << 10
) -> DataFrame:
    """Return ``(chain, position, step_no)`` for every position each chain visits.

    ``starts`` has one ``(chain, position, step_no)`` row per chain. ``steps`` has at most one
    ``(chain, position, next)`` row per position, with ``next > position``. A chain ends at the first position
    with no outgoing step.

    Each task processes at most ``span`` positions of a chain. Longer chains are first reduced to jumps between
    blocks, which are traversed recursively in blocks ``fan_out`` times as wide to find each block's entry point.
    """
    max_position = steps.agg(F.max("next")).first()[0] or 0
    return _traverse_chains(
        starts, steps.withColumn("length", lit(1)), span, fan_out, max_position
    )


def _traverse_chains(
    starts: DataFrame, steps: DataFrame, span: int, fan_out: int, max_position: int
) -> DataFrame:
    is_block_exit = _block_id("position", span) != _block_id("entry", span)
    if max_position >= span:
        cross_block_steps = steps.where(
            _block_id("position", span) != _block_id("next", span)
        )
        entries = (
            starts.select("chain", "position")
            .union(cross_block_steps.select("chain", "next"))
            .distinct()
        )
        exits = _walk_blocks(entries.withColumn("step_no", lit(0)), steps, span).where(
            is_block_exit
        )
        jumps = materialize(exits.toDF("chain", "position", "next", "length"))
        starts = _traverse_chains(
            starts, jumps, min(span * fan_out, max_position + 1), fan_out, max_position
        )
    return _walk_blocks(starts, steps, span).where(~is_block_exit).drop("entry")


def _walk_blocks(starts: DataFrame, steps: DataFrame, span: int) -> DataFrame:
    """Return ``(chain, entry, position, step_no)`` from each start through the first position outside its block."""
    combined = starts.unionByName(steps, allowMissingColumns=True)
    is_start = col("next").isNull()
    blocks = combined.groupBy("chain", _block_id("position", span)).agg(
        collect_list(when(is_start, array("position", "step_no"))).alias("starts"),
        collect_list(when(~is_start, array("position", "next", "length"))).alias(
            "steps"
        ),
    )
    return blocks.select(
        "chain", inline(apply_scalar_udf(_walk, _VISITS_TYPE, "starts", "steps"))
    )


def _walk(
    starts: list[list[int]], steps: list[list[int]]
) -> list[tuple[int, int, int]]:
    successors = {
        position: (next_position, length) for position, next_position, length in steps
    }
    visits = []
    for entry, step_no in starts:
        position = entry
        visits.append((entry, position, step_no))
        while position in successors:
            position, length = successors[position]
            step_no += length
            visits.append((entry, position, step_no))
    return visits


def _block_id(column: str, span: int) -> Column:
    return expr(f"`{column}` div {span}")
