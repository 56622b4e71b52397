"""Running totals and consecutive run numbering over groups of any size.

A regular window processes each group in a single task. Here the rows are range-partitioned into slices of
roughly equal size, so a skewed group spans many tasks. Window functions run within each slice, and per-slice
summary rows carry the state across slice boundaries.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tractwise.operators.lookups import skew_aware_join
from tractwise.storage.folders import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_offsets(
    df: DataFrame, order_by: list[str], size: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``size`` over all preceding rows. A size of 1 gives a zero-based row index."""
    partitioned_df = _range_partition(df, order_by)
    totals = dict(
        partitioned_df.groupBy("_slice").agg(zeroifnull(F.sum(size))).collect()
    )
    offsets = accumulate(
        (totals.get(slice_id, 0) for slice_id in range(max(totals, default=0))),
        initial=0,
    )
    slice_offsets = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    local_sum = F.sum(size).over(
        Window.partitionBy("_slice").orderBy(*order_by).rowsBetween(*_PRECEDING_FRAME)
    )
    return partitioned_df.withColumn(
        output_col, slice_offsets[col("_slice")] + zeroifnull(local_sum)
    ).drop("_slice")


class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order_by``, which must be unique within each group."""

    def __init__(self, partitioned_df: DataFrame, keys: list[str], order_by: list[str]):
        self._sliced = partitioned_df
        self._keys = keys
        self._order = order_by
        self._part = [*keys, "_slice"]
        self._inside = Window.partitionBy(*self._part).orderBy(*order_by)
        self._across = Window.partitionBy(*keys).orderBy("_slice")

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order_by: list[str]) -> "OrderedGroups":
        """Range-partition the rows by the key and ordering columns. Keys must not be null."""
        return cls(_range_partition(df, [*keys, *order_by]), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_slice")

    def with_running_total(self, value: Column, output_col: str) -> "OrderedGroups":
        """Add the sum of ``value`` over the group's preceding rows, excluding the current row."""
        totals = self._sliced.groupBy(*self._part).agg(F.sum(value).alias("total"))
        offset = F.sum("total").over(self._across.rowsBetween(*_PRECEDING_FRAME))
        local_sum = F.sum(value).over(self._inside.rowsBetween(*_PRECEDING_FRAME))
        return self._with_sum(
            output_col, self._sliced.withColumn(output_col, local_sum), totals, offset
        )

    def with_run_numbers(
        self, head: Column, tail: Column, output_col: str
    ) -> "OrderedGroups":
        """Number each group's runs from 1. A row continues a run if its ``head`` equals the previous row's ``tail``."""
        head = struct(head.alias("value"))
        tail = struct(tail.alias("value"))
        sort_key = struct(*self._order)
        flagged_df = self._sliced.withColumn(
            output_col, ~head.eqNullSafe(lag(tail).over(self._inside))
        )
        summaries = flagged_df.groupBy(*self._part).agg(
            count_if(output_col).alias("runs"),
            min_by(head, sort_key).alias("head"),
            max_by(tail, sort_key).alias("tail"),
        )
        summaries = summaries.withColumn(
            "continues", col("head").eqNullSafe(lag("tail").over(self._across))
        )
        preceding_runs = zeroifnull(
            F.sum("runs").over(self._across.rowsBetween(*_PRECEDING_FRAME))
        )
        offset = preceding_runs - count_if("continues").over(
            self._across.rowsBetween(*_CUMULATIVE_FRAME)
        )
        local_run_number = count_if(output_col).over(
            self._inside.rowsBetween(*_CUMULATIVE_FRAME)
        )
        return self._with_sum(
            output_col,
            flagged_df.withColumn(output_col, local_run_number),
            summaries,
            offset,
        )

    def _with_sum(
        self,
        output_col: str,
        partial_df: DataFrame,
        summaries: DataFrame,
        offset: Column,
    ) -> "OrderedGroups":
        joined_df = partial_df.join(
            summaries.select(*self._part, offset.alias("_carried")), self._part
        )
        total = zeroifnull(output_col) + zeroifnull("_carried")
        return OrderedGroups(
            joined_df.withColumn(output_col, total).drop("_carried"),
            self._keys,
            self._order,
        )


def exact_medians(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median from cumulative counts, since Spark's ``median`` buffers a group in memory."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_count"))
    ranked_df = (
        OrderedGroups.of(counts, keys, [value_col])
        .with_running_total(col("_count"), "_below")
        .rows
    )
    group_sizes = ranked_df.groupBy(*keys).agg(F.sum("_count").alias("_size"))
    midpoint = col("_size") / 2
    middle_values = skew_aware_join(ranked_df, group_sizes, keys).where(
        midpoint.between(col("_below"), col("_below") + col("_count"))
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))


def _range_partition(df: DataFrame, order_by: list[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep them stable across reads and retries.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
