"""Utilities for splitting rows into partitions, blocks and batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline_outer,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tractwise.storage.folders import materialize

_TASK_BYTES = 1 << 20
# Narrow rows expand to roughly 30x their on-disk size in a hash table.
_GROUPING_BYTES = 4 << 20
# A task that also sorts those rows holds a second copy, so it needs a smaller partition.
_MIN_SORTING_BYTES = 1 << 19
_MAX_SORTING_BYTES = 2 << 20


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive decoding.

    A large input already has enough splits and is not shuffled.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if scan_df.rdd.getNumPartitions() < parallelism
        else scan_df
    )


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows evenly, by ``keys`` if given, before work that is expensive relative to the data size.

    The partition count is explicit because adaptive query execution would otherwise coalesce partitions by size.
    """
    return rows.repartition(estimate_partition_count(rows), *keys)


def repartition_for_aggregation(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by ``keys`` before a high-cardinality aggregation with nearly one group per row.

    Spark would otherwise partially aggregate each whole split in memory. Here the partition count scales with the
    input, regardless of the session's shuffle partition setting. An input that fits one partition is left unchanged.
    """
    num_partitions = 1 + _input_bytes(rows) // _GROUPING_BYTES
    return (
        rows.repartition(
            max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism),
            *keys,
        )
        if num_partitions > 1
        else rows
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at one per megabyte of input but at least one per core."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if shuffle_partitions <= parallelism or rows.isStreaming:
        return max(parallelism, shuffle_partitions)
    return max(parallelism, min(shuffle_partitions, _input_bytes(rows) // _TASK_BYTES))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def count_input_files(rows: DataFrame) -> int:
    """Count the ``inputFiles()`` without fetching each name from the JVM. Return 0 for a streaming DataFrame."""
    return 0 if rows.isStreaming else len(rows._jdf.inputFiles())


def deduplicate_partitioned(
    rows: DataFrame, keys: list[str], few_per_key: bool = False
) -> DataFrame:
    """Deduplicate rows and leave them partitioned by ``keys``, so downstream per-key steps avoid a second shuffle.

    Duplicates are dropped map-side. A key may have any number of duplicates, but its distinct row count must be
    bounded, for example by the number of releases or variables.

    Set ``few_per_key`` for a scan with few rows per key, where map-side deduplication would sort each whole split
    and remove almost nothing. The rows are then shuffled into partitions of bounded size first. All duplicates
    of a key pass through one task, but use no extra memory there.
    """
    if few_per_key:
        return rows.repartition(_sort_partition_count(rows), *keys).distinct()
    grouped_df = rows.groupBy(*keys).agg(
        collect_set(struct(*rows.drop(*keys).columns)).alias("_rows")
    )
    return grouped_df.select(*keys, inline_outer("_rows")).select(*rows.columns)


def with_block_id(rows: DataFrame, order_by: list[str], block_size: int) -> DataFrame:
    """Add a ``block`` ID shared by at most ``block_size`` consecutive rows in sort order."""
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumn(
            "block", expr(f"monotonically_increasing_id() div {block_size}")
        )
    )


def split_into_batches(rows: DataFrame, key: Column, batches: int) -> list[DataFrame]:
    """Split rows into batches by key hash, so that a long backfill keeps its progress if interrupted.

    The rows are materialized once, partitioned by batch, so reading all batches costs one additional scan.
    """
    materialized_df = materialize(
        rows.withColumn("batch_no", pmod(xxhash64(key), lit(batches))), "batch_no"
    )
    return [
        materialized_df.where(col("batch_no") == batch_no).drop("batch_no")
        for batch_no in range(batches)
    ]


def _sort_partition_count(scan_df: DataFrame) -> int:
    """Return the number of partitions to use for sorting a scan.

    Partitions stay small until their count reaches the bypass merge threshold, above which Spark buffers shuffle
    writes. They then grow up to ``_MAX_SORTING_BYTES`` before more are added.
    """
    sc = scan_df.sparkSession.sparkContext
    size_bytes = _input_bytes(scan_df)
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        sc.defaultParallelism,
        min(size_bytes // _MIN_SORTING_BYTES, bypass_threshold),
        1 + size_bytes // _MAX_SORTING_BYTES,
    )


def _input_bytes(rows: DataFrame) -> int:
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
