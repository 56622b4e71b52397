"""Helpers for starting streaming queries and reading input tables as streams."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tractwise.operators.partitioning import count_input_files, estimate_partition_count
from tractwise.sources.inputs import input_path, read_input
from tractwise.storage.folders import hadoop_path
from tractwise.storage.warehouse import Warehouse

_MAX_FILES_PER_BATCH = 10_000
# State is unbounded without a watermark, so store it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = RLock()


def process_new_files(
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    data_dir: str,
    table: str,
    warehouse: Warehouse,
) -> None:
    """Stream an input table's unprocessed files and block until the query finishes.

    A query commits every state partition in every batch, and adaptive query execution can't coalesce them, so the
    partition count is sized to the table on the first run. If the table will grow significantly, call
    ``start_query`` directly to use the session's shuffle partition count instead.
    """
    spark = warehouse.spark
    with _override_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": estimate_partition_count(
                read_input(spark, data_dir, table)
            )
        },
    ):
        query = start_query(read_input_stream(spark, data_dir, table), warehouse)
    query.awaitTermination()


def read_input_stream(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> DataFrame:
    """Read an input table as a file stream in modification-time order, targeting up to ``batches`` micro-batches."""
    df = read_input(spark, data_dir, table)
    location = input_path(data_dir, table)
    file_system, path = hadoop_path(spark, location)
    # The file source requires a directory or glob, so a single-file table uses a glob matching only that file.
    source = (
        location
        if file_system.isDirectory(path)
        else f"{location[:-1]}[{location[-1]}]"
    )
    files_per_batch = min(
        math.ceil(count_input_files(df) / batches) or 1, _MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    The query triggers every ``interval`` indefinitely or, if none is given, processes the available data and stops.
    After a restart, the last batch may be replayed with the same id. Using that id as the version of every
    table write makes the replay idempotent. ``settings`` apply only to this query.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    with _override_settings(stream.sparkSession, settings or {}):
        return writer.trigger(**trigger).foreachBatch(write_batch).start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch for reuse. This gives Spark its size, so a small batch can be broadcast in joins."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)
