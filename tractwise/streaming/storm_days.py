"""Damage report counts per storm and day, updated incrementally from overlapping exports."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tractwise.functions.times import utc_date
from tractwise.jobs import job
from tractwise.operators.ranking import latest_per_key
from tractwise.plans.storm_analysis import ef_number
from tractwise.plans.storms import point_versions
from tractwise.storage.tables import MergedTable
from tractwise.storage.warehouse import Warehouse
from tractwise.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    process_new_files,
    start_stream,
)

STRONG_EF = 2


def daily_counts_table(warehouse: Warehouse) -> MergedTable:
    # A day's report count increases monotonically, so the row with the highest count is the latest.
    return warehouse.merged_table(
        "storm_days",
        lambda df: latest_per_key(df, ["event_id", "survey_day"], ["n_reports"]),
    )


def start_daily_counts(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``storm_days`` table, deduplicating reports across exports.

    Reports can arrive arbitrarily late, which rules out a watermark. Every report therefore stays in the state
    store, which RocksDB keeps on disk.
    """
    points = point_versions(files).where(
        (col("event_id") != "") & col("survey_date").isNotNull()
    )
    reports = points.select("event_id", "point_id", "survey_date", "ef_rating")
    counts = (
        reports.mapInArrow(_deduplicate_locally, reports.schema)
        .dropDuplicates()
        .groupBy("event_id", utc_date(col("survey_date")).alias("survey_day"))
        .agg(
            count("*").alias("n_reports"),
            count_if(ef_number() >= STRONG_EF).alias("n_strong"),
            F.max("survey_date").alias("last_survey"),
        )
    )
    upsert_batch = daily_counts_table(warehouse).upsert
    checkpoint = warehouse.checkpoint("storm_days")
    return start_stream(
        counts, upsert_batch, checkpoint, interval, "update", ROCKSDB_STATE_SETTINGS
    )


@job
def storm_daily_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the exports and return counts of distinct reports and strong (EF2+) reports per storm and day."""
    warehouse = Warehouse(spark, output_dir)
    process_new_files(start_daily_counts, data_dir, "storm_files", warehouse)
    return daily_counts_table(warehouse).compact()


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    Streaming ``dropDuplicates`` runs only after the shuffle, which would send every copy of a report to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
