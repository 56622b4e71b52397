"""Failure and volume metrics for fetch runs, which are sessions of requests to one service.

The stream aggregates requests per service into 30-minute slots. A gap long enough to end a run cannot fit inside a
slot, so runs can be derived exactly from the slots, late requests can extend or merge runs at any time, and the
state per slot is independent of request volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    floor,
    lag,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tractwise.functions.documents import FEATURES_FIELD, with_parsed_json
from tractwise.jobs import job
from tractwise.operators.ranking import latest_per_key
from tractwise.sources.feature_service import SERVICE_KEY
from tractwise.storage.tables import MergedTable
from tractwise.storage.warehouse import Warehouse
from tractwise.streaming.runner import process_new_files, start_stream

# An inactivity gap of more than 30 minutes ends a run.
MAX_GAP_MICROSECONDS = 30 * 60 * 1_000_000


def slots_table(warehouse: Warehouse) -> MergedTable:
    # A slot's request count increases monotonically, so the row with the highest count is the latest.
    return warehouse.merged_table(
        "fetch_slots",
        lambda df: latest_per_key(df, [*SERVICE_KEY, "slot"], ["n_requests"]),
    )


def start_fetch_slots(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of service responses by service and slot, and upsert the totals into ``fetch_slots``."""
    slots = (
        with_parsed_json(log, "body", FEATURES_FIELD)
        .withColumn("n_features", array_size("document.features"))
        .groupBy(
            *SERVICE_KEY,
            floor(unix_micros("fetched_at") / MAX_GAP_MICROSECONDS).alias("slot"),
        )
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("n_requests"),
            count_if(col("n_features").isNull()).alias("n_failed"),
            zeroifnull(F.sum("n_features")).alias("n_features"),
        )
    )
    return start_stream(
        slots,
        slots_table(warehouse).upsert,
        warehouse.checkpoint("fetch_slots"),
        interval,
        "update",
    )


def build_fetch_runs(slots: DataFrame) -> DataFrame:
    """Sessionize slots into runs. Each service has at most 48 slots per day, regardless of request volume."""
    service_window = Window.partitionBy(*SERVICE_KEY).orderBy("slot")
    gap_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(service_window)
    )
    return (
        slots.withColumn("starts_run", gap_micros > MAX_GAP_MICROSECONDS)
        .withColumn("run", count_if("starts_run").over(service_window))
        .groupBy(*SERVICE_KEY, "run")
        .agg(
            F.min("first_at").alias("run_start"),
            F.max("last_at").alias("run_end"),
            *(
                F.sum(name).alias(name)
                for name in ("n_requests", "n_failed", "n_features")
            ),
        )
        .drop("run")
    )


@job
def fetch_health_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the page log and return each service's runs with their request, failure and feature counts."""
    warehouse = Warehouse(spark, output_dir)
    process_new_files(start_fetch_slots, data_dir, "feature_pages", warehouse)
    return build_fetch_runs(slots_table(warehouse).compact())
