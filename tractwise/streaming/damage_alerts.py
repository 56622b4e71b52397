"""Alerts for buildings that a service reports as damaged."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tractwise.jobs import job
from tractwise.plans.buildings import building_versions
from tractwise.plans.damage import is_damaged
from tractwise.plans.features import NEIGHBOURING_IDS
from tractwise.plans.geography import TractLocator, tract_shapes
from tractwise.storage.buckets import BucketedTable
from tractwise.storage.warehouse import Warehouse
from tractwise.streaming.runner import cached, process_new_files, start_stream

ALERTS_TABLE = "damage_alerts"
RAISED_TABLE = "damage_alerts_raised"
ALERT_KEY = ["id", "geo_id"]


def start_damage_alerts(
    log: DataFrame,
    warehouse: Warehouse,
    tracts: TractLocator,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each (damaged building, tract) pair to ``damage_alerts`` exactly once. Alerts are never retracted.

    ``damage_alerts_raised`` stores the same rows in a fixed number of buckets, so deduplicating a batch reads only
    the buckets that contain its keys.
    """
    alerts = warehouse.table(ALERTS_TABLE)
    observation_cols = ["id", "lon", "lat"]
    raised_alerts = BucketedTable(
        warehouse.table(RAISED_TABLE), expr(f"id DIV {NEIGHBOURING_IDS}")
    )

    def append_new_alerts(batch: DataFrame, batch_id: int) -> None:
        with cached(
            tracts.with_tract(batch, observation_cols).select(*ALERT_KEY).distinct()
        ) as incoming:
            existing = raised_alerts.touched_by(incoming, batch_id)
            raised_alerts.rewrite(
                existing.union(
                    alerts.append(
                        incoming.join(existing, ALERT_KEY, "left_anti"), batch_id
                    )
                ),
                batch_id,
            )

    observations = building_versions(log).where(is_damaged()).select(*observation_cols)
    return start_stream(
        observations, append_new_alerts, warehouse.checkpoint(ALERTS_TABLE), interval
    )


@job
def damage_alert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the page log and return one alert per (damaged building, tract) pair."""
    warehouse = Warehouse(spark, output_dir)
    tracts = TractLocator(tract_shapes(spark, data_dir))
    process_new_files(
        partial(start_damage_alerts, tracts=tracts),
        data_dir,
        "feature_pages",
        warehouse,
    )
    return warehouse.table(RAISED_TABLE).read()
