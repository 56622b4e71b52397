"""Rebuild every dataset from its raw source in a single resumable run."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tractwise.concurrency import run_concurrently
from tractwise.jobs import job
from tractwise.plans.buildings import building_damage
from tractwise.plans.flood_zones import flood_zones_load
from tractwise.plans.floodplain import floodplain_load
from tractwise.plans.geography import GEOGRAPHY_TABLES, copy_table
from tractwise.plans.life import life_expectancy_load, life_table_details
from tractwise.plans.needs import neighborhood_needs
from tractwise.plans.radon import radon_results
from tractwise.plans.report_index import report_chunks
from tractwise.plans.report_tables import report_tables
from tractwise.plans.storms import storm_survey
from tractwise.plans.survey import survey_region_extract
from tractwise.plans.web import harvest_linked_files
from tractwise.sources.inputs import create_literal_df
from tractwise.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The datasets are independent. Those with the most steps are listed first so that they are scheduled first.
DATASETS = {
    "radon_results": radon_results,
    "building_damage": building_damage,
    "storm_survey": storm_survey,
    "life_table_details": life_table_details,
    "life_expectancy_load": life_expectancy_load,
    "floodplain_load": floodplain_load,
    "neighborhood_needs": neighborhood_needs,
    "harvest_linked_files": harvest_linked_files,
    "flood_zones_load": flood_zones_load,
    "report_tables": report_tables,
    "report_chunks": report_chunks,
    "survey_region_extract": survey_region_extract,
    **{table: partial(copy_table, table=table) for table in GEOGRAPHY_TABLES},
}
FIRST_RUN = "initial"
FINISHED, FAILED = "finished", "failed"

_LOG_SCHEMA = "run_id string, dataset string, outcome string, row_count bigint, message string, logged_at timestamp"


@job
def rebuild_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str] = tuple(DATASETS),
    run_id: str = FIRST_RUN,
    at_once: int = 6,
) -> DataFrame:
    """Build the datasets and return each one's ``row_count``, which is null if it failed.

    Outcomes are appended to ``run_log``. Rerunning with the same ``run_id`` skips finished datasets; a new
    ``run_id`` triggers a full rebuild. A failed dataset keeps its previous table and doesn't stop the others.
    """
    if unknown := set(datasets) - set(DATASETS):
        raise ValueError(f"Unknown datasets: {', '.join(sorted(unknown))}")
    warehouse = Warehouse(spark, output_dir)
    run_log = warehouse.table("run_log")
    log_lock = Lock()
    run_filter = (col("run_id") == run_id) & col("dataset").isin(*datasets)

    def build_dataset(dataset: str) -> None:
        try:
            outcome = (
                FINISHED,
                DATASETS[dataset](spark, data_dir, warehouse.root).count(),
                None,
            )
        except Exception as error:
            logger.exception("Building %s failed.", dataset)
            outcome = FAILED, None, str(error)
        with log_lock:
            run_log.append(
                create_literal_df(
                    spark, [(run_id, dataset, *outcome, datetime.now(UTC))], _LOG_SCHEMA
                )
            )

    finished = (
        run_log.read().where(run_filter & (col("outcome") == FINISHED)).collect()
        if run_log.exists()
        else []
    )
    pending = [
        name
        for name in dict.fromkeys(datasets)
        if name not in {entry.dataset for entry in finished}
    ]
    run_concurrently(spark, (partial(build_dataset, name) for name in pending), at_once)
    return (
        run_log.read()
        .where(run_filter)
        .groupBy("dataset")
        .agg(F.max("row_count").alias("row_count"))
    )
