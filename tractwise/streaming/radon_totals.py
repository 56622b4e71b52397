"""Radon totals per ZIP code, updated incrementally as new pages, duplicates and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_substr, when
from pyspark.sql.streaming import StreamingQuery

from tractwise.jobs import job
from tractwise.plans.features import FEATURE_VERSION, NEIGHBOURING_IDS
from tractwise.plans.radon import (
    ACTION_LEVEL,
    RADON,
    TEST_KEY,
    is_valid_test,
    latest_tests,
)
from tractwise.storage.buckets import BucketedTable
from tractwise.storage.warehouse import Warehouse
from tractwise.streaming.runner import cached, process_new_files, start_stream

TOTALS_TABLE = "radon_zip_totals"


def start_radon_totals(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``radon_zip_totals`` table. A newer version of a test retracts the previous one from the totals.

    State is stored as test counts per ZIP code and reading because counts, unlike floating-point sums, can be
    retracted exactly. Tests and counts are bucketed, and each batch processes only the affected buckets.
    """
    id_range = expr(f"object_id DIV {NEIGHBOURING_IDS}")
    tests = BucketedTable(
        warehouse.table("radon_streamed_tests"), "service_url", id_range
    )
    readings = BucketedTable(warehouse.table("radon_zip_readings"), "zip5")
    totals = warehouse.table(TOTALS_TABLE)

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        with cached(latest_tests(batch)) as incoming:
            existing = tests.touched_by(incoming, batch_id)
            merged = tests.rewrite(
                latest_tests(existing.unionByName(incoming)), batch_id
            )
        with cached(
            _sum_test_counts(
                _to_signed_readings(merged, 1).union(_to_signed_readings(existing, -1))
            ).where("n_tests != 0")
        ) as deltas:
            counts = readings.rewrite(
                _sum_test_counts(readings.touched_by(deltas, batch_id).union(deltas)),
                batch_id,
            )
        updated_totals = _compute_zip_totals(counts.where("n_tests > 0"))
        if totals.exists(before=batch_id):
            updated_totals = updated_totals.union(
                totals.read(before=batch_id).join(counts, "zip5", "left_anti")
            )
        totals.replace(updated_totals, batch_id)

    versions = RADON.features(log).select(
        *TEST_KEY, *FEATURE_VERSION, "zip_code", "final_result", "valid_test"
    )
    return start_stream(
        versions, update_totals, warehouse.checkpoint(TOTALS_TABLE), interval
    )


@job
def radon_page_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the page log and return the valid test count, high reading count and mean reading per ZIP code."""
    warehouse = Warehouse(spark, output_dir)
    process_new_files(start_radon_totals, data_dir, "feature_pages", warehouse)
    return warehouse.table(TOTALS_TABLE).read()


def _to_signed_readings(tests: DataFrame, sign: int) -> DataFrame:
    zip5 = coalesce(regexp_substr("zip_code", lit("^[0-9]{5}")), lit("unknown"))
    return tests.where(is_valid_test()).select(
        zip5.alias("zip5"), "final_result", lit(sign).alias("n_tests")
    )


def _sum_test_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy("zip5", "final_result").agg(
        F.sum("n_tests").alias("n_tests")
    )


def _compute_zip_totals(readings: DataFrame) -> DataFrame:
    n_tests = col("n_tests")
    result = col("final_result")
    return readings.groupBy("zip5").agg(
        F.sum(n_tests).alias("n_tests"),
        F.sum(when(result >= ACTION_LEVEL, n_tests).otherwise(0)).alias("n_high"),
        (F.sum(result * n_tests) / F.sum(n_tests)).alias("mean_result"),
    )
