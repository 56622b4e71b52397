"""Monthly totals of relief requests, updated incrementally as files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, trunc, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tractwise.functions.times import utc_date
from tractwise.jobs import job
from tractwise.plans.deliveries import summarize_file_validation, is_invalid_file
from tractwise.plans.needs import NEEDS, NEIGHBORHOOD_NEEDS
from tractwise.sources.delimited import GOOD
from tractwise.storage.warehouse import Warehouse
from tractwise.streaming.runner import process_new_files, start_stream

TOTALS_TABLE = "needs_monthly"


def start_needs_totals(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``needs_monthly`` table and log each file with its totals in ``needs_files``.

    Each file is an independent load. Invalid files are excluded from the totals and recorded in ``needs_quarantine``.
    """
    totals, file_log, quarantine = map(
        warehouse.table, (TOTALS_TABLE, "needs_files", "needs_quarantine")
    )
    valid_filter = f"FILTER (WHERE status = '{GOOD}')"
    need_aggs = [
        expr(
            f"struct('{need}' AS need, sum({need}) {valid_filter} AS requests, count({need}) {valid_filter} AS n_records)"
        )
        for need in NEEDS
    ]
    month = trunc(utc_date(F.max("modified_at")), "month").alias("month")

    def update_totals(lines: DataFrame, batch_id: int) -> None:
        file_stats = file_log.append(
            summarize_file_validation(lines, month, array(*need_aggs).alias("sums")),
            batch_id,
        )
        quarantine.append(file_stats.where(is_invalid_file()).drop("sums"), batch_id)
        counts = file_stats.where(~is_invalid_file() & (col("n_records") > 0)).select(
            "month", inline("sums")
        )
        if totals.exists(before=batch_id):
            counts = counts.union(totals.read(before=batch_id))
        updated_totals = counts.groupBy("month", "need").agg(
            zeroifnull(F.sum("requests")).alias("requests"),
            F.sum("n_records").alias("n_records"),
        )
        totals.replace(updated_totals, batch_id)

    return start_stream(
        NEIGHBORHOOD_NEEDS.lines(files),
        update_totals,
        warehouse.checkpoint(TOTALS_TABLE),
        interval,
    )


@job
def needs_arrival_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed files and return relief request totals by month and need type."""
    warehouse = Warehouse(spark, output_dir)
    process_new_files(start_needs_totals, data_dir, "staged_files", warehouse)
    return warehouse.table(TOTALS_TABLE).read()
