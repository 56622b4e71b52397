"""Landing folder reports: file listing, dry-run load validation and unmatched join keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from tractwise.concurrency import run_concurrently
from tractwise.functions.places import BLOCK_GROUP_NAMESPACE, place_id
from tractwise.jobs import job
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.partitioning import repartition_small_scan
from tractwise.plans.deliveries import (
    summarize_file_validation,
    is_invalid_file,
    staged_records,
)
from tractwise.plans.floodplain import FLOODPLAIN
from tractwise.plans.life import LIFE_EXPECTANCY, LIFE_TABLES
from tractwise.plans.needs import NEIGHBORHOOD_NEEDS
from tractwise.sources.inputs import read_input
from tractwise.sources.landing import (
    extract_delivery_name,
    list_files,
    path_matches,
    write_files,
)
from tractwise.storage.folders import materialize
from tractwise.storage.warehouse import Warehouse

CSV_LOADS = {
    "life_expectancy_load": LIFE_EXPECTANCY,
    "life_table_details": LIFE_TABLES,
    "floodplain_load": FLOODPLAIN,
    "neighborhood_needs": NEIGHBORHOOD_NEEDS,
}


@job
def stage_listing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = ".*A.CSV.*",
) -> DataFrame:
    """Restore the landing folder from its archive, list its files and flag the paths that match ``pattern``.

    Object stores set a restored file's timestamp to the upload time, so ``modified_at`` comes from the archive.
    """
    archive = read_input(spark, data_dir, "staged_files")
    landing = Warehouse(spark, output_dir).files("landing")
    write_files(repartition_small_scan(archive), landing)
    archive_timestamps = archive.select(
        "relative_path", col("modified_at").alias("archived_at")
    )
    return (
        list_files(spark, landing)
        .join(archive_timestamps, "relative_path", "left")
        .select(
            "relative_path",
            "file_url",
            "size_bytes",
            coalesce("archived_at", "modified_at").alias("modified_at"),
            path_matches(pattern).alias("matches_pattern"),
        )
    )


@job
def csv_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all CSV loads, reporting each file's record count, errors and whether its delivery would abort."""
    matches = (
        when(path_matches(dataset.path_pattern), load_name)
        for load_name, dataset in CSV_LOADS.items()
    )
    matching_loads = array_compact(array(*matches))
    # Partition the files by load in a single scan, so each load reads only its own partition.
    files = materialize(
        read_input(spark, data_dir, "staged_files").withColumn(
            "load", explode(matching_loads)
        ),
        "load",
    )
    file_summaries = [
        summarize_file_validation(
            dataset.lines(files.where(col("load") == load_name))
        ).select(lit(load_name).alias("dataset"), "*")
        for load_name, dataset in CSV_LOADS.items()
    ]
    file_summaries = materialize(reduce(DataFrame.union, file_summaries))
    with_delivery = file_summaries.withColumn(
        "delivery", extract_delivery_name(col("relative_path"))
    )
    load_statuses = with_delivery.groupBy("dataset", "delivery").agg(
        bool_or(is_invalid_file()).alias("load_aborts")
    )
    return skew_aware_join(
        with_delivery, load_statuses, ["dataset", "delivery"]
    ).select(*file_summaries.columns, "load_aborts")


@job
def geo_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's place ids missing from the geography index, which an inner join would silently drop."""
    life_expectancy, floodplain = run_concurrently(
        spark,
        [
            lambda: staged_records(spark, data_dir, LIFE_EXPECTANCY),
            lambda: staged_records(spark, data_dir, FLOODPLAIN),
        ],
    )
    sources = [
        read_input(spark, data_dir, "survey_series").select(
            lit("survey").alias("source"), "geo_id"
        ),
        life_expectancy.select(lit("life_expectancy"), place_id(col("tract_id"))),
        floodplain.select(
            lit("floodplain"), place_id(col("bgrp"), BLOCK_GROUP_NAMESPACE)
        ),
    ]
    id_counts = (
        reduce(DataFrame.union, sources)
        .dropna()
        .groupBy("source", "geo_id")
        .agg(count("*").alias("n_rows"))
    )
    unmatched = id_counts.join(
        read_input(spark, data_dir, "geography_index"), "geo_id", "left_anti"
    )
    return unmatched.select("source", "geo_id", "n_rows")
