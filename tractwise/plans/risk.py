"""Tract-level risk profile that joins all datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank, when, zeroifnull

from tractwise.concurrency import run_concurrently
from tractwise.functions.places import (
    COUNTY_DIGITS,
    extract_geo_code,
    is_tract,
    place_id,
)
from tractwise.jobs import job
from tractwise.plans.buildings import current_buildings
from tractwise.plans.damage import damage_per_tract
from tractwise.plans.floodplain import tract_exposure
from tractwise.plans.geography import TractLocator, tract_shapes
from tractwise.plans.life import current_life_expectancy
from tractwise.plans.radon import radon_per_tract, valid_tests
from tractwise.plans.survey import survey_place_profile
from tractwise.sources.inputs import read_input
from tractwise.storage.warehouse import Warehouse

LATEST_RELEASE = date(2024, 12, 31)


def tract_profiles(
    spark: SparkSession, data_dir: str, release: date = LATEST_RELEASE
) -> DataFrame:
    """Return population, income, employment and poverty metrics per tract for one release."""
    return survey_place_profile(spark, data_dir).where(
        is_tract(col("geo_id")) & (col("date") == release)
    )


@job
def tract_risk_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: date = LATEST_RELEASE,
    merged_dir: str | None = None,
) -> DataFrame:
    """Write one row per tract with its poverty, life expectancy, flood exposure, radon level and storm damage."""
    life_expectancy, exposure, locator = run_concurrently(
        spark,
        [
            lambda: current_life_expectancy(spark, data_dir),
            lambda: tract_exposure(spark, data_dir),
            lambda: TractLocator(tract_shapes(spark, data_dir)),
        ],
    )
    tracts = read_input(spark, data_dir, "geography_index").where(
        is_tract(col("geo_id"))
    )
    for metrics in (
        tract_profiles(spark, data_dir, release),
        life_expectancy,
        exposure.select(place_id(col("tract_id")).alias("geo_id"), "people_1pct"),
        radon_per_tract(valid_tests(spark, data_dir), locator),
        damage_per_tract(current_buildings(spark, data_dir, merged_dir), locator),
    ):
        tracts = tracts.join(metrics, "geo_id", "left")
    # Tract codes within a county have six digits, which bounds the size of each window partition.
    county_window = Window.partitionBy(
        extract_geo_code(col("geo_id"), COUNTY_DIGITS)
    ).orderBy(F.round("pct_poor", 6).desc())
    profile = tracts.select(
        "geo_id",
        "geo_name",
        "population",
        "pct_poor",
        "life_expectancy",
        "people_1pct",
        col("mean_result").alias("mean_radon"),
        zeroifnull("n_buildings").alias("n_buildings"),
        zeroifnull("n_damaged").alias("n_damaged"),
        when(col("pct_poor").isNotNull(), rank().over(county_window))
        .cast("bigint")
        .alias("poverty_rank"),
    )
    return Warehouse(spark, output_dir).table("tract_risk_profile").replace(profile)
