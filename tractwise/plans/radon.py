"""Ingest and analyze home radon tests from paginated map services."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    percentile_approx,
    stack,
    substring,
    trim,
    when,
    zeroifnull,
)

from tractwise.functions.documents import json_number
from tractwise.functions.numbers import percent
from tractwise.functions.plane import bounding_box, box_centre
from tractwise.jobs import job
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.ordered import exact_medians
from tractwise.operators.partitioning import split_into_batches
from tractwise.operators.proximity import join_within_distance
from tractwise.operators.ranking import latest_per_key
from tractwise.plans.features import (
    FEATURE_VERSION,
    Attribute,
    FeatureDataset,
    load_logged_features,
    read_page_log,
)
from tractwise.plans.geography import TractLocator, tract_shapes
from tractwise.sources.feature_service import PageTransport
from tractwise.sources.inputs import create_literal_df
from tractwise.storage.declared import TableDefinition, Field
from tractwise.storage.folders import materialize
from tractwise.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The radon level, in picocuries per litre, at or above which a home needs mitigation.
ACTION_LEVEL = 4.0
TEST_KEY = ["service_url", "object_id"]

ELIGIBLE_ZIPS = TableDefinition(
    "eligible_zip_codes",
    "ZIP codes whose residents may claim compensation for radiation exposure",
    (
        Field("zip_code", "string", "Five digits"),
        Field("region_label", "string", "The district it lies in"),
    ),
)
# The eligible ZIP codes, in the two batches in which they were designated.
ELIGIBLE_BATCHES = (
    [(f"{code:05d}", "North Varren") for code in range(101, 116)],
    [(f"{code:05d}", "Varren City") for code in (116, 117)]
    + [(f"{code:05d}", "Varren Shore") for code in range(127, 131)],
)


def _with_point(features: DataFrame) -> DataFrame:
    x, y = col("x"), col("y")
    points = features.withColumns(
        {axis: json_number(col("geometry"), f"$.{axis}") for axis in "xy"}
    )
    return points.withColumns(
        {"lon": when(y.isNotNull(), x), "lat": when(x.isNotNull(), y)}
    ).drop("x", "y")


RADON = FeatureDataset(
    name="radon",
    attributes=(
        Attribute("OBJECTID", "object_id", "bigint"),
        Attribute("City", "city", "string"),
        Attribute("Zip", "zip_code", "string"),
        Attribute("Analysis_Date", "date", "bigint"),
        Attribute("Final_Result", "final_result", "double"),
        Attribute("County", "county", "string"),
        Attribute("Loc_Code", "loc_code", "string"),
        Attribute("Test_Year", "test_year", "bigint"),
        Attribute("Valid_Test", "valid_test", "string"),
    ),
    with_position=_with_point,
)


@job
def radon_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: PageTransport | None = None,
) -> DataFrame:
    """Fetch from the radon services and rebuild the typed table of tests. ``date`` stays in epoch milliseconds."""
    tests = load_logged_features(spark, data_dir, output_dir, RADON, transport)
    logger.info("The table of radon tests has %d rows.", tests.count())
    return tests


def latest_tests(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each test. Idempotent and safe to apply incrementally."""
    return latest_per_key(
        versions.where(col("object_id").isNotNull()), TEST_KEY, FEATURE_VERSION
    )


@job
def radon_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert all logged radon pages, including those not reached by pagination, into one current row per test."""
    table = Warehouse(spark, output_dir).merged_table("radon_current", latest_tests)
    versions = RADON.features(read_page_log(spark, data_dir)).drop("geometry_data")
    for batch in split_into_batches(versions, col("fetch_id"), batches):
        table.upsert(latest_tests(batch))
    return table.compact().select(
        "service_url", *RADON.columns, "lon", "lat", "fetch_id"
    )


def is_valid_test() -> Column:
    return col("valid_test").isin("Y", "y") & (col("final_result") >= 0)


def valid_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tests whose latest version is marked valid and has a non-negative reading."""
    return latest_tests(RADON.features(read_page_log(spark, data_dir))).where(
        is_valid_test()
    )


@job
def eligible_zip_radon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: Sequence[list[tuple[str, str]]] = ELIGIBLE_BATCHES,
) -> DataFrame:
    """Write the ZIP codes eligible for exposure compensation, and join them to their aggregated radon results."""
    lookup = Warehouse(spark, output_dir).declare(ELIGIBLE_ZIPS)
    for batch_idx, batch in enumerate(batches):
        write = lookup.append if batch_idx else lookup.replace
        write(create_literal_df(spark, batch, "zip_code string, region_label string"))
    zip_codes = [code for batch in batches for code, _ in batch]
    tests = valid_tests(spark, data_dir).withColumn(
        "zip_code", substring("zip_code", 1, 5)
    )
    zip_stats = (
        tests.where(col("zip_code").isin(zip_codes))
        .groupBy("zip_code")
        .agg(*_result_aggregates())
    )
    return (
        lookup.read()
        .join(zip_stats, "zip_code", "left")
        .fillna(0, ["n_tests", "n_high"])
    )


@job
def radon_county_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by county and test year, with the exact median and the share at or above the action level."""
    keys = ["county", "test_year"]
    result = col("final_result")
    county = coalesce(nullif(lower(trim("county")), lit("")), lit("unknown"))
    tests = valid_tests(spark, data_dir).where(col("test_year").isNotNull())
    tests = materialize(tests.select(county.alias("county"), "test_year", result))
    county_stats = tests.groupBy(*keys).agg(
        *_result_aggregates(), F.max(result).alias("max_result")
    )
    return county_stats.join(
        exact_medians(tests, keys, "final_result", "median_result"), keys
    ).select(
        *keys,
        "n_tests",
        "mean_result",
        "median_result",
        "max_result",
        percent(col("n_high"), col("n_tests")).alias("pct_high"),
    )


@job
def radon_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the readings per floor and overall, within a rank error of 0.1%."""
    scopes = stack(
        lit(2), lit("floor"), coalesce("loc_code", lit("")), lit("all"), lit("")
    )
    quantiles = percentile_approx(
        "final_result", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        valid_tests(spark, data_dir)
        .select(scopes.alias("scope", "loc_code"), "final_result")
        .groupBy("scope", "loc_code")
        .agg(
            count("*").alias("n_tests"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("results"),
        )
        .select("*", explode_outer("results").alias("percentile", "result"))
        .select("scope", "loc_code", "percentile", "n_tests", "result")
    )


def radon_per_tract(tests: DataFrame, tracts: TractLocator) -> DataFrame:
    """Return the test count, high-reading count and mean reading per tract. Each test is counted once."""
    tests_with_tract = tracts.with_tract(
        tests.select(*TEST_KEY, "lon", "lat", "final_result"), TEST_KEY
    )
    return tests_with_tract.groupBy("geo_id").agg(*_result_aggregates())


@job
def radon_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join valid tests to tracts and aggregate the results per tract."""
    return radon_per_tract(
        valid_tests(spark, data_dir), TractLocator(tract_shapes(spark, data_dir))
    )


@job
def radon_interpolation(
    spark: SparkSession, data_dir: str, radius_m: float = 2000, nearest_m: float = 50
) -> DataFrame:
    """Interpolate the radon level at the centre of each tract's bounding box from the tests within ``radius_m``.

    Uses inverse distance weighting (power 2), with distances clamped to a minimum of ``nearest_m``.
    """
    boxes = tract_shapes(spark, data_dir).select(
        "geo_id", bounding_box("flatten(flatten(polygons))").alias("box")
    )
    centres = materialize(boxes.withColumns(box_centre("box")).drop("box"))
    sites = valid_tests(spark, data_dir).groupBy(
        col("lon").alias("site_lon"), col("lat").alias("site_lat")
    )
    sites = sites.agg(count("*").alias("n_tests"), F.sum("final_result").alias("total"))
    weight = greatest("distance_m", lit(nearest_m)) ** -2
    nearby_sites = join_within_distance(
        centres.select("lon", "lat").distinct(), sites, radius_m
    ).groupBy("lon", "lat")
    estimates = nearby_sites.agg(
        F.sum("n_tests").alias("n_tests"),
        (F.sum(weight * col("total")) / F.sum(weight * col("n_tests"))).alias(
            "estimate"
        ),
    )
    tract_estimates = skew_aware_join(centres, estimates, ["lon", "lat"], "left")
    return tract_estimates.select(
        "geo_id", zeroifnull("n_tests").alias("n_tests"), "estimate"
    )


def _result_aggregates() -> list[Column]:
    return [
        count("*").alias("n_tests"),
        count_if(col("final_result") >= ACTION_LEVEL).alias("n_high"),
        avg("final_result").alias("mean_result"),
    ]
