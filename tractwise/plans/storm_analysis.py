"""Storm analytics derived from rated damage points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    sequence,
    when,
    zeroifnull,
)

from tractwise.jobs import job
from tractwise.models.completion import TextModel
from tractwise.models.severity import keyword_severity, with_severity
from tractwise.operators.hulls import convex_hulls, hull_area, hull_wkt
from tractwise.operators.ordered import OrderedGroups
from tractwise.operators.partitioning import repartition_evenly
from tractwise.plans.storms import (
    POINT_VERSION,
    current_points,
    export_features,
    point_versions,
    parse_points,
    storm_files,
)
from tractwise.storage.folders import materialize
from tractwise.storage.warehouse import Warehouse

SWATH_KEY = ["event_id", "min_ef"]


def ef_number() -> Column:
    """Parse ratings EF0 to EF5 as integers, returning null for any other rating."""
    return regexp_extract("ef_rating", r"\AEF([0-5])\z", 1).try_cast("int")


@job
def storm_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each storm's maximum rating, peak wind speed and casualties from the latest version of its points."""
    wind_mph = regexp_extract("estimated_windspeed_mph", r"\A[0-9]{1,3}\z", 0).try_cast(
        "int"
    )
    points = current_points(spark, data_dir).where(col("event_id") != "")
    return points.groupBy("event_id").agg(
        count("*").alias("n_points"),
        F.max(ef_number()).alias("max_ef"),
        F.max(wind_mph).alias("max_wind_mph"),
        zeroifnull(F.sum("deaths")).alias("deaths"),
        zeroifnull(F.sum("injuries")).alias("injuries"),
        F.min("survey_date").alias("first_survey"),
        F.max("survey_date").alias("last_survey"),
    )


@job
def storm_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each point's rating across exports, with a validity interval per version."""
    rating = col("ef_rating")
    versions = materialize(
        point_versions(storm_files(spark, data_dir)).select(
            "point_id", rating, *POINT_VERSION
        )
    )
    rating_runs = (
        OrderedGroups.of(versions, ["point_id"], POINT_VERSION)
        .with_run_numbers(rating, rating, "run")
        .rows
    )
    # Duplicate each row into the previous run, whose valid_to is the earliest timestamp of those duplicates.
    is_own_run = col("run") == col("version_no")
    return (
        rating_runs.withColumn(
            "version_no", explode(array("run", col("run") - 1).cast("array<int>"))
        )
        .where(col("version_no") > 0)
        .groupBy("point_id", "version_no")
        .agg(
            F.max(when(is_own_run, rating)).alias("ef_rating"),
            F.min(when(is_own_run, col("modified_at"))).alias("valid_from"),
            F.min(when(~is_own_run, col("modified_at"))).alias("valid_to"),
            count_if(is_own_run).alias("n_rows"),
        )
    )


def swath_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex ``hull`` and count of each storm's distinct point locations at or above each rating."""
    rated_points = current_points(spark, data_dir).where(col("event_id") != "")
    rated_points = (
        rated_points.select("event_id", "lon", "lat", ef_number())
        .toDF("event_id", "x", "y", "ef")
        .dropna()
    )
    locations = rated_points.groupBy("event_id", "x", "y").agg(F.max("ef").alias("ef"))
    return convex_hulls(
        locations.withColumn("min_ef", explode(sequence(lit(0), "ef"))), SWATH_KEY
    )


@job
def storm_swaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storm's damage swaths: the convex hull of its points at or above each rating."""
    return swath_hulls(spark, data_dir).select(
        *SWATH_KEY,
        col("n_points").alias("n_spots"),
        hull_area("hull").alias("area_sq_degrees"),
        hull_wkt(col("hull")).alias("outline_wkt"),
    )


@job
def damage_severity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TextModel = keyword_severity,
) -> DataFrame:
    """Score each distinct damage description and comment pair from 0 to 1 with a text model, and write the scores."""
    scores = _rate_descriptions(
        storm_files(spark, data_dir), ["degree_of_damage", "comments"], model
    )
    return Warehouse(spark, output_dir).table("damage_severity").replace(scores)


@job
def damage_degree_severity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: TextModel = keyword_severity,
) -> DataFrame:
    """Score each degree of damage with a text model. Excluding comments requires far fewer model calls."""
    scores = _rate_descriptions(
        storm_files(spark, data_dir), ["degree_of_damage"], model
    )
    return Warehouse(spark, output_dir).table("damage_degree_severity").replace(scores)


def _rate_descriptions(
    files: DataFrame, text_columns: list[str], model: TextModel
) -> DataFrame:
    """Score each distinct combination of the text columns once, and count its points as ``n_points``."""
    points = parse_points(export_features(files)).where(col("reason").isNull())
    descriptions = repartition_evenly(
        points.groupBy(*text_columns).agg(count("*").alias("n_points"))
    )
    return with_severity(descriptions, concat_ws(" + ", *text_columns), model)
