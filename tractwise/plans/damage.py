"""Building damage analysis: tract and grid aggregates, spatial clusters, and comparison with ground survey ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tractwise.concurrency import run_concurrently
from tractwise.functions.numbers import percent
from tractwise.jobs import job
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.proximity import cluster_by_distance, join_nearest
from tractwise.operators.ranking import top_per_group
from tractwise.plans.buildings import current_buildings
from tractwise.plans.geography import TractLocator, tract_shapes
from tractwise.plans.storms import current_points
from tractwise.storage.folders import materialize


def is_damaged() -> Column:
    return col("damaged") == 1


def damage_per_tract(buildings: DataFrame, tracts: TractLocator) -> DataFrame:
    """Aggregate counts, damaged area and percent damaged by tract. The percentage excludes null ``damaged`` values."""
    buildings_with_tract = tracts.with_tract(
        buildings.select("id", "lon", "lat", "damaged", "shape_area"), ["id"]
    )
    damaged_area = zeroifnull(F.sum(when(is_damaged(), col("shape_area"))))
    return buildings_with_tract.groupBy("geo_id").agg(
        count("*").alias("n_buildings"),
        count_if(is_damaged()).alias("n_damaged"),
        damaged_area.cast("decimal(22,6)").alias("damaged_area"),
        percent(count_if(is_damaged()), count("damaged")).alias("pct_damaged"),
    )


@job
def damage_by_tract(
    spark: SparkSession, data_dir: str, merged_dir: str | None = None
) -> DataFrame:
    """Assign each assessed building to the tract containing its centre, and aggregate damage by tract."""
    return damage_per_tract(
        current_buildings(spark, data_dir, merged_dir),
        TractLocator(tract_shapes(spark, data_dir)),
    )


@job
def damage_grid(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: Sequence[int] = (16, 128, 1024),
    merged_dir: str | None = None,
) -> DataFrame:
    """Count assessed and damaged buildings per grid cell at several zoom levels for a heat map."""
    resolution = col("cells_per_degree")
    return (
        current_buildings(spark, data_dir, merged_dir)
        .where(col("lon").isNotNull())
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            resolution,
            floor(col("lon") * resolution).alias("cell_x"),
            floor(col("lat") * resolution).alias("cell_y"),
        )
        .agg(
            count("*").alias("n_buildings"),
            count_if(is_damaged()).alias("n_damaged"),
            F.max("damage_pct_0m").alias("max_damage"),
        )
    )


@job
def damage_clusters(
    spark: SparkSession,
    data_dir: str,
    link_m: float = 50,
    merged_dir: str | None = None,
) -> DataFrame:
    """Cluster damaged buildings by distance for recovery crews. Each cluster's ID is its smallest building ID."""
    damaged = current_buildings(spark, data_dir, merged_dir).where(is_damaged())
    members = cluster_by_distance(
        materialize(damaged.select("id", "lon", "lat").dropna()), link_m
    )
    clusters = (
        members.dropna()
        .groupBy("group")
        .agg(F.min("id").alias("first_id"), count("*").alias("size"))
    )
    return skew_aware_join(members, clusters, ["group"], "left").select(
        "id",
        coalesce("first_id", "id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


@job
def nearest_storm_point(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 100,
    merged_dir: str | None = None,
) -> DataFrame:
    """Join each building to the nearest ground survey point within ``radius_m`` to compare the two assessments."""
    site_cols = [
        "point_id",
        "ef_rating",
        col("lon").alias("site_lon"),
        col("lat").alias("site_lat"),
    ]
    buildings, sites = run_concurrently(
        spark,
        [
            lambda: materialize(
                current_buildings(spark, data_dir, merged_dir).select(
                    "id", "damaged", "lon", "lat"
                )
            ),
            lambda: materialize(current_points(spark, data_dir).select(*site_cols)),
        ],
    )
    nearest = join_nearest(buildings, sites, radius_m, tie_break="point_id")
    return nearest.select("id", "damaged", "point_id", "ef_rating", "distance_m")


@job
def damage_inspection_sample(
    spark: SparkSession,
    data_dir: str,
    per_stratum: int = 20,
    seed: int = 0,
    merged_dir: str | None = None,
) -> DataFrame:
    """Return a random sample of buildings stratified by service and damage status, with sampling weights.

    Rows are selected by a hash of the seed and building ID, so the sample is reproducible on any cluster.
    """
    stratum_cols = ["service_url", "damaged"]
    buildings = materialize(
        current_buildings(spark, data_dir, merged_dir)
        .where(col("damaged").isin(0, 1))
        .select("id", *stratum_cols)
    )
    sample = top_per_group(
        buildings, stratum_cols, [xxhash64(lit(seed), "id"), "id"], per_stratum
    )
    stratum_size = col("stratum_size")
    return sample.join(
        buildings.groupBy(*stratum_cols).agg(count("*").alias("stratum_size")),
        stratum_cols,
    ).select(
        "id",
        *stratum_cols,
        stratum_size,
        (stratum_size / least(stratum_size, lit(per_stratum))).alias("weight")
    )
