"""Load flood hazard areas from zipped shapefiles and intersect them with buildings and tracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    get_json_object,
    json_tuple,
    sha2,
    sort_array,
    when,
    zeroifnull,
)

from tractwise.concurrency import run_concurrently
from tractwise.functions.plane import bounding_box, extract_edges
from tractwise.functions.sphere import area_km2
from tractwise.functions.wkb import has_type
from tractwise.jobs import job
from tractwise.operators.overlay import coverage_fractions
from tractwise.operators.partitioning import repartition_small_scan, repartition_evenly
from tractwise.operators.spatial_join import (
    split_into_bands,
    polygon_join,
    polygon_parts,
)
from tractwise.plans.buildings import current_buildings, footprints
from tractwise.plans.geography import tract_shapes
from tractwise.sources.inputs import read_input
from tractwise.sources.landing import list_files, path_matches, read_files, write_files
from tractwise.sources.shapefile import read_layer, register_shapefile_reader
from tractwise.storage.files import FileStore
from tractwise.storage.folders import materialize
from tractwise.storage.warehouse import Warehouse

ARCHIVE_PATTERN = r".*\.zip"
HAZARD_LAYER = "S_FLD_HAZ_AR.shp"
# Layer attributes extracted as columns: area id, zone, subtype and the high-hazard flag.
ZONE_ATTRIBUTES = ("FLD_AR_ID", "FLD_ZONE", "ZONE_SUBTY", "SFHA_TF")
HIGH_HAZARD = "T"


def load_flood_zones(
    landing: FileStore, warehouse: Warehouse, layer: str = HAZARD_LAYER
) -> DataFrame:
    """Overwrite ``flood_zones`` from a folder's archives, recording unreadable ones in ``flood_zone_errors``.

    Also registers the table function ``read_shapefile(path, layer)`` for querying the archives from SQL.
    """
    register_shapefile_reader(warehouse.spark)
    archives = (
        list_files(warehouse.spark, landing)
        .where(path_matches(ARCHIVE_PATTERN))
        .select("relative_path")
    )
    records, errors = read_layer(read_files(archives, landing), layer)
    zones, _ = warehouse.replace_all(
        {"flood_zones": _with_zone_columns(records), "flood_zone_errors": errors}
    )
    return zones


@job
def flood_zones_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str = HAZARD_LAYER,
) -> DataFrame:
    """Load flood hazard geometries and attributes from every archive in the landing folder."""
    warehouse = Warehouse(spark, output_dir)
    write_files(
        repartition_small_scan(_read_archives(spark, data_dir)),
        warehouse.files("landing"),
    )
    zones = load_flood_zones(warehouse.files("landing"), warehouse, layer)
    return zones.withColumn("wkb", F.hex("wkb")).withColumnRenamed("wkb", "wkb_hex")


@job
def flood_archive_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layer: str = HAZARD_LAYER,
) -> DataFrame:
    """Summarize each landed archive using the SQL table function, without loading any tables.

    An archive that is unreadable or lacks the layer has an ``error`` and null counts.
    """
    landing = Warehouse(spark, output_dir).files("landing")
    write_files(repartition_small_scan(_read_archives(spark, data_dir)), landing)
    register_shapefile_reader(spark)
    records = spark.sql(
        "SELECT * FROM {archives} LEFT JOIN LATERAL read_shapefile(file_url, {layer})",
        archives=repartition_evenly(
            list_files(spark, landing).where(path_matches(ARCHIVE_PATTERN)),
            "relative_path",
        ),
        layer=layer,
    )
    count_conditions = {
        "n_areas": col("wkb").isNotNull(),
        "n_multipart": has_type(col("wkb"), "MultiPolygon"),
        "n_high_hazard": get_json_object("properties", "$.SFHA_TF") == HIGH_HAZARD,
    }
    counts = (
        when(count("error") == 0, count_if(name)).alias(name)
        for name in count_conditions
    )
    return (
        records.withColumns(count_conditions)
        .groupBy("relative_path", "size_bytes")
        .agg(*counts, F.min("error").alias("error"))
    )


def staged_flood_zones(
    spark: SparkSession, data_dir: str, with_polygons: bool = True
) -> DataFrame:
    """Read the areas that a load would store directly from the archive table, optionally with ``polygons``."""
    records, _ = read_layer(
        _read_archives(spark, data_dir), HAZARD_LAYER, with_polygons=with_polygons
    )
    return _with_zone_columns(records)


@job
def flood_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flood hazard areas by zone and subtype."""
    zones = staged_flood_zones(spark, data_dir, with_polygons=False)
    return zones.groupBy("fld_zone", "zone_subty").agg(count("*").alias("row_count"))


@job
def flood_zone_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the mapped area of each flood zone in square kilometres. Overlapping areas each count in full."""
    areas = staged_flood_zones(spark, data_dir).select(
        "fld_zone", area_km2("polygons").alias("km2")
    )
    return areas.groupBy("fld_zone").agg(
        count("*").alias("n_areas"),
        F.sum("km2").alias("total_km2"),
        F.max("km2").alias("largest_km2"),
    )


@job
def buildings_in_flood_zones(
    spark: SparkSession, data_dir: str, merged_dir: str | None = None
) -> DataFrame:
    """Return buildings whose footprint intersects or touches a flood hazard area, with the matching zones."""
    building_footprints = footprints(current_buildings(spark, data_dir, merged_dir))
    buildings = polygon_parts(building_footprints.select("id", "damaged", "polygons"))
    # Archives contain duplicate areas. Deduplicate before the spatial join, but include the duplicates in the count.
    areas = staged_flood_zones(spark, data_dir).groupBy(
        sha2("wkb", 256).alias("outline"), "fld_zone", "sfha_tf"
    )
    areas = polygon_parts(
        areas.agg(count("*").alias("copies"), any_value("polygons").alias("polygons"))
    )
    return (
        polygon_join(buildings, split_into_bands(areas))
        .select("a.id", "a.damaged", "b.outline", "b.fld_zone", "b.sfha_tf", "b.copies")
        .distinct()
        .groupBy("id", "damaged")
        .agg(
            F.sum("copies").alias("n_areas"),
            array_join(sort_array(collect_set("fld_zone")), ",").alias("zones"),
            bool_or(col("sfha_tf").eqNullSafe(HIGH_HAZARD)).alias("high_hazard"),
        )
    )


@job
def tract_flood_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each tract's area covered by high-hazard flood areas, to within 0.0001."""
    rings = "flatten(polygons)"
    boundary_columns = (
        col("geo_id").alias("shape_id"),
        extract_edges(rings).alias("edges"),
        bounding_box(f"flatten({rings})").alias("box"),
    )
    tracts, zones = run_concurrently(
        spark,
        [
            lambda: materialize(
                tract_shapes(spark, data_dir).select(*boundary_columns)
            ),
            lambda: staged_flood_zones(spark, data_dir),
        ],
    )
    hazards = zones.where(col("sfha_tf") == HIGH_HAZARD).groupBy(
        sha2("wkb", 256).alias("outline")
    )
    hazards = hazards.agg(any_value("polygons").alias("polygons")).drop("outline")
    coverage = coverage_fractions(tracts, polygon_parts(hazards))
    return tracts.join(coverage, "shape_id", "left").select(
        col("shape_id").alias("geo_id"), zeroifnull("share").alias("flood_share")
    )


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "staged_files").where(
        path_matches(ARCHIVE_PATTERN)
    )


def _with_zone_columns(records: DataFrame) -> DataFrame:
    attributes = json_tuple("properties", *ZONE_ATTRIBUTES).alias(
        *map(str.lower, ZONE_ATTRIBUTES)
    )
    return records.select(
        *records.drop("properties").columns,
        attributes,
        col("properties").alias("raw_metadata"),
    )
