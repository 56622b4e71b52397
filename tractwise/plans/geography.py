"""Place names, boundaries, containment hierarchy and adjacency."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    flatten,
    forall,
    get,
    inline,
    lit,
    lower,
    pmod,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tractwise.concurrency import run_concurrently
from tractwise.functions.documents import json_positions, with_parsed_json
from tractwise.functions.evaluation import evaluate_once
from tractwise.functions.places import COUNTY_DIGITS, extract_geo_code, is_tract
from tractwise.functions.plane import bounding_box, has_coordinates, ring_of
from tractwise.functions.wkb import wkb_from_geojson
from tractwise.jobs import job
from tractwise.operators.graph import transitive_closure
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.partitioning import repartition_small_scan, repartition_evenly
from tractwise.operators.ranking import first_per_group
from tractwise.operators.spatial_join import PolygonIndex
from tractwise.sources.inputs import read_input
from tractwise.storage.folders import materialize
from tractwise.storage.warehouse import Warehouse

# Maps each geography table to the discriminator column that identifies its row types.
GEOGRAPHY_TABLES = {
    "geography_index": "geo_level",
    "geography_characteristics": "relationship_type",
    "geography_relationships": "relationship_type",
}
GEOJSON_BOUNDARY = "coordinates_geojson"
NO_TRACT = "none"


@job
def place_lookup(
    spark: SparkSession, data_dir: str, name: str = "St. Varren"
) -> DataFrame:
    """Return the places whose name contains ``name``, ignoring case."""
    return read_input(spark, data_dir, "geography_index").where(
        lower("geo_name").contains(name.lower())
    )


def copy_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    """Copy an input table to the warehouse unchanged, under the same name."""
    return (
        Warehouse(spark, output_dir)
        .table(table)
        .replace(read_input(spark, data_dir, table))
    )


@job
def geography_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the geography tables and count each snapshot's rows and distinct places by row type."""
    root = Warehouse(spark, output_dir).root
    snapshots = run_concurrently(
        spark,
        (
            partial(copy_table, spark, data_dir, root, table)
            for table in GEOGRAPHY_TABLES
        ),
    )
    tagged_snapshots = [
        snapshot.select(
            lit(table).alias("table_name"), col(type_column).alias("kind"), "geo_id"
        )
        for snapshot, (table, type_column) in zip(snapshots, GEOGRAPHY_TABLES.items())
    ]
    grouped = reduce(DataFrame.union, tagged_snapshots).groupBy("table_name", "kind")
    return grouped.agg(
        count("*").alias("row_count"), count_distinct("geo_id").alias("place_count")
    )


def read_boundaries(characteristics: DataFrame) -> DataFrame:
    """Return ``(geo_id, value, geometry_type, polygons)`` for each place with a valid GeoJSON boundary.

    A valid boundary is a Polygon or MultiPolygon whose rings are closed and have at least four positions. If a place
    has several, the lexicographically smallest GeoJSON string is kept so the result doesn't depend on row order.
    """

    def is_valid_ring(ring: Column) -> Column:
        return (
            has_coordinates(ring)
            & (array_size(ring) >= 4)
            & (get(ring, 0) == try_element_at(ring, lit(-1)))
        )

    geometry_type = col("geometry_type")
    coordinates = col("coordinates")
    positions = when(geometry_type == "Polygon", array(json_positions(coordinates, 2)))
    positions = positions.when(
        geometry_type == "MultiPolygon", json_positions(coordinates, 3)
    )
    polygons = transform(positions, lambda rings: transform(rings, ring_of))
    is_valid = forall(
        "polygons", lambda rings: (array_size(rings) > 0) & forall(rings, is_valid_ring)
    )
    boundaries = characteristics.where(col("relationship_type") == GEOJSON_BOUNDARY)
    geometries = (
        with_parsed_json(boundaries, "value", "type: string, coordinates: variant")
        .select(
            "geo_id",
            "value",
            col("document.type").alias("geometry_type"),
            "document.coordinates",
        )
        .select(
            "geo_id", "value", geometry_type, evaluate_once(polygons).alias("polygons")
        )
        .where((array_size("polygons") > 0) & is_valid)
    )
    return first_per_group(geometries, ["geo_id"], ["value"])


def tract_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(geo_id, polygons)`` for each tract with a valid boundary."""
    characteristics = repartition_small_scan(
        read_input(spark, data_dir, "geography_characteristics")
    )
    return read_boundaries(characteristics.where(is_tract(col("geo_id")))).select(
        "geo_id", "polygons"
    )


class TractLocator:
    """Point-in-polygon lookup for tracts. Build it once and reuse it across tables or batches."""

    def __init__(self, tracts: DataFrame):
        self._index = PolygonIndex(tracts.withColumnRenamed("geo_id", "shape_id"))

    def with_tract(self, points: DataFrame, keys: list[str]) -> DataFrame:
        """Add the ``geo_id`` of the tract containing each row's ``lon`` and ``lat``, or ``NO_TRACT`` if unmatched."""
        located = self._index.locate(points, keys)
        return located.select(
            *points.columns, coalesce("shape_id", lit(NO_TRACT)).alias("geo_id")
        )


@job
def boundary_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's valid boundary as hex-encoded WKB, with its ring count, point count and bounding box."""
    boundaries = read_boundaries(
        repartition_small_scan(read_input(spark, data_dir, "geography_characteristics"))
    )
    boundaries = boundaries.withColumn("rings", flatten("polygons")).withColumn(
        "points", flatten("rings")
    )
    return boundaries.withColumn("box", bounding_box("points")).select(
        "geo_id",
        "geometry_type",
        F.hex(wkb_from_geojson(col("value"))).alias("wkb_hex"),
        array_size("rings").alias("n_rings"),
        array_size("points").alias("n_points"),
        col("box.west").alias("min_lon"),
        col("box.south").alias("min_lat"),
        col("box.east").alias("max_lon"),
        col("box.north").alias("max_lat"),
    )


@job
def tract_neighbors(spark: SparkSession, data_dir: str, crowded: int = 64) -> DataFrame:
    """Return the pairs of tracts whose boundaries share at least one vertex (queen contiguity).

    Tracts at each vertex are salted into groups of about ``crowded`` to spread hot join keys across tasks.
    """
    positions = inline(flatten(flatten("polygons")))
    vertices = materialize(
        tract_shapes(spark, data_dir).select("geo_id", positions).distinct()
    )
    vertex_counts = vertices.groupBy("x", "y").count().where(col("count") > 1)
    shared = skew_aware_join(vertices, vertex_counts, ["x", "y"]).withColumn(
        "salts", ceil(col("count") / crowded)
    )
    # Use a string join key: floating-point keys would trigger another shuffle, which would coalesce the salted groups.
    shared = shared.withColumn("corner", concat_ws(" ", col("x") + 0.0, col("y") + 0.0))
    tract = col("geo_id")
    neighbor = col("neighbor_id")
    join_keys = ["corner", "salt"]
    salted = shared.select(
        tract, "corner", pmod(xxhash64(tract), "salts").alias("salt")
    )
    replicated = shared.select(
        tract.alias("neighbor_id"),
        "corner",
        expr("explode(sequence(0, salts - 1)) AS salt"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the replicated rows, so a broadcast is unsafe.
    return (
        repartition_evenly(salted, *join_keys)
        .join(replicated.hint("merge"), join_keys)
        .where(tract < neighbor)
        .groupBy(tract, neighbor)
        .agg(count("*").alias("shared_points"))
        .withColumn(
            "same_county",
            extract_geo_code(tract, COUNTY_DIGITS)
            == extract_geo_code(neighbor, COUNTY_DIGITS),
        )
    )


@job
def geography_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's direct and indirect ancestors in the containment hierarchy, with the minimum hop count."""
    relationships = read_input(spark, data_dir, "geography_relationships")
    edges = relationships.where(col("relationship_type") == "Contains").select(
        "geo_id", "related_geo_id"
    )
    return transitive_closure(edges.toDF("source", "target")).toDF(
        "ancestor_id", "geo_id", "hops"
    )
