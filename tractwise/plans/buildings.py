"""Ingest per-building storm damage estimates from paginated map services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, flatten, parse_json, try_variant_get, when

from tractwise.functions.documents import json_positions
from tractwise.functions.plane import bounding_box, box_centre, has_coordinates, ring_of
from tractwise.jobs import job
from tractwise.operators.partitioning import split_into_batches
from tractwise.operators.ranking import latest_per_key
from tractwise.plans.features import (
    FEATURE_VERSION,
    Attribute,
    FeatureDataset,
    load_logged_features,
    read_page_log,
)
from tractwise.sources.feature_service import PageTransport
from tractwise.storage.tables import MergedTable
from tractwise.storage.warehouse import Warehouse


def _with_centroid(features: DataFrame) -> DataFrame:
    return (
        features.withColumn("rings", try_variant_get("geometry", "$.rings", "variant"))
        .withColumn("points", ring_of(flatten(json_positions(col("rings"), 2))))
        .withColumn("box", when(has_coordinates(col("points")), bounding_box("points")))
        .withColumns(box_centre("box"))
        .drop("rings", "points", "box")
    )


BUILDINGS = FeatureDataset(
    name="damage",
    attributes=(
        Attribute("fid", "fid", "bigint"),
        Attribute("id", "id", "bigint"),
        Attribute("Shape__Area", "shape_area", "decimal(12,6)"),
        Attribute("Shape__Length", "shape_length", "decimal(12,6)"),
        Attribute("damage_pct_0m", "damage_pct_0m", "decimal(12,6)"),
        Attribute("damage_pct_10m", "damage_pct_10m", "decimal(12,6)"),
        Attribute("damage_pct_20m", "damage_pct_20m", "decimal(12,6)"),
        Attribute("damaged", "damaged", "bigint"),
        Attribute("unknown_pct", "unknown_pct", "decimal(12,6)"),
    ),
    with_position=_with_centroid,
)


@job
def building_damage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: PageTransport | None = None,
) -> DataFrame:
    """Fetch damage data and rebuild the typed buildings table, locating each building at its bounding box centre."""
    return load_logged_features(spark, data_dir, output_dir, BUILDINGS, transport)


def building_versions(page_log: DataFrame) -> DataFrame:
    """Return all parseable building versions with a non-null ``id`` from the service response log."""
    return BUILDINGS.features(page_log).where(col("id").isNotNull())


def current_buildings(
    spark: SparkSession, data_dir: str, merged_dir: str | None = None
) -> DataFrame:
    """Return each building's latest version from the ``building_merge`` output in ``merged_dir``, or the log if unset."""
    if merged_dir:
        return _current_table(Warehouse(spark, merged_dir)).read()
    return latest_per_key(
        building_versions(read_page_log(spark, data_dir)), ["id"], FEATURE_VERSION
    )


@job
def building_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert all logged damage pages into one current row per building, and flag changes in damage status.

    The table tracks each building's minimum and maximum ``damaged`` value, so replaying a batch is idempotent.
    """
    table = _current_table(Warehouse(spark, output_dir))
    versions = building_versions(read_page_log(spark, data_dir))
    versions = versions.withColumns(
        {"min_verdict": col("damaged"), "max_verdict": col("damaged")}
    )
    for batch in split_into_batches(versions, col("fetch_id"), batches):
        table.upsert(_merge(batch))
    has_changed = ~col("min_verdict").eqNullSafe(col("max_verdict"))
    return table.compact().select(
        "service_url",
        *BUILDINGS.columns,
        "lon",
        "lat",
        "fetch_id",
        has_changed.alias("verdict_changed")
    )


def footprints(buildings: DataFrame) -> DataFrame:
    """Filter to buildings with a known centre and add the first ring of their geometry as ``polygons``."""
    positions = try_variant_get(
        parse_json("geometry_data"), "$.rings[0]", "array<array<double>>"
    )
    return buildings.where(col("lon").isNotNull()).withColumn(
        "polygons", array(array(ring_of(positions)))
    )


def _current_table(warehouse: Warehouse) -> MergedTable:
    return warehouse.merged_table("damage_current", _merge)


def _merge(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows,
        ["id"],
        FEATURE_VERSION,
        min_verdict=F.min("min_verdict"),
        max_verdict=F.max("max_verdict"),
    )
