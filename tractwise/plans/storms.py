"""Ingestion of field-surveyed storm damage points from GeoJSON exports that embed attributes in a markup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    to_json,
    trim,
    when,
    zeroifnull,
)

from tractwise.functions.documents import explode_features, normalize_json_string
from tractwise.functions.evaluation import evaluate_all_once
from tractwise.functions.markup import (
    is_well_formed,
    extract_markup_properties,
    repair_markup,
)
from tractwise.functions.numbers import any_parse_failed, parse_as
from tractwise.functions.times import parse_utc_time
from tractwise.functions.wkb import wkb_from_geojson
from tractwise.jobs import job
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.ordered import with_offsets
from tractwise.operators.partitioning import (
    split_into_batches,
    repartition_small_scan,
    repartition_evenly,
)
from tractwise.operators.ranking import latest_per_key
from tractwise.sources.inputs import read_input
from tractwise.storage.folders import materialize
from tractwise.storage.tables import LoadLog, MergedTable
from tractwise.storage.warehouse import Warehouse

# Maps GeoJSON feature properties to column names.
FEATURE_PROPERTIES = {
    "Name": "event_name",
    "altitudeMode": "altitude_mode",
    "tessellate": "tessellate",
    "extrude": "extrude",
    "visibility": "visibility",
}
# Point schema. Each column is parsed from the markup key of the same name, unless overridden in MARKUP_KEYS.
POINT_FIELDS = {
    "point_id": "string",
    "comments": "string",
    "damage_dir": "string",
    "deaths": "bigint",
    "degree_of_damage": "string",
    "estimated_windspeed_mph": "string",
    "ef_rating": "string",
    "event_date": "timestamp",
    "event_id": "string",
    "injuries": "bigint",
    "lat": "double",
    "lon": "double",
    "office": "string",
    "qc": "string",
    "survey_date": "timestamp",
    "survey_type": "string",
}
MARKUP_KEYS = {"estimated_windspeed_mph": "estimated_windspeed_(mph)"}
# A point's latest version comes from the newest export. Ties break on the greatest path, then the last file position.
POINT_VERSION = ["modified_at", "relative_path", "pos"]

_CURRENT_FIELDS = [
    "point_id",
    "event_id",
    "ef_rating",
    "estimated_windspeed_mph",
    "degree_of_damage",
    "comments",
    "deaths",
    "injuries",
    "lat",
    "lon",
    "survey_date",
]


def export_rows(files: DataFrame) -> DataFrame:
    """Return one row per feature with ``pos``, a WKB ``location``, its properties and the repaired ``description_str``.

    A file without features yields one row with a null ``pos``; ``n_features`` is also null if the file is unreadable.
    Rows are repartitioned so that the markup of a very large export is parsed in parallel.
    """
    properties_ddl = ", ".join(
        f"{name}: string" for name in (*FEATURE_PROPERTIES, "description")
    )
    exploded = explode_features(
        files, f"struct<properties: struct<{properties_ddl}>, geometry: variant>"
    )
    return repartition_evenly(exploded, "relative_path", "pos").select(
        *exploded.drop("feature").columns,
        wkb_from_geojson(to_json("feature.geometry")).alias("location"),
        *(
            normalize_json_string(f"feature.properties.{name}").alias(column)
            for name, column in FEATURE_PROPERTIES.items()
        ),
        repair_markup(
            trim(normalize_json_string("feature.properties.description"))
        ).alias("description_str"),
    )


def export_features(files: DataFrame) -> DataFrame:
    """Return ``export_rows`` without the placeholder rows for empty or unreadable files."""
    return export_rows(files).where(col("pos").isNotNull())


def with_item_number(materialized_df: DataFrame) -> DataFrame:
    """Add a sequential, 1-based ``item_number`` to materialized features, ordered by path and position.

    Only the per-file feature counts are sorted, which avoids a global sort of the features.
    """
    counts = materialized_df.where(col("pos") == 0).select(
        "relative_path", "n_features"
    )
    offsets = with_offsets(counts, ["relative_path"], col("n_features"), "offset").drop(
        "n_features"
    )
    features = skew_aware_join(
        materialized_df.where(col("pos").isNotNull()), offsets, ["relative_path"]
    )
    return features.select(
        (col("offset") + col("pos") + 1).alias("item_number"), "*"
    ).drop("offset")


def parse_points(features: DataFrame) -> DataFrame:
    """Parse each feature's markup into a ``properties`` map and typed columns, with a ``reason`` if it is rejected."""
    keys = col("table.keys")
    markup_error = (
        when(col("description_str").isNull(), "no_description")
        .when(keys.isNull(), "malformed")
        .when(array_size(array_distinct(keys)) < array_size(keys), "repeated_key")
        .when(array_size(keys) == 0, "no_pairs")
    )
    typed_columns, raw_numeric_exprs = {}, {}
    for column, data_type in POINT_FIELDS.items():
        raw_expr = f"properties['{MARKUP_KEYS.get(column, column)}']"
        typed_columns[column] = (
            parse_utc_time(expr(raw_expr))
            if data_type == "timestamp"
            else parse_as(raw_expr, data_type)
        )
        if data_type in ("bigint", "double"):
            raw_numeric_exprs[column] = f"nullif({raw_expr}, '')"
    reject_reason = coalesce(
        "markup_fault", when(any_parse_failed(raw_numeric_exprs), "bad_number")
    )
    return (
        features.withColumn("table", extract_markup_properties(col("description_str")))
        .withColumn("markup_fault", markup_error)
        .withColumn(
            "properties",
            when(col("markup_fault").isNull(), map_from_arrays(keys, "table.values")),
        )
        .withColumns(typed_columns)
        .select(
            *features.columns,
            evaluate_all_once(
                *typed_columns, "properties", reject_reason.alias("reason")
            ),
        )
    )


def point_versions(files: DataFrame) -> DataFrame:
    """Return all valid versions of the exported points that have a point ID."""
    return _filter_valid_points_with_id(parse_points(export_features(files)))


def storm_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_input(spark, data_dir, "storm_files"))


def current_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each point, read directly from the exports."""
    return latest_per_key(
        point_versions(storm_files(spark, data_dir)), ["point_id"], POINT_VERSION
    )


@job
def storm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the exports into numbered features with geometry, repaired markup and a ``well_formed`` flag."""
    return with_item_number(
        materialize(export_rows(storm_files(spark, data_dir)))
    ).select(
        "item_number",
        "relative_path",
        "pos",
        F.hex("location").alias("location_hex"),
        *FEATURE_PROPERTIES.values(),
        "description_str",
        is_well_formed(col("description_str")).alias("well_formed"),
    )


@job
def storm_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each feature's markup into key-value pairs. Features with duplicate keys produce no rows."""
    points = with_item_number(
        _materialize_points(storm_files(spark, data_dir), "properties")
    )
    return points.select(
        "item_number", explode("properties").alias("property_key", "property_value")
    )


@job
def storm_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features excluded from the typed table, with their rejection reasons."""
    return _get_rejected_points(
        with_item_number(_materialize_points(storm_files(spark, data_dir), "reason"))
    )


def load_exports(files: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Rebuild the typed table ``storm_points`` from ``(relative_path, modified_at, body)`` files, parsing each once.

    Also writes ``storm_raw`` with one document per file, ``storm_quarantine`` with the rejected features
    and ``storm_unreadable_files``. Returns the typed table, and all ``export_rows`` with a rejection ``reason`` column.
    """
    typed_columns = ["location", *POINT_FIELDS, "properties"]
    parsed_rows = _materialize_points(
        warehouse.table("storm_raw").replace(files),
        "modified_at",
        "reason",
        *typed_columns,
    )
    points = with_item_number(parsed_rows)
    valid_points, *_ = warehouse.replace_all(
        {
            "storm_points": points.where("reason IS NULL").select(
                "item_number", "relative_path", "pos", *typed_columns
            ),
            "storm_quarantine": _get_rejected_points(points),
            "storm_unreadable_files": parsed_rows.where(
                col("n_features").isNull()
            ).select("relative_path", "modified_at"),
        }
    )
    return valid_points, parsed_rows


@job
def storm_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into a typed table of storm damage points. Re-exported points are not deduplicated."""
    points, _ = load_exports(storm_files(spark, data_dir), Warehouse(spark, output_dir))
    return points.select(
        "item_number",
        "relative_path",
        F.hex("location").alias("location_hex"),
        *POINT_FIELDS,
    )


def current_points_table(warehouse: Warehouse) -> MergedTable:
    return warehouse.merged_table("storm_current", _merge_points)


def merge_exports(files: DataFrame, warehouse: Warehouse, batches: int = 1) -> None:
    """Upsert exports into the table of current points. Each export is identified by its path and applied only once."""
    table = current_points_table(warehouse)
    load_log = LoadLog(table)
    if table.exists():
        files = files.join(load_log.read(), "relative_path", "left_anti")
    points = parse_points(export_rows(files)).select(
        *_CURRENT_FIELDS, *POINT_VERSION, "reason"
    )
    for batch in split_into_batches(points, col("relative_path"), batches):
        load_log.announce(batch.where(zeroifnull("pos") == 0).select("relative_path"))
        table.upsert(
            _merge_points(
                _filter_valid_points_with_id(batch).withColumn("n_versions", lit(1))
            )
        )


@job
def storm_point_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge overlapping exports into one current row per point, with its version count."""
    warehouse = Warehouse(spark, output_dir)
    merge_exports(storm_files(spark, data_dir), warehouse, batches)
    return (
        current_points_table(warehouse)
        .compact()
        .select(*_CURRENT_FIELDS, "relative_path", "n_versions")
    )


def _materialize_points(files: DataFrame, *columns: str) -> DataFrame:
    return materialize(
        parse_points(export_rows(files)).select(
            "relative_path", "pos", "n_features", *columns
        )
    )


def _filter_valid_points_with_id(points: DataFrame) -> DataFrame:
    return points.where(col("reason").isNull() & (col("point_id") != "")).select(
        *_CURRENT_FIELDS, *POINT_VERSION
    )


def _merge_points(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows, ["point_id"], POINT_VERSION, n_versions=F.sum("n_versions")
    )


def _get_rejected_points(points: DataFrame) -> DataFrame:
    return points.where(col("reason").isNotNull()).select(
        "item_number", "relative_path", "pos", "reason"
    )
