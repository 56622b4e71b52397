"""Raw input tables, each stored as a Parquet file or folder named ``<table>.parquet`` in one data folder."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SCHEMAS = {
    "survey_series": "geo_id string, variable string, variable_name string, date date, value double",
    "survey_attributes": "variable string, variable_name string",
    "geography_index": "geo_id string, geo_name string, geo_level string",
    "geography_characteristics": "geo_id string, geo_name string, relationship_type string, value string",
    "geography_relationships": "geo_id string, related_geo_id string, relationship_type string",
    "staged_files": "relative_path string, modified_at timestamp, content binary",
    "feature_pages": (
        "fetch_id bigint, dataset string, service_url string, result_offset bigint, fetched_at timestamp, "
        "body string"
    ),
    "storm_files": "relative_path string, modified_at timestamp, body string",
    "web_responses": (
        "url string, fetched_at timestamp, http_status int, content_type string, body string, error_text string"
    ),
    "report_texts": "upload_id bigint, relative_path string, modified_at timestamp, text string",
    "report_words": "file_name string, page_number int, x0 double, x1 double, top double, text string",
    "search_requests": "request_id bigint, query_text string, path_prefix string, max_hits int",
}


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def create_literal_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a single-partition DataFrame from a few literal rows, using Arrow so reads need no Python worker."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(1)
