"""Build a data dictionary with column descriptions and profiling statistics for the prepared tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, zeroifnull
from pyspark.sql.types import NumericType, StructField

from tractwise.concurrency import run_concurrently
from tractwise.jobs import job
from tractwise.plans.geography import GEOGRAPHY_TABLES
from tractwise.plans.rebuild import DATASETS
from tractwise.sources.inputs import create_literal_df
from tractwise.storage.warehouse import Warehouse

PROFILED_DATASETS = [
    name for name in DATASETS if name not in (*GEOGRAPHY_TABLES, "harvest_linked_files")
]
# Raw JSON columns are not profiled because their formatting is arbitrary.
_RAW_COLUMNS = ("geometry_data", "raw_metadata")
_COLUMN_KEY = ["dataset", "column_name"]


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per column with its type, comment, row/null/distinct counts, numeric min/max and max length.

    Each table is scanned once. Distinct counts are exact, but are null for double columns.
    """
    fields = {name: df.schema.fields for name, df in tables.items()}
    unpivoted_dfs = (
        df.select(
            lit(name).alias("dataset"),
            expr(f"inline(array({', '.join(map(_cell, fields[name]))}))"),
        )
        for name, df in tables.items()
    )
    value_stats = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy(*_COLUMN_KEY, "value")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_null").alias("n_null"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max("length").alias("max_length"),
        )
    )
    profiles = value_stats.groupBy(*_COLUMN_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_null")),
        count("value").alias("n_distinct"),
        F.min("min_number").alias("min_number"),
        *(F.max(name).alias(name) for name in ("max_number", "max_length")),
    )
    column_metadata = [
        (name, field.name, field.dataType.simpleString(), field.metadata.get("comment"))
        for name in tables
        for field in fields[name]
    ]
    schema = "dataset string, column_name string, data_type string, description string"
    data_dictionary = create_literal_df(
        profiles.sparkSession, column_metadata, schema
    ).join(profiles, _COLUMN_KEY, "left")
    n_distinct = when(col("data_type") != "double", zeroifnull("n_distinct"))
    return data_dictionary.fillna(0, ["n_rows", "n_null"]).withColumn(
        "n_distinct", n_distinct
    )


@job
def dataset_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the datasets, profile their stored columns, and overwrite the ``dataset_dictionary`` table."""
    warehouse = Warehouse(spark, output_dir)
    tables = run_concurrently(
        spark,
        (
            partial(DATASETS[name], spark, data_dir, warehouse.root)
            for name in PROFILED_DATASETS
        ),
        6,
    )
    profiles = profile_columns(
        {name: df.drop(*_RAW_COLUMNS) for name, df in zip(PROFILED_DATASETS, tables)}
    )
    return warehouse.table("dataset_dictionary").replace(profiles)


def _cell(field: StructField) -> str:
    column = f"`{field.name}`"
    type_name = field.dataType.typeName()
    value_sql = {
        "double": "NULL",
        "timestamp": f"unix_micros({column})",
        "binary": f"hex({column})",
    }.get(type_name, column)
    numeric_sql = column if isinstance(field.dataType, NumericType) else "NULL"
    string_sql = column if type_name == "string" else "NULL"
    return (
        f"struct('{field.name}' AS column_name, string({value_sql}) AS value, {column} IS NULL AS is_null, "
        f"double({numeric_sql}) AS number, length({string_sql}) AS length)"
    )
