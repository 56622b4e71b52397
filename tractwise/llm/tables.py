"""Readers for the corpus tables, each a Parquet file or directory named ``<table>.parquet`` in one data directory.

- ``documents``: doc_id, text, and optional extra columns such as lang, source and n_chars
- ``labels``: doc_id, quality (0 or 1), toxic (0 or 1)
- ``benchmark``: item_id, text
- ``pages``: page_id, url, html
- ``conversations``: conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractwise.sources.inputs import input_path
from tractwise.storage.folders import hadoop_path

_MIN_TASK_BYTES = 1 << 19
_MAX_TASK_BYTES = 32 << 20

BEST_GRADE = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full table. Small tables with few files are repartitioned, since per-row processing is expensive."""
    location = input_path(data_dir, table)
    df = spark.read.parquet(location)
    file_system, path = hadoop_path(spark, location)
    summary = file_system.getContentSummary(path)
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = min(parallelism, summary.getLength() // _MIN_TASK_BYTES)
    should_repartition = (
        summary.getFileCount() < n_partitions
        and summary.getLength() < parallelism * _MAX_TASK_BYTES
    )
    return df.repartition(n_partitions) if should_repartition else df


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels as ``(doc_id, grade)``: 0 if toxic, otherwise 1 for low and 2 for high quality; null if unknown."""
    grade = expr("CASE toxic WHEN 1 THEN 0 WHEN 0 THEN 1 + quality END")
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
