"""Resolve the cluster's shared folder and materialize intermediate DataFrames in it."""

import uuid
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify(spark: SparkSession, location: str) -> str:
    """Return ``location`` with its scheme and authority, so that it resolves identically on every node."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[PurePosixPath]:
    """Return the paths that match a glob pattern, fetched from the JVM as a single string."""
    file_system, path = hadoop_path(spark, pattern)
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    joined_paths = (
        spark._jvm.scala.Predef.genericWrapArray(matches).mkString("\r\n")
        if matches
        else ""
    )
    return [
        PurePosixPath(location) for location in joined_paths.split("\r\n") if location
    ]


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one of this application's own in the SQL warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = f"{warehouse_dir.rstrip('/')}/tractwise-{sc.applicationId}"
    file_system, path = hadoop_path(spark, folder)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/tractwise-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back. The files are deleted when the application exits.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so a later join broadcasts the result only if it is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise. Filters on the ``partition_by``
    column benefit from partition pruning.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "scratch")
    rows.write.parquet(folder, partitionBy=partition_by)
    file_system, path = hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)
