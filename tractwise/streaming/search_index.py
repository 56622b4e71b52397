"""Incremental search index updates for new and replaced reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_size, col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tractwise.jobs import job
from tractwise.models.embedding import Embedder
from tractwise.operators.chunking import chunk_texts
from tractwise.operators.partitioning import repartition_evenly
from tractwise.operators.ranking import latest_per_key
from tractwise.plans.report_index import (
    DEFAULT_EMBEDDER,
    UPLOAD_VERSION,
    report_uploads,
    with_vectors,
)
from tractwise.storage.buckets import BucketedTable
from tractwise.storage.warehouse import Warehouse
from tractwise.streaming.runner import cached, process_new_files, start_stream

INDEX_TABLE = "report_live_index"
# The index should lag the reports by at most one hour: 30 minutes between triggers plus 30 minutes of processing.
REFRESH_INTERVAL = "30 minutes"


def start_index_refresh(
    uploads: DataFrame,
    warehouse: Warehouse,
    interval: str | None = REFRESH_INTERVAL,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> StreamingQuery:
    """Chunk, embed and upsert each upload that is newer than the indexed version of its file.

    The index is bucketed by file name. Each batch reads and rewrites only the affected buckets.
    """
    index = BucketedTable(warehouse.table(INDEX_TABLE), "file_name")

    def refresh_index(batch: DataFrame, batch_id: int) -> None:
        with cached(repartition_evenly(batch, "upload_id")) as incoming:
            indexed = index.touched_by(
                incoming.select("file_name", *UPLOAD_VERSION, lit(0).alias("pos")),
                batch_id,
            )
            newer_uploads = _find_newer_uploads(incoming, indexed)
            # Keep a tombstone row of nulls for an upload with no chunks, so a late-arriving older one isn't indexed.
            chunks = chunk_texts(
                incoming.join(
                    newer_uploads.select("upload_id"), "upload_id", "left_semi"
                ),
                keep_empty=True,
            )
            chunks = with_vectors(chunks, "chunk_text", embedder)
            unchanged = indexed.join(newer_uploads, "file_name", "left_anti")
            index.rewrite(
                chunks.unionByName(unchanged, allowMissingColumns=True), batch_id
            )

    return start_stream(
        report_uploads(uploads),
        refresh_index,
        warehouse.checkpoint(INDEX_TABLE),
        interval,
    )


def read_live_index(warehouse: Warehouse) -> DataFrame:
    """Return the chunks and vectors of each report's latest upload, ready for ``search``."""
    return warehouse.table(INDEX_TABLE).read().where(col("pos").isNotNull())


@job
def search_index_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all uploads into the live index and return a summary of each chunk. The result matches a full rebuild."""
    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        partial(start_index_refresh, interval=None), data_dir, "report_texts", warehouse
    )
    return read_live_index(warehouse).select(
        "file_name",
        "pos",
        "upload_id",
        "chunk_id",
        array_size("dimensions").alias("n_dimensions"),
        array_max("weights").alias("max_weight"),
    )


def _find_newer_uploads(uploads: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return ``(file_name, upload_id)`` for each file's latest upload, unless it or a newer one is already indexed."""
    versions = uploads.select("file_name", *UPLOAD_VERSION, lit(False).alias("indexed"))
    versions = versions.union(
        indexed.where(zeroifnull("pos") == 0).select(
            "file_name", *UPLOAD_VERSION, lit(True)
        )
    )
    newer_uploads = latest_per_key(
        versions, ["file_name"], [*UPLOAD_VERSION, "indexed"]
    ).where(~col("indexed"))
    return newer_uploads.select("file_name", "upload_id")
