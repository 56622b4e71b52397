"""Chunk uploaded reports and build a search index."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tractwise.functions.arrow import set_default_batch_size
from tractwise.jobs import job
from tractwise.models.embedding import Embedder, HashingEmbedder, embed
from tractwise.operators.chunking import CHUNK_OVERLAP, CHUNK_SIZE, chunk_texts
from tractwise.operators.partitioning import repartition_small_scan
from tractwise.operators.ranking import latest_per_key
from tractwise.operators.retrieval import postings
from tractwise.sources.inputs import read_input
from tractwise.storage.warehouse import Warehouse

REPORT_FOLDER = "reports/"
UPLOAD_VERSION = ["modified_at", "upload_id"]
DEFAULT_EMBEDDER = HashingEmbedder()

#: Takes uploads and returns them with a ``text`` column, for example decoded from a binary column.
TextExtractor = Callable[[DataFrame], DataFrame]


def report_uploads(uploads: DataFrame, folder: str = REPORT_FOLDER) -> DataFrame:
    """Filter uploads to those under ``folder``, and rename ``relative_path`` to ``file_name``."""
    return uploads.where(col("relative_path").startswith(folder)).withColumnRenamed(
        "relative_path", "file_name"
    )


def filter_latest_uploads(df: DataFrame) -> DataFrame:
    """Keep the rows of each file's latest upload. Ranking uses only metadata columns to avoid sorting the text."""
    latest_uploads = latest_per_key(
        df.select("file_name", *UPLOAD_VERSION), ["file_name"], UPLOAD_VERSION
    )
    return df.join(latest_uploads.select("upload_id"), "upload_id", "left_semi").select(
        *df.columns
    )


def current_chunks(
    spark: SparkSession,
    data_dir: str,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    extractor: TextExtractor | None = None,
) -> DataFrame:
    """Return the text chunks of each report's latest upload."""
    reports = filter_latest_uploads(
        report_uploads(
            repartition_small_scan(read_input(spark, data_dir, "report_texts"))
        )
    )
    return chunk_texts(
        (extractor(reports) if extractor else reports).select("file_name", "text"),
        size,
        overlap,
    )


def with_vectors(df: DataFrame, text_col: str, embedder: Embedder) -> DataFrame:
    """Add the L2-normalized embedding of a text column as ``dimensions`` and ``weights``."""
    set_default_batch_size(df.sparkSession)
    return df.withColumn("vector", embed(col(text_col), embedder)).select(
        *df.columns, "vector.*"
    )


def build_index(
    chunks: DataFrame,
    warehouse: Warehouse,
    embedder: Embedder,
    table_name: str = "report_index",
) -> DataFrame:
    """Embed the chunks, overwrite the index table with them, and return it."""
    return warehouse.table(table_name).replace(
        with_vectors(chunks, "chunk_text", embedder)
    )


@job
def report_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    extractor: TextExtractor | None = None,
) -> DataFrame:
    """Split the latest upload of every report into overlapping chunks, and overwrite the ``report_chunks`` table."""
    chunks = current_chunks(spark, data_dir, size, overlap, extractor)
    return Warehouse(spark, output_dir).table("report_chunks").replace(chunks)


@job
def report_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Write the chunk embeddings to the ``report_index`` table, and return each chunk's non-zero dimensions."""
    index = build_index(
        current_chunks(spark, data_dir), Warehouse(spark, output_dir), embedder
    )
    return postings(index).select("file_name", "pos", "dimension", "weight")
