"""List and read files in landing folders, and populate those folders from an archive table.

Spark's built-in file sources list on a single machine and skip empty files and names that start with ``_`` or
``.``. A load must account for every file, so this module lists files on the executors and skips none.
"""

import gzip
import zlib
from collections.abc import Callable, Iterator
from functools import partial, reduce
from io import BytesIO
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from tractwise.functions.arrow import (
    flat_map_rows,
    apply_scalar_udf,
    set_default_batch_size,
)
from tractwise.operators.partitioning import repartition_evenly
from tractwise.storage.files import FileStore
from tractwise.storage.folders import materialize

DECODE_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error, UnicodeDecodeError)

_GZIP_MAGIC = b"\x1f\x8b"
_ENTRY_SCHEMA = "relative_path string, file_url string, is_folder boolean, size_bytes bigint, modified_at timestamp"


def extract_delivery_name(relative_path: Column) -> Column:
    """Return the first path segment, which identifies the delivery that the file belongs to."""
    return substring_index(relative_path, "/", 1)


def path_matches(pattern: str) -> Column:
    """Return whether the entire ``relative_path`` matches a regular expression."""
    return col("relative_path").rlike(rf"(?s)\A(?:{pattern})\z")


def write_files(files: DataFrame, store: FileStore) -> None:
    """Write each ``(relative_path, content)`` row as a file, overwriting any existing file."""
    _write_each_file(files, col("content"), store.write)


def write_texts(texts: DataFrame, store: FileStore) -> None:
    """Write each ``(relative_path, body)`` row as a UTF-8 file, gzipped if its name ends in ``.gz``.

    The same worker compresses and writes each body, so it is serialized to Python once and never back to the JVM.
    """

    def write_text(relative_path: str, body: bytes) -> None:
        is_gzip = relative_path.endswith(".gz")
        store.write(
            relative_path,
            gzip.compress(body, compresslevel=1, mtime=0) if is_gzip else body,
        )

    _write_each_file(texts, col("body").cast("binary"), write_text)


def list_files(
    spark: SparkSession, store: FileStore, entries_per_task: int = 20_000
) -> DataFrame:
    """Recursively list all files as ``(relative_path, file_url, size_bytes, modified_at)``.

    A task stops descending once it has listed ``entries_per_task`` entries. Its unvisited folders are
    repartitioned across the tasks of the next pass, so a very large delivery is listed in parallel.
    """
    walk = partial(_walk_directory, store=store, budget=entries_per_task)
    folders = spark.range(1, numPartitions=1).select(lit(""))
    listings = []
    while True:
        listings.append(materialize(flat_map_rows(folders, walk, _ENTRY_SCHEMA)))
        folders = listings[-1].where("is_folder").select("relative_path")
        if folders.isEmpty():
            return (
                reduce(DataFrame.union, listings)
                .where(~col("is_folder"))
                .drop("is_folder")
            )
        folders = repartition_evenly(folders, "relative_path")


def read_files(listing: DataFrame, store: FileStore) -> DataFrame:
    """Add the ``content`` of the file at each ``relative_path``. Filter the listing first to reduce I/O."""
    return _with_file_column(listing, "content binary", store.read)


def read_texts(listing: DataFrame, store: FileStore) -> DataFrame:
    """Add the text of each plain or gzip file as ``body``; null if the file is truncated or not valid UTF-8."""

    def read_text(relative_path: str) -> str | None:
        stream = open_decompressed(store.read(relative_path))
        try:
            return stream.read().decode()
        except DECODE_ERRORS:
            return None

    return _with_file_column(listing, "body string", read_text)


def open_decompressed(content: bytes) -> BinaryIO:
    """Open the content as a stream, decompressing it if it has the gzip magic bytes, regardless of file name."""
    return (
        gzip.GzipFile(fileobj=BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else BytesIO(content)
    )


def _write_each_file(
    files: DataFrame, content: Column, write_fn: Callable[[str, bytes], None]
) -> None:
    set_default_batch_size(files.sparkSession)
    write_results = files.select(
        apply_scalar_udf(write_fn, "boolean", "relative_path", content)
    )
    write_results.write.format("noop").mode("append").save()


def _with_file_column(
    listing: DataFrame, column_ddl: str, read_fn: Callable[[str], object]
) -> DataFrame:
    path_index = listing.columns.index("relative_path")
    schema = f"{listing.schema.toDDL()}, {column_ddl}"
    files = repartition_evenly(listing, "relative_path")
    return flat_map_rows(files, lambda *row: [(*row, read_fn(row[path_index]))], schema)


def _walk_directory(start: str, store: FileStore, budget: int) -> Iterator[tuple]:
    pending = [start]
    while pending and budget > 0:
        for relative_path, is_folder, size_bytes, modified_at in store.entries(
            pending.pop()
        ):
            budget -= 1
            if is_folder:
                pending.append(relative_path)
            else:
                yield relative_path, store.url(
                    relative_path
                ), False, size_bytes, modified_at
    for folder in pending:
        yield folder, None, True, None, None
