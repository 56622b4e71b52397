"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tractwise.functions.arrow import set_default_batch_size
from tractwise.llm.arrays import Ragged, bounded_slices, run_starts
from tractwise.storage.folders import hadoop_path, new_folder

BLOCK_BYTES = 1 << 20
# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_SIZE = "8m"

Materializer = Callable[[DataFrame], DataFrame]


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_hash": xxhash64(text_or_empty())}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY_COLUMNS`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        *(value.alias(name) for name, value in document_key().items()),
        text_or_empty().alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        continue
    return name


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Iterable[str] | Mapping[str, Column],
    how="inner",
) -> DataFrame:
    """Join the non-key columns of ``lookup`` onto ``df``, replacing columns with the same name.

    ``on`` names the join keys in ``lookup`` and may map them to expressions over ``df``. The join is null-safe. This
    also gives each side its own shuffle, which adaptive query execution needs in order to split a skewed key.
    """
    keys = on if isinstance(on, Mapping) else {name: col(name) for name in on}
    left = {name: unique_column_name(df, f"left_{name}") for name in keys}
    right = {name: unique_column_name(df, f"right_{name}") for name in keys}
    df = df.withColumns({left[name]: value for name, value in keys.items()}).drop(
        *lookup.drop(*keys).columns
    )
    join_conditions = [col(left[name]).eqNullSafe(col(right[name])) for name in keys]
    return df.join(lookup.withColumnsRenamed(right), join_conditions, how).drop(
        *left.values(), *right.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within ``max_rows``. Otherwise joins shuffle it."""
    return broadcast(df) if df.count() <= max_rows else df


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[Ragged]:
    """Yield the bytes of ``texts`` in size-bounded blocks, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        Ragged.of_bytes(texts[row_slice])
        for row_slice in bounded_slices(sizes, block_bytes)
    )


def with_text_metrics(
    docs: DataFrame, metrics_fn: Callable[[Ragged], Mapping], schema: str
) -> DataFrame:
    """Add the columns that ``metrics_fn`` computes per block of texts. Only the text is sent to Python workers."""
    set_default_batch_size(docs.sparkSession, _BATCH_SIZE)
    struct_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def compute_metrics(texts: pa.Array) -> pa.Array:
        blocks = map(metrics_fn, iter_text_blocks(texts))
        columns = (
            [pa.array(block[field.name], field.type) for field in fields]
            for block in blocks
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(arrays, fields=fields) for arrays in columns]
        )

    return with_struct_fields(
        docs,
        arrow_udf(compute_metrics, struct_type)(text_or_empty()),
        struct_type.names,
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    temp_column = unique_column_name(df, "fields")
    return (
        df.withColumn(temp_column, struct)
        .withColumns({name: col(temp_column)[name] for name in names})
        .drop(temp_column)
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by numeric keys into batches of about ``block_rows``, without splitting a group."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = np.flatnonzero(run_starts(*(batch[key].to_numpy() for key in keys)))
        for group_slice in bounded_slices(np.diff(starts), block_rows):
            yield batch[starts[group_slice.start] : starts[group_slice.stop]]
        remainder = batch[starts[-1] :]
    if remainder is not None:
        yield remainder


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage. The data survives executor loss and is deleted on application exit."""
    return _write(df, new_folder(df.sparkSession, "corpus"))


@contextmanager
def working_tables() -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose temporary tables are deleted when the context exits."""
    temp_paths = []

    def store(df: DataFrame) -> DataFrame:
        folder = new_folder(df.sparkSession, "corpus")
        temp_paths.append(hadoop_path(df.sparkSession, folder))
        return _write(df, folder)

    try:
        yield store
    finally:
        for file_system, path in temp_paths:
            file_system.delete(path, True)


def _write(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Its shuffle files are never reused, so they are cleaned up eagerly."""
    spark = df.sparkSession
    set_default_batch_size(spark, _BATCH_SIZE)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    file_system, path = hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
