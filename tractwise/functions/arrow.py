"""Arrow-based Python UDF helpers for the few operations that have no native Spark expression."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

_BATCH_ROWS, _BATCH_BYTES = 2048, 1 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession, size: str = "1m") -> None:
    """Limit the size of Arrow batches sent to Python, since a worker holds several copies of each in memory.

    Spark only exposes this as a session config. An existing value is preserved, and oversized rows are not split.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, size)


def apply_scalar_udf(
    func: Callable, return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` row by row to ``columns`` as an Arrow UDF, returning null where the first column is null.

    A column has no session reference, so this limits the batch size of the active session only. Callers that pass large
    values should also call ``set_default_batch_size`` with their DataFrame's session, which may be different.
    """
    set_default_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if row[0] is None else func(*row)
                for row in iter_python_rows(arrays)
            ],
            arrow_type,
        )

    return arrow_udf(apply, spark_type)(*columns)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map each row with ``func(*row)``. Output is streamed, so a row may yield any number of tuples."""
    return map_partition_rows(
        df, lambda rows: (output for row in rows for output in func(*row)), schema
    )


def map_partition_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition, passing its rows in order as an iterator of tuples."""
    set_default_batch_size(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in iter_python_rows(batch.columns)
        )
        for output_rows in _iter_bounded_batches(transform(input_rows)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*output_rows), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(transform_batches, spark_schema)


def iter_python_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns))


def _iter_bounded_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, str | bytes))
        if len(batch) >= _BATCH_ROWS or size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
