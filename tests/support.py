"""Test helpers for writing input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tractwise.plans.sql import read_duckdb_sql
from tractwise.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to Parquet. Omitted tables are written with no rows."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.pop(table, []))
    assert not tables
    return str(folder)


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_nulls_first)


def run_reference_sql(data_dir: str, job_name: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(read_duckdb_sql(job_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(df, expected, ignore=()) -> list[dict]:
    """Assert that rows match in any order, with a tolerance for floating-point columns only. Return the actual rows."""
    compared_dtypes = [(name, dtype) for name, dtype in df.dtypes if name not in ignore]
    column_names = [
        name
        for name, dtype in sorted(
            compared_dtypes, key=lambda column: column[1] == "double"
        )
    ]
    actual = collect_dicts(df)
    sorted_actual, sorted_expected = (
        sorted(([row[name] for name in column_names] for row in rows), key=_nulls_first)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        assert all(
            map(_agree, actual_row, expected_row)
        ), f"{dict(zip(column_names, actual_row))} != {dict(zip(column_names, expected_row))}"
    assert len(sorted_actual) == len(sorted_expected)
    return actual


def assert_matches_reference(
    job, reference_module, spark, data_dir, ignore=()
) -> list[dict]:
    """Assert that a job's output matches the brute-force function of the same name in ``reference_module``."""
    return assert_same_rows(
        job(spark, data_dir), getattr(reference_module, job.__name__)(data_dir), ignore
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _agree(a, b) -> bool:
    return (
        a == b
        or isinstance(a, float)
        and b is not None
        and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
    )


def _nulls_first(row) -> list:
    return [(value is not None, value) for value in row]
