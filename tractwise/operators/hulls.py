"""Convex hulls for arbitrarily large groups of points."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_size,
    concat_ws,
    expr,
    format_string,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tractwise.functions.arrow import iter_python_rows
from tractwise.functions.plane import map_ring_edges_sql

_POINT_BATCH_SIZE = 50_000


def convex_hulls(points: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``n_points`` and the counter-clockwise ``hull`` vertices for each group of ``(x, y)`` rows.

    Merging partial hulls gives the full hull, so each task pre-aggregates its partition and only hull vertices are
    shuffled. A task holds one hull and a bounded batch of new points in memory at a time.
    """
    hulls = points.select(
        *keys,
        lit(1).cast("bigint").alias("n_points"),
        array(struct("x", "y")).alias("hull"),
    )
    merge = partial(_merge_consecutive_hulls, schema=to_arrow_schema(hulls.schema))
    partial_hulls = hulls.sortWithinPartitions(*keys).mapInArrow(merge, hulls.schema)
    return (
        partial_hulls.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge, hulls.schema)
    )


def hull_area(hull: str) -> Column:
    return expr(ring_area(hull))


def ring_area(ring: str) -> str:
    """Return SQL for the signed area of a ring, which is negative for clockwise rings."""
    x, y = f"{ring}[0].x", f"{ring}[0].y"
    cross_products = map_ring_edges_sql(
        ring, f"(a.x - {x}) * (b.y - {y}) - (a.y - {y}) * (b.x - {x})"
    )
    return f"aggregate({cross_products}, 0D, (twice, term) -> twice + term) / 2"


def hull_wkt(hull: Column) -> Column:
    """Format the hull as a well-known text (WKT) point, linestring or polygon."""

    def format_coords(vertices: Column) -> Column:
        return array_join(transform(vertices, lambda p: concat_ws(" ", p.x, p.y)), ", ")

    return (
        when(array_size(hull) == 1, format_string("POINT (%s)", format_coords(hull)))
        .when(
            array_size(hull) == 2, format_string("LINESTRING (%s)", format_coords(hull))
        )
        .otherwise(
            format_string("POLYGON ((%s))", format_coords(array_append(hull, hull[0])))
        )
    )


def _merge_consecutive_hulls(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows ``(*keys, n_points, hull)`` that have equal keys."""
    rows = (row for batch in batches for row in iter_python_rows(batch.columns))
    merged = (
        (*key, *_merge(group)) for key, group in groupby(rows, lambda row: row[:-2])
    )
    for output_rows in batched(merged, 1024):
        yield pa.record_batch(
            [list(values) for values in zip(*output_rows)], schema=schema
        )


def _merge(group: Iterator[tuple]) -> tuple[int, list[tuple[float, float]]]:
    n_points, hull = 0, []
    for rows in batched(group, _POINT_BATCH_SIZE):
        n_points += sum(row[-2] for row in rows)
        points = sorted(
            {*hull, *((vertex["x"], vertex["y"]) for row in rows for vertex in row[-1])}
        )
        hull = _half_hull(points)[:-1] + _half_hull(points[::-1])[:-1] or points
    return n_points, hull


def _half_hull(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Compute the lower or upper hull of sorted points using Andrew's monotone chain algorithm."""
    chain = []
    for x, y in points:
        while len(chain) >= 2:
            (x1, y1), (x2, y2) = chain[-2:]
            if (x2 - x1) * (y - y1) > (y2 - y1) * (x - x1):
                break
            chain.pop()
        chain.append((x, y))
    return chain
