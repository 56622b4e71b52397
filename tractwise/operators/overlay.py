"""Polygon overlay: the fraction of each shape covered by a set of overlapping areas.

Horizontal lines through every vertex decompose a shape and its covering areas into slabs. Unless two edges cross in a
slab, the covered width varies linearly with height, so the midpoint rule gives the exact area. Slabs with crossings
are bisected until their error bound is negligible. A shape with many nearby edges is first split into latitude
bands, which are processed in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
)

from tractwise.functions.plane import filter_edges_by_latitude
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.partitioning import repartition_evenly
from tractwise.operators.spatial_join import box_join
from tractwise.storage.folders import materialize

# Maximum absolute error of a coverage fraction.
TOLERANCE = 1e-4
# Rounding error can give a shape with collinear vertices an area of up to this fraction of its bounding box.
_EPSILON = 1e-9
_MAX_CELLS_PER_BATCH = 1 << 21


def coverage_fractions(
    shapes: DataFrame, areas: DataFrame, edges_per_band: int = 2000
) -> DataFrame:
    """Return ``(shape_id, share)`` for each non-degenerate shape whose bounding box intersects an area's.

    Both inputs must have ``edges`` and ``box`` columns.
    """
    # Replicate only the bounding boxes across grid cells, and join the edges back once the pairs are known.
    areas = materialize(
        areas.select(monotonically_increasing_id().alias("area_id"), "box", "edges")
    )
    pairs = box_join(shapes.select("shape_id", "box"), areas.drop("edges")).select(
        "a.shape_id", "a.box", "b.area_id"
    )
    nearby_edges = filter_edges_by_latitude("edges", "box.south", "box.north").alias(
        "edges"
    )
    candidate_areas = materialize(
        pairs.join(areas.drop("box"), "area_id").select("shape_id", "box", nearby_edges)
    )
    outlines = candidate_areas.withColumn("own", lit(False)).union(
        shapes.select(*candidate_areas.columns, lit(True))
    )
    band_counts = outlines.groupBy("shape_id").agg(
        ceil(F.sum(size("edges")) / edges_per_band).alias("bands"),
        bool_and("own").alias("alone"),
    )

    def build_boundary_expr(band: str) -> str:
        return f"box.south + (box.north - box.south) * ({band}) / bands"

    bands = (
        skew_aware_join(outlines, band_counts.where("NOT alone"), ["shape_id"])
        .withColumn("band", explode(sequence(lit(0), col("bands") - 1)))
        .selectExpr(
            "*",
            f"{build_boundary_expr('band')} AS south",
            f"{build_boundary_expr('band + 1')} AS north",
        )
        .select(
            "shape_id",
            "band",
            "own",
            "south",
            "north",
            filter_edges_by_latitude("edges", "south", "north").alias("edges"),
        )
    )
    schema = f"shape_id {dict(shapes.dtypes)['shape_id']}, area double, covered double, trace double"
    band_areas = (
        repartition_evenly(bands, "shape_id", "band")
        .groupBy("shape_id", "band")
        .applyInArrow(_measure_band, schema)
    )
    totals = band_areas.groupBy("shape_id").agg(
        *(F.sum(name).alias(name) for name in ("area", "covered", "trace"))
    )
    return totals.where("area > trace").select(
        "shape_id", F.round(col("covered") / col("area"), 9).alias("share")
    )


def _measure_band(outlines: pa.Table) -> pa.Table:
    edge_lists = outlines["edges"].combine_chunks()
    south = outlines["south"][0].as_py()
    north = outlines["north"][0].as_py()
    edges = np.column_stack(
        [field.to_numpy() for field in edge_lists.flatten().flatten()]
    )
    # Outline ID 0 is the shape itself.
    outline_ids = np.where(
        outlines["own"].to_numpy(), 0, 1 + np.arange(len(outlines))
    ).repeat(edge_lists.value_lengths())
    slab_bounds = np.union1d(edges[:, [1, 3]].clip(south, north), [south, north])
    min_area = (
        _EPSILON * (north - south) * np.ptp(edges[outline_ids == 0][:, [0, 2]])
        if (outline_ids == 0).any()
        else 0.0
    )

    bottoms, tops, totals = slab_bounds[:-1], slab_bounds[1:], np.zeros(2)
    while len(bottoms):
        batch_size = max(1, _MAX_CELLS_PER_BATCH // (1 + len(edges)))
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(bottoms), batch_size)
        )
        slabs = np.concatenate(
            [
                _measure_slabs(edges, outline_ids, bottoms[batch], tops[batch])
                for batch in batches
            ]
        )
        midpoints = (bottoms + tops) / 2
        errors = slabs[:, 2]
        exceeds_tolerance = errors.sum() > TOLERANCE / 3 * max(
            totals[0] + slabs[:, 0].sum(), min_area
        )
        split_mask = (
            exceeds_tolerance
            & (errors > 0)
            & (bottoms < midpoints)
            & (midpoints < tops)
        )
        totals += slabs[~split_mask, :2].sum(axis=0)
        bottoms, tops = np.append(
            bottoms[split_mask], midpoints[split_mask]
        ), np.append(midpoints[split_mask], tops[split_mask])
    area, covered_area = totals
    return pa.table(
        {
            "shape_id": outlines["shape_id"][:1],
            "area": [area],
            "covered": [covered_area],
            "trace": [min_area],
        }
    )


def _measure_slabs(
    edges: np.ndarray, outline_ids: np.ndarray, bottoms: np.ndarray, tops: np.ndarray
) -> np.ndarray:
    """Return the shape area, the covered area and an error bound on both for each slab."""
    slab_idx, edge_idx = np.nonzero(
        (edges[:, 1] <= bottoms[:, None]) & (edges[:, 3] >= tops[:, None])
    )
    x1, y1, x2, y2 = edges[edge_idx].T
    x_bottom, x_top = (
        x1 + (ys[slab_idx] - y1) / (y2 - y1) * (x2 - x1) for ys in (bottoms, tops)
    )
    x_mid, is_shape_edge = (x_bottom + x_top) / 2, outline_ids[edge_idx] == 0

    # Even-odd rule: from west to east, an outline's edges alternate between entering and leaving it.
    depth_delta = np.empty(len(edge_idx), int)
    depth_delta[np.lexsort((x_mid, outline_ids[edge_idx], slab_idx))] = 1 - 2 * (
        np.arange(len(edge_idx)) % 2
    )
    sweep_order = np.lexsort((x_mid, slab_idx))
    x_bottom, x_top, x_mid, is_shape_edge, depth_delta = (
        values[sweep_order]
        for values in (x_bottom, x_top, x_mid, is_shape_edge, depth_delta)
    )
    is_inside = np.cumsum(depth_delta * is_shape_edge) > 0
    is_covered = np.cumsum(depth_delta * ~is_shape_edge) > 0

    def integrate_slabs(weights: np.ndarray) -> np.ndarray:
        return np.bincount(slab_idx, weights, len(bottoms)) * (tops - bottoms)

    widths, bottom_gaps, top_gaps = (
        np.diff(xs, append=xs[-1:]) for xs in (x_mid, x_bottom, x_top)
    )
    is_crossing = (np.diff(slab_idx, append=-1) == 0) & (
        np.minimum(bottom_gaps, top_gaps) < -8 * np.spacing(np.abs(x_mid))
    )
    errors = (
        integrate_slabs(np.abs(x_top - x_bottom))
        / 4
        * (integrate_slabs(is_crossing) > 0)
        * (integrate_slabs(is_shape_edge) > 0)
    )
    return np.column_stack(
        [
            integrate_slabs(widths * is_inside),
            integrate_slabs(widths * (is_inside & is_covered)),
            errors,
        ]
    )
