"""Estimate the population living in storm-damaged areas."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    inline,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from tractwise.concurrency import run_concurrently
from tractwise.functions.plane import bounding_box
from tractwise.jobs import job
from tractwise.operators.hulls import hull_area, ring_area
from tractwise.operators.spatial_join import box_join
from tractwise.plans.geography import tract_shapes
from tractwise.plans.storm_analysis import SWATH_KEY, swath_hulls
from tractwise.plans.survey import POOR, POPULATION, get_tract_populations
from tractwise.sources.inputs import read_input
from tractwise.storage.folders import materialize


@job
def storm_population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total residents and residents in poverty per storm swath and rating, assuming uniform density per tract.

    ``covered_share`` is the fraction of the swath's area that falls in tracts with a known population.
    """
    swaths, rings = run_concurrently(
        spark,
        [
            lambda: materialize(
                swath_hulls(spark, data_dir).withColumn("area", hull_area("hull"))
            ),
            lambda: materialize(_tract_rings_with_population(spark, data_dir)),
        ],
    )
    pairs = box_join(
        swaths.where("area > 0").withColumn("box", bounding_box("hull")), rings
    )
    signed_overlap_area = col("b.sign") * arrow_udf(_clipped_areas, "double")(
        "b.ring", "a.hull"
    )
    totals = (
        pairs.withColumn("inside", signed_overlap_area)
        .groupBy(*(f"a.{name}" for name in SWATH_KEY))
        .agg(
            *(
                expr(f"sum(if(b.area > 0, inside / b.area, 0) * b.{name}) AS {name}")
                for name in ("population", "poor")
            ),
            F.sum(when(col("b.population").isNotNull(), col("inside"))).alias(
                "covered"
            ),
        )
    )
    return swaths.join(totals, SWATH_KEY, "left").select(
        *SWATH_KEY,
        zeroifnull("population").alias("residents"),
        zeroifnull("poor").alias("poor_residents"),
        try_divide(zeroifnull("covered"), "area").alias("covered_share"),
    )


def _tract_rings_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tract ring with its ``sign`` (-1 for holes) and the tract's ``area`` and population counts."""

    def get_latest_counts(variable: str, output_col: str) -> DataFrame:
        counts = get_tract_populations(
            read_input(spark, data_dir, "survey_series"), variable
        )
        return counts.groupBy("geo_id").agg(max_by("value", "date").alias(output_col))

    signed_rings_sql = """flatten(transform(polygons, rings ->
        transform(rings, (ring, at) -> struct(ring, if(at = 0, 1, -1) AS sign))))"""
    area = expr(
        f"aggregate(rings, 0D, (total, part) -> total + part.sign * abs({ring_area('part.ring')}))"
    )
    return (
        tract_shapes(spark, data_dir)
        .join(get_latest_counts(POPULATION, "population"), "geo_id", "left")
        .join(get_latest_counts(POOR, "poor"), "geo_id", "left")
        .withColumn("rings", expr(signed_rings_sql))
        .withColumn("area", area)
        .select("population", "poor", "area", inline("rings"))
        .withColumn("box", bounding_box("ring"))
    )


def _clipped_areas(rings: pa.Array, hulls: pa.Array) -> pa.Array:
    return pa.array(
        map(_clipped_area, _to_complex_points(rings), _to_complex_points(hulls)),
        pa.float64(),
    )


def _to_complex_points(point_lists: pa.ListArray) -> list[np.ndarray]:
    x, y = (field.to_numpy() for field in point_lists.flatten().flatten())
    return np.split(x + 1j * y, np.cumsum(point_lists.value_lengths().to_numpy())[:-1])


def _clipped_area(ring: np.ndarray, hull: np.ndarray) -> float:
    """Return the area of a ring of complex points clipped to a counter-clockwise convex hull (Sutherland-Hodgman)."""
    ring, hull = ring - ring[0], hull - ring[0]
    for start, end in zip(hull, np.roll(hull, -1)):
        cross = ((ring - start) * np.conj(end - start)).imag
        is_inside = cross >= 0
        edge_idx = np.flatnonzero(is_inside != np.roll(is_inside, -1))
        next_idx = (edge_idx + 1) % max(len(ring), 1)
        intersections = ring[edge_idx] + (ring[next_idx] - ring[edge_idx]) * cross[
            edge_idx
        ] / (cross[edge_idx] - cross[next_idx])
        ring = np.insert(ring, edge_idx + 1, intersections)[
            np.insert(is_inside, edge_idx + 1, True)
        ]
    return abs((np.conj(ring) * np.roll(ring, -1)).imag.sum()) / 2
