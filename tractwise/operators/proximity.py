"""Great-circle distance joins between points, implemented as equi-joins on grid cells of roughly equal size.

The grid consists of latitude bands, each divided into cells according to its circumference, so it also works near
the poles and across the antimeridian. Queries have ``lon`` and ``lat``; sites have ``site_lon`` and ``site_lat``.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    when,
)

from tractwise.functions.sphere import EARTH_RADIUS_M, distance_m
from tractwise.operators.graph import connected_components
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.ranking import first_per_group
from tractwise.storage.folders import materialize

DENSE_CELL_THRESHOLD = 256
_BAND_STRIDE = 1 << 32
# After this many 4x4 subdivisions, subcells are smaller than the coordinate precision.
_MAX_SPLITS = 20


@dataclass(frozen=True)
class _Grid:
    """A grid of cells at most ``size_m`` wide and high. A cell's ID is ``band * _BAND_STRIDE + column``."""

    size_m: float

    def cell(self, lon: Column, lat: Column) -> Column:
        x, y = self.position(lon, lat)
        return when(_is_valid_coordinate(lon, lat), self._cell_id(floor(y), floor(x)))

    def position(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Return the point's grid column and band. The fractional parts give its offset within the cell."""
        y = lat / self._height
        return _longitude_fraction(lon) * self._columns(floor(y)), y

    def with_cells_within(self, df: DataFrame, radius_m: float) -> DataFrame:
        """Explode each point into one row per ``cell`` that may contain a point within ``radius_m`` of it."""
        lon = col("lon")
        lat = col("lat")
        band = col("_band")
        angular_radius = radius_m / EARTH_RADIUS_M * (1 + 1e-6)
        south = lat - math.degrees(angular_radius)
        north = lat + math.degrees(angular_radius)
        bands = sequence(floor(south / self._height), floor(north / self._height))
        sin_delta_lon = math.sin(angular_radius) / cos(radians(lat))
        half_span = when(sin_delta_lon < 1, asin(sin_delta_lon) / math.tau).otherwise(
            0.5
        )
        num_columns = col("_columns")
        first_column = floor((_longitude_fraction(lon) - half_span) * num_columns)
        last_column = least(
            floor((_longitude_fraction(lon) + half_span) * num_columns),
            first_column + num_columns - 1,
        )
        return (
            df.where(_is_valid_coordinate(lon, lat))
            .withColumn("_band", explode(bands))
            .withColumn("_columns", self._columns(band))
            .withColumn("_column", explode(sequence(first_column, last_column)))
            .select(
                *df.columns,
                (band * _BAND_STRIDE + pmod("_column", num_columns)).alias("cell")
            )
        )

    @property
    def _height(self) -> float:
        return math.degrees(self.size_m / EARTH_RADIUS_M)

    def _columns(self, band: Column) -> Column:
        widest_latitude = least(F.abs(band), F.abs(band + 1)) * self._height
        return greatest(
            ceil(cos(radians(widest_latitude)) * (360 / self._height)), lit(1)
        )

    def _cell_id(self, band: Column, column: Column) -> Column:
        return band * _BAND_STRIDE + pmod(column, self._columns(band))


def join_within_distance(
    queries: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Return every query-site pair at most ``radius_m`` apart, with its ``distance_m``.

    Cost scales with the number of pairs, so pre-aggregate sites that share the same coordinates.
    """
    grid = _Grid(radius_m / 2)
    pairs = grid.with_cells_within(queries, radius_m).join(
        _with_grid_cell(sites, grid), "cell"
    )
    return _filter_by_distance(pairs, radius_m).drop("cell")


def join_nearest(
    queries: DataFrame,
    sites: DataFrame,
    radius_m: float,
    tie_break: str,
    crowded: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Left join each query to its nearest site in range, adding ``distance_m``. Ties use the lowest ``tie_break``."""
    grid = _Grid(2 * radius_m)
    sites = first_per_group(sites, ["site_lon", "site_lat"], [tie_break])
    probes = grid.with_cells_within(queries.select("lon", "lat").distinct(), radius_m)
    pairs = _nearest_candidates(
        probes, materialize(_with_grid_cell(sites, grid)), grid, radius_m, crowded
    )
    nearest = first_per_group(pairs, ["lon", "lat"], ["distance_m", tie_break])
    return skew_aware_join(queries, nearest.drop("cell"), ["lon", "lat"], "left")


def cluster_by_distance(
    points: DataFrame, radius_m: float, crowded: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Add a ``group`` ID using single-linkage clustering with a maximum link distance of ``radius_m``.

    Cells are small enough that all points in a cell are connected, so the graph has one node per cell and at most
    one edge per pair of cells, regardless of point density. The group is null for invalid coordinates.
    """
    grid = _Grid(0.7 * radius_m)
    points = points.withColumn("node", grid.cell(col("lon"), col("lat")))
    distinct_points = materialize(
        points.select("lon", "lat", "node").where(col("node").isNotNull()).distinct()
    )
    probes = grid.with_cells_within(distinct_points, radius_m).where(
        col("cell") > col("node")
    )
    pairs = _nearest_candidates(
        probes,
        distinct_points.toDF("site_lon", "site_lat", "cell"),
        grid,
        radius_m,
        crowded,
    )
    components = connected_components(
        pairs.select("node", "cell").toDF("source", "target").distinct()
    )
    clustered_df = skew_aware_join(points, components, ["node"], "left")
    return clustered_df.withColumn("group", coalesce("component", "node")).drop(
        "node", "component"
    )


def _nearest_candidates(
    probes: DataFrame, sites: DataFrame, grid: _Grid, radius_m: float, crowded: int
) -> DataFrame:
    """Return in-range candidate pairs that include each probe's nearest sites in its cell.

    Site coordinates must be unique. To limit join fan-out, a cell with more than ``crowded`` sites is recursively
    split into 4x4 subcells, and each probe descends only into those that could still contain its nearest site.
    """
    join_keys, pair_dfs = ["cell", "part"], []
    root_subcell = array(lit(0), lit(0)).cast("array<bigint>")
    probes = probes.withColumn("part", root_subcell)
    sites = sites.withColumn("part", root_subcell)
    for depth in range(1, _MAX_SPLITS + 1):
        dense_cells = (
            sites.groupBy(*join_keys)
            .count()
            .where(col("count") > crowded)
            .select(*join_keys)
        )
        if dense_cells.isEmpty():
            break
        dense_cells = materialize(dense_cells)
        pair_dfs.append(
            probes.join(sites.join(dense_cells, join_keys, "left_anti"), join_keys)
        )
        position = grid.position(col("site_lon"), col("site_lat"))
        subcell = array(*(floor(coord * 4.0**depth) for coord in position))
        sites = materialize(
            sites.join(dense_cells, join_keys, "left_semi").withColumn("finer", subcell)
        )
        samples = sites.groupBy(*join_keys, "finer").agg(
            F.min(struct("site_lon", "site_lat")).alias("sample")
        )
        sample_pairs = skew_aware_join(
            probes, samples.select(*join_keys, "finer", "sample.*"), join_keys
        )
        # A site can be closer to the probe than its subcell's sample by at most the subcell diagonal.
        margin_m = 1.5 * grid.size_m / 4**depth + 1e-6
        min_distance = F.min("distance_m").over(
            Window.partitionBy("lon", "lat", "cell")
        )
        candidates = _filter_by_distance(sample_pairs, radius_m + margin_m).withColumn(
            "best", min_distance
        )
        candidates = candidates.where(col("distance_m") <= col("best") + margin_m)
        probes = materialize(
            candidates.withColumn("part", col("finer")).select(*probes.columns)
        )
        sites = sites.withColumn("part", col("finer")).drop("finer")
    pair_dfs.append(probes.join(sites, join_keys))
    return _filter_by_distance(reduce(DataFrame.unionByName, pair_dfs), radius_m).drop(
        "part"
    )


def _with_grid_cell(sites: DataFrame, grid: _Grid) -> DataFrame:
    lon, lat = col("site_lon"), col("site_lat")
    return sites.where(_is_valid_coordinate(lon, lat)).withColumn(
        "cell", grid.cell(lon, lat)
    )


def _filter_by_distance(pairs: DataFrame, radius_m: float) -> DataFrame:
    distance = distance_m(col("lon"), col("lat"), col("site_lon"), col("site_lat"))
    return pairs.withColumn("distance_m", distance).where(col("distance_m") <= radius_m)


def _is_valid_coordinate(lon: Column, lat: Column) -> Column:
    return (F.abs(lon) < math.inf) & (F.abs(lat) <= 90)


def _longitude_fraction(lon: Column) -> Column:
    """Normalize a longitude to a fraction of a full circle."""
    return pmod(lon, lit(360.0)) / 360
