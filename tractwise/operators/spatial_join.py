"""Spatial joins on planar geometries, implemented as equi-joins on hierarchical grid cells.

Each shape is indexed at the grid level where its bounding box spans at most five cells per axis. This keeps
large shapes from exploding into many rows and small shapes from concentrating in one cell. A spatial hotspot
is an ordinary skewed join key, which adaptive query execution (AQE) splits.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    asc_nulls_last,
    col,
    explode,
    explode_outer,
    expr,
    flatten,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from tractwise.concurrency import run_concurrently
from tractwise.functions.plane import (
    bounding_box,
    boxes_intersect,
    covers,
    filter_edges_by_latitude,
    extract_edges,
    polygons_intersect,
)
from tractwise.operators.partitioning import repartition_small_scan
from tractwise.operators.ranking import first_per_group
from tractwise.storage.folders import materialize

# Cells at level n are 4 ** n degrees wide, or about 1.7 m at the finest level.
_FINEST_LEVEL = -8
_EDGES_PER_BAND, _MAX_BANDS = 48, 256
# A shape's tile is a cell this many levels coarser than its own, making it 16 to 64 times as wide as the shape.
_TILE_LEVELS = 3


def polygon_parts(shapes: DataFrame) -> DataFrame:
    """Explode ``polygons`` into one row per polygon with its ``edges`` and bounding ``box``."""
    parts = shapes.withColumn("polygon", explode_outer("polygons")).where(
        "size(flatten(polygon)) > 0"
    )
    geometry_cols = {
        "edges": extract_edges("polygon"),
        "box": bounding_box("flatten(polygon)"),
    }
    return parts.withColumns(geometry_cols).drop("polygons", "polygon")


def split_into_bands(parts: DataFrame) -> DataFrame:
    """Split polygons with many edges into latitude bands, each with its own ``box`` and subset of ``edges``.

    Edges are not clipped, so testing within a band is as exact as testing the whole polygon, and much cheaper.
    """

    def band_boundary_sql(band: str) -> str:
        return f"if({band} = n_bands, box.north, box.south + (box.north - box.south) * ({band}) / n_bands)"

    south = band_boundary_sql("band")
    north = band_boundary_sql("band + 1")
    box = expr(
        f"struct(box.west AS west, {south} AS south, box.east AS east, {north} AS north)"
    )
    return (
        parts.selectExpr(
            "*",
            f"least(ceil(size(edges) / {_EDGES_PER_BAND}), {_MAX_BANDS}) AS n_bands",
        )
        .selectExpr("*", "explode(sequence(0, n_bands - 1)) AS band")
        .withColumn("box", box)
        .withColumn(
            "edges", filter_edges_by_latitude("edges", "box.south", "box.north")
        )
        .select(*parts.columns)
    )


class PolygonIndex:
    """Reusable grid index over ``(shape_id, polygons)`` rows for point-in-polygon lookups."""

    def __init__(self, shapes: DataFrame):
        by_geometry = shapes.groupBy(
            xxhash64("polygons"), F.hash("polygons"), size(flatten("polygons"))
        )
        distinct_shapes = by_geometry.agg(
            F.min("shape_id").alias("shape_id"), any_value("polygons").alias("polygons")
        )
        cells = _with_cells(
            _with_level(split_into_bands(polygon_parts(distinct_shapes)))
        )
        self._cells = materialize(cells.select("cell", "shape_id", "box", "edges"))
        self._levels = _levels_in_use(self._cells.select("cell.level"))

    def locate(self, points: DataFrame, keys: list[str]) -> DataFrame:
        """Add the smallest ``shape_id`` that covers each row's ``lon`` and ``lat``, or null if there is no match.

        A shape includes its boundary and excludes its holes. ``keys`` must uniquely identify each row.
        """
        probe_cells = explode(
            array(*(_cell(str(level), "lon", "lat") for level in self._levels or [0]))
        )
        is_candidate = expr(
            "probe = cell AND lon >= box.west AND lon <= box.east AND lat >= box.south AND lat <= box.north"
        )
        matches = points.withColumn("probe", probe_cells).join(
            self._cells, is_candidate & covers("edges", "lon", "lat"), "left"
        )
        return first_per_group(
            matches.select(*points.columns, "shape_id"),
            keys,
            [asc_nulls_last("shape_id")],
        )


def box_join(
    left: DataFrame, right: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Join rows whose ``box`` columns intersect, returning each pair once as structs ``a`` and ``b``.

    ``condition`` is an exact predicate evaluated only after the boxes match. Each pair is joined at the
    grid level of its larger box, and the smaller box is replicated to that level.
    """

    def assign_levels(df: DataFrame) -> tuple[DataFrame, list[int]]:
        df = materialize(_with_level(df))
        return repartition_small_scan(df), _levels_in_use(df)

    (left, left_levels), (right, right_levels) = run_concurrently(
        left.sparkSession, [lambda: assign_levels(left), lambda: assign_levels(right)]
    )
    level_pairs = [(a, b, max(a, b), a > b) for a in left_levels for b in right_levels]
    left = _index_by_grid_cell(
        left,
        "a",
        {
            (level, join_level, left_coarser)
            for level, _, join_level, left_coarser in level_pairs
        },
    )
    right = _index_by_grid_cell(
        right,
        "b",
        {
            (level, join_level, left_coarser)
            for _, level, join_level, left_coarser in level_pairs
        },
    )
    # Two boxes can share several cells. To deduplicate, match only in the cell with their intersection's southwest corner.
    corner_cell = _cell(
        "a_cell.level",
        "greatest(a.box.west, b.box.west)",
        "greatest(a.box.south, b.box.south)",
    )
    is_match = (
        expr("a_cell = b_cell AND a_role = b_role")
        & boxes_intersect("a.box", "b.box")
        & (corner_cell == col("a_cell"))
    )
    # Spark estimates each side at its pre-explode size, so without the hint it might broadcast the replicated rows.
    return left.join(
        right.hint("merge"), is_match if condition is None else is_match & condition
    ).select("a", "b")


def polygon_join(small: DataFrame, large: DataFrame) -> DataFrame:
    """Join intersecting ``polygon_parts``, returning each pair once as structs ``a`` and ``b`` without their edges.

    Edge arrays are too large to replicate across grid levels. Instead, each small part is assigned to one tile with
    nearby parts of similar size, and ``box_join`` runs only on the bounding boxes of the tiles and large parts. Each
    large part, or band, is then joined to the tiles it overlaps, keeping only the edges in the tile's latitude range.
    """
    tile = _cell(f"level + {_TILE_LEVELS}", "box.west", "box.south")
    a = struct(*small.columns).alias("a")
    b = struct(*large.columns).alias("b")
    keyed_dfs = _with_level(small).withColumn("tile", tile), large.withColumn(
        "part_id", monotonically_increasing_id()
    )
    small, large = run_concurrently(
        small.sparkSession, (partial(materialize, df) for df in keyed_dfs)
    )

    # Parts can extend beyond their tile, so use their combined bounding box as the tile's box.
    bounds_sql = "min(box.west) AS west, min(box.south) AS south, max(box.east) AS east, max(box.north) AS north"
    tiles = small.groupBy("tile").agg(expr(f"struct({bounds_sql})").alias("box"))
    tile_matches = box_join(tiles, large.select("part_id", "box")).select(
        "a.tile", "a.box.*", "b.part_id"
    )
    # Both sides scale with the input, so use sort-merge joins instead of broadcasting.
    candidates = tile_matches.join(large.hint("merge"), "part_id").withColumn(
        "edges", filter_edges_by_latitude("edges", "south", "north")
    )
    pairs = small.select("tile", a).join(
        candidates.select("tile", b).hint("merge"), "tile"
    )
    intersecting_pairs = pairs.where(
        boxes_intersect("a.box", "b.box") & polygons_intersect("a", "b")
    )
    return intersecting_pairs.select(
        *(col(side).dropFields("edges").alias(side) for side in "ab")
    )


def _index_by_grid_cell(
    df: DataFrame, side: str, level_mappings: set[tuple[int, int, bool]]
) -> DataFrame:
    """Replicate each row to the cells it overlaps at every grid level where it can join the other side."""
    mappings_sql = ", ".join(
        f"struct({level}, {join_level}, {role})"
        for level, join_level, role in sorted(level_mappings)
    )
    mappings_array = expr(f"array({mappings_sql})").cast(
        "array<struct<own: int, level: int, role: boolean>>"
    )
    replicated = df.withColumn("meeting", explode(mappings_array)).where(
        "meeting.own = level"
    )
    return _with_cells(replicated.withColumn("level", col("meeting.level"))).select(
        struct(*df.drop("level").columns).alias(side),
        col("meeting.role").alias(f"{side}_role"),
        col("cell").alias(f"{side}_cell"),
    )


def _with_level(df: DataFrame) -> DataFrame:
    extent = "greatest(box.east - box.west, box.north - box.south)"
    return df.withColumn(
        "level", expr(f"int(greatest(ceil(log2({extent} / 4) / 2), {_FINEST_LEVEL}))")
    )


def _levels_in_use(df: DataFrame) -> list[int]:
    """Collect the distinct grid levels in ascending order. Geographic data has at most about a dozen."""
    return sorted(row.level for row in df.select("level").distinct().collect())


def _with_cells(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``cell`` that its ``box`` overlaps at its ``level``."""
    return (
        df.selectExpr("*", "pow(4, level) AS cell_size")
        .selectExpr(
            "*",
            "explode(sequence(floor(box.south / cell_size), floor(box.north / cell_size))) AS cell_y",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(box.west / cell_size), floor(box.east / cell_size))) AS cell_x",
        )
        .selectExpr("*", "struct(level, cell_x AS x, cell_y AS y) AS cell")
    )


def _cell(level: str, x: str, y: str) -> Column:
    return expr(
        f"struct({level} AS level, floor({x} / pow(4, {level})) AS x, floor({y} / pow(4, {level})) AS y)"
    )
