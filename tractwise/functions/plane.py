"""Geometry with longitude and latitude as plane coordinates, in native expressions.

A ring is an array of ``(x, y)`` structs and a polygon is an array of rings, the outer one first. A box is
``(west, south, east, north)``. Arguments are SQL expressions, usually column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, expr, forall, get, struct, transform

_INSIDE, _ON_BORDER = 1, 2


def ring_of(positions: Column) -> Column:
    """An array of GeoJSON positions as a ring. Missing coordinates are null."""
    return transform(
        positions, lambda p: struct(get(p, 0).alias("x"), get(p, 1).alias("y"))
    )


def has_coordinates(points: Column) -> Column:
    """Whether there are points and all of them have both coordinates."""
    return (array_size(points) > 0) & forall(
        points, lambda p: p.x.isNotNull() & p.y.isNotNull()
    )


def bounding_box(points: str) -> Column:
    """The bounding box of an array of points."""
    return expr(
        f"struct(array_min({points}.x) AS west, array_min({points}.y) AS south, "
        f"array_max({points}.x) AS east, array_max({points}.y) AS north)"
    )


def box_centre(box: str) -> dict[str, Column]:
    return {
        "lon": expr(f"({box}.west + {box}.east) / 2"),
        "lat": expr(f"({box}.south + {box}.north) / 2"),
    }


def boxes_intersect(a: str, b: str) -> Column:
    return expr(
        f"{a}.west <= {b}.east AND {b}.west <= {a}.east AND {a}.south <= {b}.north AND {b}.south <= {a}.north"
    )


def map_ring_edges_sql(ring: str, per_edge: str) -> str:
    """SQL for an array with one value per edge, given in terms of its ends ``a`` and ``b``. Open rings are closed."""
    return f"zip_with({ring}, concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1)), (a, b) -> {per_edge})"


def extract_edges(rings: str) -> Column:
    """The edges ``(x1, y1, x2, y2)`` of all rings, each pointing upwards.

    Because the direction is fixed, two neighbours compute the same numbers for a shared border, and no
    point can fall between them.
    """
    upwards = """if(a.y <= b.y, struct(a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2),
                                struct(b.x AS x1, b.y AS y1, a.x AS x2, a.y AS y2))"""
    return expr(
        f"flatten(transform({rings}, ring -> {map_ring_edges_sql('ring', upwards)}))"
    )


def filter_edges_by_latitude(edges: str, south: str, north: str) -> Column:
    """The edges that reach into a band of latitude. No others matter to a point inside the band."""
    return expr(_filter_edges_sql(edges, south, north))


def covers(edges: str, x: str, y: str) -> Column:
    """Whether a point lies inside a polygon or on its border, by counting the crossings of a ray."""
    return expr(_covers_sql(edges, x, y))


def polygons_intersect(small: str, large: str) -> Column:
    """Whether two polygons, each a struct with ``edges`` and ``box``, share a point.

    Unless their borders meet, they do only if one holds every corner of the other, so one corner tells.
    ``large`` may be one band of a polygon; the polygon is met if any of its bands is.
    """
    x = f"{small}.edges[0].x1"
    y = f"{small}.edges[0].y1"
    borders_meet = f"""
        exists(near, e -> least(e.x1, e.x2) <= {small}.box.east AND greatest(e.x1, e.x2) >= {small}.box.west
            AND exists({small}.edges, f -> e.y1 <= f.y2 AND f.y1 <= e.y2
                AND least(e.x1, e.x2) <= greatest(f.x1, f.x2) AND least(f.x1, f.x2) <= greatest(e.x1, e.x2)
                AND {_straddles_sql("e", "f")} AND {_straddles_sql("f", "e")}))"""
    return expr(f"""
        exists(array({_filter_edges_sql(f"{large}.edges", f"{small}.box.south", f"{small}.box.north")}), near ->
            {y} >= {large}.box.south AND {y} <= {large}.box.north AND {_covers_sql("near", x, y)}
            OR size(near) > 0 AND {_covers_sql(f"{small}.edges", "near[0].x1", "near[0].y1")}
            OR {borders_meet})""")


def _filter_edges_sql(edges: str, south: str, north: str) -> str:
    return f"filter({edges}, e -> e.y2 >= {south} AND e.y1 <= {north})"


def _covers_sql(edges: str, x: str, y: str) -> str:
    return f"""
        aggregate({edges}, 0, (state, e) -> CASE
            WHEN {y} < e.y1 OR {y} > e.y2 THEN state
            WHEN {_orientation_sql("e", x, y)} = 0 AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2)
                THEN state | {_ON_BORDER}
            WHEN {_orientation_sql("e", x, y)} > 0 AND {y} < e.y2 THEN state ^ {_INSIDE}
            ELSE state END) != 0"""


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Positive to the left of the edge's line, negative to its right, zero on it."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def _straddles_sql(edge: str, line: str) -> str:
    ends = (
        _orientation_sql(line, f"{edge}.x{end}", f"{edge}.y{end}") for end in (1, 2)
    )
    return " * ".join(f"signum({side})" for side in ends) + " <= 0"
