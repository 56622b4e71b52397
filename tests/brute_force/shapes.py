"""Planar and spherical geometry helpers, with exact arithmetic for near-collinear orientation tests."""

import math
import struct
from fractions import Fraction
from itertools import combinations, pairwise

from tests.brute_force.common import is_json_number

GEOMETRY_TYPES = [
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
]


def wkb_hex(geom_type, coordinates):
    def encode(value, depth):
        if depth == 0:
            if not all(
                is_json_number(coord) or isinstance(coord, float) for coord in value[:2]
            ):
                raise ValueError(value)
            return struct.pack("<dd", value[0], value[1]).hex()
        return struct.pack("<I", len(value)).hex() + "".join(
            encode(item, depth - 1) for item in value
        )

    type_code = GEOMETRY_TYPES.index(geom_type) + 1
    if type_code <= 3:
        body = encode(coordinates, type_code - 1)
    else:
        body = struct.pack("<I", len(coordinates)).hex() + "".join(
            wkb_hex(geom_type[5:], part) for part in coordinates
        )
    return (struct.pack("<BI", 1, type_code).hex() + body).upper()


def box(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs), max(ys)


def centre(points):
    west, south, east, north = box(points)
    return (west + east) / 2, (south + north) / 2


def boxes_intersect(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def get_vertices(polygons):
    return [point for polygon in polygons for ring in polygon for point in ring]


def edges(polygon):
    return [edge for ring in polygon for edge in pairwise([*ring, ring[0]])]


def turn(a, b, c):
    approx_cross = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    if abs(approx_cross) > 1e-9:
        return approx_cross
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def on_edge(point, edge):
    return boxes_intersect(box(edge), point * 2) and turn(*edge, point) == 0


def covers_point(polygon, point):
    def encloses_point(ring):
        angles = [math.atan2(y - point[1], x - point[0]) for x, y in [*ring, ring[0]]]
        return (
            abs(sum(math.remainder(b - a, math.tau) for a, b in pairwise(angles)))
            > math.pi
        )

    if any(on_edge(point, edge) for edge in edges(polygon)):
        return True
    return encloses_point(polygon[0]) and not any(map(encloses_point, polygon[1:]))


def edges_cross(e, f):
    return turn(*e, f[0]) * turn(*e, f[1]) < 0 and turn(*f, e[0]) * turn(*f, e[1]) < 0


def polygons_intersect(small, large):
    bbox = box(small[0])
    candidate_edges = [
        edge for edge in edges(large) if boxes_intersect(box(edge), bbox)
    ]
    return (
        any(
            covers_point(large, point)
            for point in small[0][: None if candidate_edges else 1]
        )
        or any(covers_point(small, edge[0]) for edge in candidate_edges)
        or any(edges_cross(e, f) for e in edges(small) for f in candidate_edges)
    )


def covered_share(polygons, covering_polygons):
    """Return the exact area fraction of ``polygons`` inside ``covering_polygons``, using trapezoidal decomposition."""
    boundaries = [
        [edge for polygon in polygons for edge in edges(polygon)],
        *map(edges, covering_polygons),
    ]
    bbox = box(get_vertices(polygons))
    candidate_edges = [
        edge
        for boundary in boundaries
        for edge in boundary
        if boxes_intersect(box(edge), bbox)
    ]
    y_levels = {point[1] for edge in candidate_edges for point in edge}
    for e, f in combinations(candidate_edges, 2):
        if boxes_intersect(box(e), box(f)) and edges_cross(e, f):
            start_cross = turn(*f, e[0])
            end_cross = turn(*f, e[1])
            y_levels.add(
                e[0][1]
                + (e[1][1] - e[0][1]) * float(start_cross / (start_cross - end_cross))
            )
    total_area = covered_area = 0.0
    for low, high in pairwise(sorted(y_levels)):
        y, active_ids = (low + high) / 2, set()
        crossings = sorted(
            (x1 + (y - y1) / (y2 - y1) * (x2 - x1), boundary_id)
            for boundary_id, boundary in enumerate(boundaries)
            for (x1, y1), (x2, y2) in boundary
            if (y1 > y) != (y2 > y)
        )
        for (x, boundary_id), (next_x, _) in pairwise(crossings):
            active_ids ^= {boundary_id}
            if 0 in active_ids:
                total_area += (next_x - x) * (high - low)
                covered_area += (next_x - x) * (high - low) * (len(active_ids) > 1)
    return covered_area / total_area if total_area > 1e-15 else 0.0


def great_circle_distance_m(a, b):
    def to_unit_vector(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )


def ring_km2(ring):
    """Return the ring's spherical area in square kilometres, integrating along each edge with Simpson's rule."""
    total = 0.0
    for (x1, y1), (x2, y2) in edges([ring]):
        sin_ends = math.sin(math.radians(y1)) + math.sin(math.radians(y2))
        sin_mid = math.sin(math.radians(y1 + y2) / 2)
        total += math.radians(x2 - x1) * (sin_ends + 4 * sin_mid) / 6
    return abs(total) * 6371**2


def hull(points):
    """Return the convex hull of the points, using the gift wrapping algorithm."""
    vertices = [min(points)]
    while True:
        current = candidate = vertices[-1]
        for point in points:
            orientation = turn(current, candidate, point)
            if (
                orientation < 0
                or orientation == 0
                and math.dist(current, point) > math.dist(current, candidate)
            ):
                candidate = point
        if candidate == vertices[0]:
            return vertices
        vertices.append(candidate)
