"""Distances and areas on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    expr,
    flatten,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

from tractwise.functions.numbers import array_sum
from tractwise.functions.plane import map_ring_edges_sql

EARTH_RADIUS_M = 6_371_000.0


def distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = sin(radians(lat2 - lat1) / 2) ** 2
    lon_term = (
        cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(lat_term + lon_term, lit(1.0))))


def area_km2(polygons: str) -> Column:
    """Compute the area of exterior rings minus their holes, treating edges as linear in longitude and latitude.

    A ring's area on the unit sphere is the line integral of sin(latitude) with respect to longitude.
    """
    half_dlat = "(radians(b.y - a.y) / 2)"
    edge_integral = f"radians(b.x - a.x) * sin(radians(a.y + b.y) / 2) * coalesce(try_divide(sin{half_dlat}, {half_dlat}), 1)"
    ring_area = f"abs(aggregate({map_ring_edges_sql('ring', edge_integral)}, 0D, (total, part) -> total + part))"
    signed_areas = f"transform({polygons}, rings -> transform(rings, (ring, no) -> if(no = 0, 1, -1) * {ring_area}))"
    return array_sum(flatten(expr(signed_areas))) * (EARTH_RADIUS_M / 1000) ** 2
