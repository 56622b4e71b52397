from functools import cache
from itertools import combinations

from tests.brute_force import shapes
from tests.brute_force.common import (
    is_json_number,
    is_tract,
    get_nested,
    parse_json,
    table,
)


def _parse_polygons(geojson):
    geometry = parse_json(geojson)
    geom_type = get_nested(geometry, "type")
    coordinates = get_nested(geometry, "coordinates")
    polygons = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(geom_type)
    try:
        rings = [ring for polygon in polygons for ring in polygon]
        is_numeric = all(
            is_json_number(p[0]) and is_json_number(p[1])
            for ring in rings
            for p in ring
        )
        if (
            rings
            and all(polygons)
            and is_numeric
            and all(len(r) >= 4 and r[0][:2] == r[-1][:2] for r in rings)
        ):
            return geom_type, [
                [[(float(p[0]), float(p[1])) for p in ring] for ring in polygon]
                for polygon in polygons
            ]
    except (TypeError, IndexError):
        pass
    return None


@cache
def boundary_geometries(data_dir):
    geometry_by_id = {}
    for row in sorted(
        table(data_dir, "geography_characteristics"), key=lambda row: row["value"] or ""
    ):
        if row["relationship_type"] == "coordinates_geojson" and (
            geometry := _parse_polygons(row["value"])
        ):
            geometry_by_id.setdefault(row["geo_id"], geometry)
    return [
        {
            "geo_id": geo_id,
            "geometry_type": geom_type,
            "polygons": polygons,
            "box": shapes.box(shapes.get_vertices(polygons)),
            "wkb_hex": shapes.wkb_hex(
                geom_type, polygons[0] if geom_type == "Polygon" else polygons
            ),
            "n_rings": sum(map(len, polygons)),
            "n_points": len(shapes.get_vertices(polygons)),
            **dict(
                zip(
                    ("min_lon", "min_lat", "max_lon", "max_lat"),
                    shapes.box(shapes.get_vertices(polygons)),
                )
            ),
        }
        for geo_id, (geom_type, polygons) in geometry_by_id.items()
    ]


@cache
def tracts(data_dir):
    return [row for row in boundary_geometries(data_dir) if is_tract(row["geo_id"])]


@cache
def tract_at(data_dir, lon, lat):
    if lon is None:
        return "none"
    candidates = (
        tract
        for tract in tracts(data_dir)
        if shapes.boxes_intersect(tract["box"], (lon, lat, lon, lat))
    )
    matching_ids = (
        t["geo_id"]
        for t in candidates
        if any(shapes.covers_point(p, (lon, lat)) for p in t["polygons"])
    )
    return min(matching_ids, default="none")


@cache
def tract_neighbors(data_dir):
    vertices = {
        tract["geo_id"]: set(shapes.get_vertices(tract["polygons"]))
        for tract in tracts(data_dir)
    }
    return [
        {
            "geo_id": a,
            "neighbor_id": b,
            "shared_points": len(shared_vertices),
            "same_county": a[:11] == b[:11],
        }
        for a, b in combinations(sorted(vertices), 2)
        if (shared_vertices := vertices[a] & vertices[b])
    ]
