import struct
import zipfile
from functools import cache
from io import BytesIO
from itertools import accumulate

from tests.brute_force import shapes
from tests.brute_force.common import key_getter, group_by, known, table
from tests.brute_force.geography import tracts
from tests.brute_force.services import building_merge


def _read_shp_rings(shp, shx):
    """Yield the rings of each shapefile record, using the offsets in the .shx index."""
    for word_offset, _ in struct.iter_unpack(">ii", shx[100:]):
        offset = 2 * word_offset + 8
        if not struct.unpack_from("<i", shp, offset)[0]:
            yield []
            continue
        n_parts, n_points = struct.unpack_from("<ii", shp, offset + 36)
        part_starts = [*struct.unpack_from(f"<{n_parts}i", shp, offset + 44), n_points]
        points = [
            struct.unpack_from("<dd", shp, offset + 44 + 4 * n_parts + 16 * i)
            for i in range(n_points)
        ]
        yield [points[start:end] for start, end in zip(part_starts, part_starts[1:])]


def _read_dbf_records(dbf):
    n_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    widths = {
        dbf[pos : pos + 11].rstrip(b"\0").decode(): dbf[pos + 16]
        for pos in range(32, header_size - 1, 32)
    }
    for i in range(n_records):
        offsets = accumulate(widths.values(), initial=header_size + i * record_size + 1)
        yield {
            name: dbf[pos : pos + widths[name]].decode().strip() or None
            for name, pos in zip(widths, offsets)
        }


def _assemble_polygons(rings):
    shells = [
        ring
        for ring in rings
        if sum(shapes.turn(ring[0], *edge) for edge in shapes.edges([ring])) < 0
    ]
    polygons = [[shell] for shell in shells]
    for hole in (ring for ring in rings if ring not in shells):
        enclosing = [
            polygon
            for polygon in polygons
            if all(shapes.covers_point(polygon[:1], point) for point in hole)
        ]
        min(enclosing, key=lambda polygon: shapes.ring_km2(polygon[0])).append(hole)
    return polygons


@cache
def flood_zones_load(data_dir):
    areas = []
    for file in table(data_dir, "staged_files"):
        try:
            archive = zipfile.ZipFile(
                BytesIO(
                    file["content"] if file["relative_path"].endswith(".zip") else b""
                )
            )
            shp, shx, dbf = (
                archive.read(f"S_FLD_HAZ_AR.{extension}")
                for extension in ("shp", "shx", "dbf")
            )
            records = list(zip(_read_shp_rings(shp, shx), _read_dbf_records(dbf)))
        except (zipfile.BadZipFile, KeyError, struct.error):
            continue
        for record_no, (rings, attrs) in enumerate(records, 1):
            if polygons := _assemble_polygons(rings):
                geometry = (
                    ("Polygon", polygons[0])
                    if len(polygons) == 1
                    else ("MultiPolygon", polygons)
                )
                area = {
                    name: attrs.get(name.upper())
                    for name in ("fld_ar_id", "fld_zone", "zone_subty", "sfha_tf")
                }
                area |= {
                    "relative_path": file["relative_path"],
                    "record_no": record_no,
                    "polygons": polygons,
                }
                areas.append(
                    area
                    | {
                        "wkb_hex": shapes.wkb_hex(*geometry),
                        "box": shapes.box(shapes.get_vertices(polygons)),
                    }
                )
    return areas


def flood_zone_counts(data_dir):
    areas_by_zone = group_by(
        flood_zones_load(data_dir), key_getter("fld_zone", "zone_subty")
    )
    return [areas[0] | {"row_count": len(areas)} for areas in areas_by_zone.values()]


def flood_zone_areas(data_dir):
    def compute_area_km2(area):
        return sum(
            shapes.ring_km2(shell) - sum(map(shapes.ring_km2, holes))
            for shell, *holes in area["polygons"]
        )

    for zone, areas in group_by(
        flood_zones_load(data_dir), key_getter("fld_zone")
    ).items():
        areas_km2 = list(map(compute_area_km2, areas))
        yield {
            "fld_zone": zone,
            "n_areas": len(areas_km2),
            "total_km2": sum(areas_km2),
            "largest_km2": max(areas_km2),
        }


def buildings_in_flood_zones(data_dir):
    for building in building_merge(data_dir):
        if building["lon"] is None or not building["geometry"]["rings"][0]:
            continue
        ring = [
            (float(point[0]), float(point[1]))
            for point in building["geometry"]["rings"][0]
        ]
        bbox = shapes.box(ring)
        candidates = (
            area
            for area in flood_zones_load(data_dir)
            if shapes.boxes_intersect(area["box"], bbox)
        )
        if matches := [
            a
            for a in candidates
            if any(shapes.polygons_intersect([ring], part) for part in a["polygons"])
        ]:
            zones = ",".join(sorted(set(known(matches, "fld_zone"))))
            yield building | {
                "n_areas": len(matches),
                "zones": zones,
                "high_hazard": "T" in known(matches, "sfha_tf"),
            }


def compute_flood_shares(data_dir):
    hazards = [area for area in flood_zones_load(data_dir) if area["sfha_tf"] == "T"]
    return {
        tract["geo_id"]: shapes.covered_share(
            tract["polygons"],
            [
                part
                for area in hazards
                if shapes.boxes_intersect(area["box"], tract["box"])
                for part in area["polygons"]
            ],
        )
        for tract in tracts(data_dir)
    }
