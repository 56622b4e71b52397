"""Test data builders for the file formats that the jobs read."""

import json
import struct
import zipfile
from datetime import UTC, datetime, timedelta
from io import BytesIO
from itertools import accumulate


def at(days: float = 0, minutes: float = 0) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days, minutes=minutes)


def make_square_ring(
    west: float, south: float, size: float
) -> list[tuple[float, float]]:
    """Build a closed square ring with clockwise winding order."""
    return [
        (west, south),
        (west, south + size),
        (west + size, south + size),
        (west + size, south),
        (west, south),
    ]


def polygon_json(*rings) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def make_csv_bytes(*lines: str, ending: str = "\n") -> bytes:
    return "".join(line + ending for line in ("header", *lines)).encode()


def make_page_body(features: list, has_more: object = False) -> str:
    return json.dumps({"features": features, "exceededTransferLimit": has_more})


def make_radon_feature(object_id, result=1.0, x=10.01, y=50.01, **overrides) -> dict:
    attributes = {
        "OBJECTID": object_id,
        "Final_Result": result,
        "Zip": "00101",
        "Valid_Test": "Y",
        "Test_Year": 2020,
    }
    return {"attributes": attributes | overrides, "geometry": {"x": x, "y": y}}


def make_building_feature(
    building_id, lon=10.01, lat=50.01, damaged=1, size=2**-13, **overrides
) -> dict:
    attributes = {"fid": 1, "id": building_id, "damaged": damaged, "Shape__Area": 80.5}
    return {
        "attributes": attributes | overrides,
        "geometry": {"rings": [make_square_ring(lon - size / 2, lat - size / 2, size)]},
    }


def make_table_markup(**fields) -> str:
    rows = "".join(
        f"<tr><td>{name.replace('_', ' ')}</td><td>{value}</td></tr>"
        for name, value in fields.items()
    )
    return f"<table>{rows}</table>"


def storm_feature(description, geometry=None, **properties) -> dict:
    geometry = geometry or {"type": "Point", "coordinates": [1, 2, 0.0]}
    return {
        "type": "Feature",
        "properties": {"description": description, **properties},
        "geometry": geometry,
    }


def make_storm_export(*features) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features})


def make_shape_record(parts: list, shape_type: int = 5) -> bytes:
    """Encode a shapefile polygon or polyline record, or a null shape if ``parts`` is empty."""
    if not parts:
        return struct.pack("<i", 0)
    *part_offsets, n_points = accumulate(map(len, parts), initial=0)
    header = struct.pack(
        f"<i32xii{len(parts)}i", shape_type, len(parts), n_points, *part_offsets
    )
    return header + b"".join(
        struct.pack("<dd", *point) for part in parts for point in part
    )


def make_shapefile_zip(
    records: list[tuple[bytes, dict]], layer: str = "S_FLD_HAZ_AR", cut_bytes: int = 0
) -> bytes:
    """Build a ZIP archive containing one shapefile layer. Fields whose names end in ``BFE`` are numeric."""
    shp = shx = struct.pack(">i96x", 9994)
    for record_number, (shape, _) in enumerate(records, 1):
        shx += struct.pack(">ii", len(shp) // 2, len(shape) // 2)
        shp += struct.pack(">ii", record_number, len(shape) // 2) + shape
    field_names = sorted({name for _, attributes in records for name in attributes})
    field_width = 20
    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(field_names),
        1 + field_width * len(field_names),
    )
    for name in field_names:
        dbf += struct.pack(
            "<11sc4xB15x",
            name.encode(),
            b"N" if name.endswith("BFE") else b"C",
            field_width,
        )
    dbf += b"\r"
    for _, attributes in records:
        dbf += b" " + b"".join(
            str(attributes.get(name, "")).encode().ljust(field_width)
            for name in field_names
        )
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for extension, content in (
            ("shp", shp[: len(shp) - cut_bytes]),
            ("shx", shx),
            ("dbf", dbf),
        ):
            archive.writestr(f"{layer}.{extension}", content)
    return buffer.getvalue()


def make_page_words(
    file_name: str, page_number: int, rows: list[list[str]]
) -> list[tuple]:
    """Lay out cells as word records, with rows 12 points apart and columns 200 points wide. Empty rows leave gaps."""
    words = []
    for row_index, row in enumerate(rows):
        for column_index, cell in enumerate(row):
            x0 = 50.0 + 200 * column_index
            for word in filter(None, cell.split(" ")):
                words.append(
                    (
                        file_name,
                        page_number,
                        x0,
                        x0 + len(word),
                        40.0 + 12 * row_index + column_index % 3 / 2,
                        word,
                    )
                )
                x0 += len(word) + 2
    return words
