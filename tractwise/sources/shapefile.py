"""Read layers from zipped shapefiles, which store geometries in a ``.shp`` file and attributes in a dBASE table."""

import codecs
import json
import lzma
import math
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from io import BytesIO
from itertools import accumulate, batched, pairwise
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udtf

from tractwise.functions.arrow import flat_map_rows
from tractwise.functions.rings import Ring, assemble_polygons
from tractwise.functions.wkb import POLYGONS_TYPE, encode, polygons_of
from tractwise.operators.lookups import KeySet
from tractwise.operators.partitioning import repartition_evenly
from tractwise.storage.files import read_url
from tractwise.storage.folders import materialize

_RECORD_SCHEMA = "record_no int, wkb binary, properties string, error string"
_BLOCK_SCHEMA = (
    "relative_path string, error string, first_record int, encoding string, descriptors binary, "
    "shape_ends array<int>, shapes binary, rows binary"
)
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
)
_READ_ERRORS = (*_ARCHIVE_ERRORS, struct.error, LookupError, ValueError, OverflowError)
# Shape type codes. Adding 10 or 20 gives the Z or M variant, whose Z and M values are dropped.
_NULL = 0
_POINT = 1
_LINES = 3
_POLYGON = 5
_POINTS = 8
_FILE_CODE, _FILE_HEADER_BYTES = 9994, 100


def read_layer(
    archives: DataFrame,
    layer: str,
    block_records: int = 2000,
    with_polygons: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read one layer, such as ``roads.shp``, from each ``(relative_path, content)`` archive.

    Returns the records that have a geometry, ``(relative_path, record_no, wkb, properties)`` with the attributes
    as JSON, and the archives that could not be fully read, ``(relative_path, error)``. Failed archives produce no
    records. Coordinates are not reprojected. Each archive is split into undecoded record blocks within its input
    partition; the blocks are then shuffled, so a very large layer is decoded in parallel. ``with_polygons`` adds
    the rings of each geometry as ``polygons``.
    """
    read_blocks = partial(
        _read_blocks_or_error, layer=layer, block_records=block_records
    )
    blocks = flat_map_rows(
        archives.select("relative_path", "content"), read_blocks, _BLOCK_SCHEMA
    )
    blocks = repartition_evenly(blocks, "relative_path", "first_record")
    decode_block = partial(_decode_records_or_error, with_polygons=with_polygons)
    records = flat_map_rows(
        blocks,
        decode_block,
        f"relative_path string, polygons {POLYGONS_TYPE}, {_RECORD_SCHEMA}",
    )
    records = materialize(records if with_polygons else records.drop("polygons"))
    has_error = col("error").isNotNull()
    errors = (
        records.where(has_error)
        .groupBy("relative_path")
        .agg(F.min("error").alias("error"))
    )
    failed_paths = KeySet(records.where(has_error).select("relative_path"))
    return failed_paths.exclude(records.where(~has_error).drop("error")), errors


def register_shapefile_reader(spark: SparkSession) -> None:
    """Let SQL read archives: ``SELECT * FROM read_shapefile('s3://maps/a.zip', 'roads.shp')``.

    Rows are those of ``layer_records``. With ``LATERAL`` the address may come from a listing of many archives.
    """

    class ShapefileReader:
        def eval(self, file_url: str, layer: str) -> Iterator[tuple]:
            return iter_layer_records(read_url(file_url), layer)

    spark.udtf.register(
        "read_shapefile",
        udtf(ShapefileReader, returnType=_RECORD_SCHEMA, useArrow=True),
    )


def iter_layer_records(archive: bytes, layer: str) -> Iterator[tuple]:
    """Yield ``(record_no, wkb, properties, error)`` from one archive. Failures yield rows with only ``error`` set."""
    for block in _read_blocks_or_error("", archive, layer, block_records=1000):
        yield from (
            record[2:]
            for record in _decode_records_or_error(*block, with_polygons=False)
        )


def _read_blocks_or_error(
    relative_path: str, content: bytes, layer: str, block_records: int
) -> Iterator[tuple]:
    try:
        for block in _read_blocks(content, layer, block_records):
            yield relative_path, None, *block
    except _READ_ERRORS as error:
        yield relative_path, repr(error), None, None, None, None, None, None


def _decode_records_or_error(
    relative_path: str, error: str | None, *block, with_polygons: bool
) -> list[tuple]:
    try:
        if error is None:
            return [
                (relative_path, *record, None)
                for record in _decode_records(with_polygons, *block)
            ]
    except _READ_ERRORS as decode_error:
        error = repr(decode_error)
    return [(relative_path, None, None, None, None, error)]


def _read_blocks(archive: bytes, layer: str, block_records: int) -> Iterator[tuple]:
    """Yield blocks of raw shapes and attribute rows, with the metadata needed to decode them."""
    stem = posixpath.splitext(layer)[0]
    with zipfile.ZipFile(BytesIO(archive)) as zip_file, zip_file.open(
        layer
    ) as shp, zip_file.open(f"{stem}.dbf") as dbf:
        n_records, header_bytes, row_bytes = struct.unpack("<4xIHH20x", dbf.read(32))
        encoding = _detect_encoding(zip_file, f"{stem}.cpg")
        descriptors = dbf.read(header_bytes - 32)
        rows = (_read_exactly(dbf, row_bytes) for _ in range(n_records))
        for block_index, block in enumerate(
            batched(zip(_read_shapes(shp), rows, strict=True), block_records)
        ):
            shapes, attributes = zip(*block)
            shape_ends = list(accumulate(map(len, shapes)))
            yield 1 + block_index * block_records, encoding, descriptors, shape_ends, b"".join(
                shapes
            ), b"".join(
                attributes
            )


def _read_shapes(stream: BinaryIO) -> Iterator[bytes]:
    if (
        struct.unpack_from(">i", _read_exactly(stream, _FILE_HEADER_BYTES))[0]
        != _FILE_CODE
    ):
        raise ValueError("The layer is not a shapefile.")
    while header := stream.read(8):
        _, n_words = struct.unpack(">2I", header)
        yield _read_exactly(stream, 2 * n_words)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(content := stream.read(size)) < size:
        raise EOFError("The layer is cut off.")
    return content


def _decode_records(
    with_polygons: bool,
    first_record_no: int,
    encoding: str,
    descriptors: bytes,
    shape_ends: list[int],
    shapes: bytes,
    rows: bytes,
) -> Iterator[tuple]:
    """Decode the records in a block, skipping those that have no geometry or are marked as deleted."""
    fields = list(_fields(descriptors, encoding))
    row_bytes = len(rows) // len(shape_ends)
    for index, (start, end) in enumerate(pairwise((0, *shape_ends))):
        row = rows[index * row_bytes : (index + 1) * row_bytes]
        if not row.startswith(b"*") and (
            geometry := _parse_geometry(shapes[start:end])
        ):
            properties = {
                name: _parse_attribute_value(
                    row[span].decode(encoding, "replace"), field_type
                )
                for name, field_type, span in fields
            }
            polygons = polygons_of(*geometry) if with_polygons else None
            yield polygons, first_record_no + index, encode(*geometry), json.dumps(
                properties, ensure_ascii=False
            )


def _parse_geometry(record: bytes) -> tuple[str, list] | None:
    (shape_type,) = struct.unpack_from("<I", record)
    base_type = shape_type % 10
    if shape_type > 28 or base_type not in (_NULL, _POINT, _LINES, _POLYGON, _POINTS):
        raise ValueError(f"Shape type {shape_type} is not supported.")
    if base_type == _NULL:
        return None
    if base_type == _POINT:
        return "Point", _parse_points(record, 4, 1)[0]
    if base_type == _POINTS:
        return "MultiPoint", _parse_points(
            record, 40, struct.unpack_from("<I", record, 36)[0]
        )
    n_parts, n_points = struct.unpack_from("<2I", record, 36)
    points = _parse_points(record, 44 + 4 * n_parts, n_points)
    part_starts = struct.unpack_from(f"<{n_parts}I", record, 44)
    parts = [points[start:end] for start, end in pairwise((*part_starts, n_points))]
    if not parts:
        return None
    geometry_type = "LineString" if base_type == _LINES else "Polygon"
    if base_type == _POLYGON:
        parts = [parts] if len(parts) == 1 else assemble_polygons(parts)[0]
    return (
        (geometry_type, parts[0])
        if len(parts) == 1
        else (f"Multi{geometry_type}", parts)
    )


def _parse_points(record: bytes, offset: int, n_points: int) -> Ring:
    coordinates = struct.unpack_from(f"<{2 * n_points}d", record, offset)
    return list(zip(coordinates[0::2], coordinates[1::2]))


def _fields(descriptors: bytes, encoding: str) -> Iterator[tuple[str, bytes, slice]]:
    """Yield each dBASE field's name, type code and byte range within a row."""
    start = 1
    while not descriptors.startswith(b"\r"):
        name, field_type, width = struct.unpack_from("<11sc4xB", descriptors)
        yield name.partition(b"\0")[0].decode(encoding), field_type, slice(
            start, start + width
        )
        descriptors = descriptors[32:]
        start = start + width


def _parse_attribute_value(
    raw_value: str, field_type: bytes
) -> str | float | bool | None:
    text = raw_value.strip(" \0")
    if field_type == b"L":
        return {"T": True, "Y": True, "F": False, "N": False}.get(text.upper())
    if field_type not in b"NF":
        return text or None
    try:
        number = int(text) if text.lstrip("+-").isdigit() else float(text)
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def _detect_encoding(zip_file: zipfile.ZipFile, cpg_path: str) -> str:
    try:
        return codecs.lookup(
            zip_file.read(cpg_path).decode("ascii", "ignore").strip()
        ).name
    except LookupError:
        return "utf-8"
