import json
import struct
import zipfile
from io import BytesIO

import pytest

from tests.brute_force import flood_zones as brute_force
from tests.brute_force.common import key_getter, group_by, known, table
from tests.brute_force.shapes import wkb_hex
from tests.samples.builders import (
    at,
    make_shape_record,
    make_shapefile_zip,
    make_square_ring,
)
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tractwise.plans import flood_zones
from tractwise.sources.inputs import read_input
from tractwise.sources.shapefile import iter_layer_records, read_layer

JOBS = [
    flood_zones.flood_zones_load,
    flood_zones.flood_zone_counts,
    flood_zones.flood_zone_areas,
    flood_zones.buildings_in_flood_zones,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force(spark, data_dir, job):
    assert_matches_reference(job, brute_force, spark, data_dir, ignore=["raw_metadata"])


def test_building_and_zone_edges_are_not_exploded_or_broadcast(spark, awkward_dir):
    plan = get_executed_plan(flood_zones.buildings_in_flood_zones(spark, awkward_dir))
    assert not [
        line for line in plan.splitlines() if "Generate" in line and "edges" in line
    ]
    assert "BroadcastExchange" not in plan


@pytest.mark.also_larger
def test_estimated_flood_shares_are_within_tolerance(spark, data_dir):
    exact = brute_force.compute_flood_shares(data_dir)
    estimated = dict(
        collect_sorted_tuples(flood_zones.tract_flood_overlay(spark, data_dir))
    )
    assert estimated == pytest.approx(exact, abs=0.01)
    assert all(estimated[tract] == 0 for tract in exact if exact[tract] == 0)


def test_load_preserves_attributes_reports_bad_archives_and_registers_sql_function(
    spark, awkward_dir, warehouse
):
    zones_df = flood_zones.flood_zones_load(spark, awkward_dir, warehouse.root).where(
        "relative_path = 'd1/flood/a.zip'"
    )
    attributes = json.loads(zones_df.where("record_no = 1").first().raw_metadata)
    assert attributes == {
        "FLD_AR_ID": "007",
        "FLD_ZONE": "AE",
        "SFHA_TF": "T",
        "STATIC_BFE": 512.5,
        "ZONE_SUBTY": None,
    }

    error_paths = sorted(
        row["relative_path"]
        for row in collect_dicts(warehouse.table("flood_zone_errors").read())
    )
    assert error_paths == [
        f"d2/flood/{name}.zip" for name in ("cut archive", "cut layer", "other layer")
    ]

    archive_url = warehouse.files("landing").url("d2/flood/other layer.zip")
    sql_df = spark.sql(
        f"SELECT record_no, hex(wkb) FROM read_shapefile('{archive_url}', 'S_STREAM_LN.shp')"
    )
    assert collect_sorted_tuples(sql_df) == collect_sorted_tuples(
        zones_df.select("record_no", "wkb_hex")
    )


@pytest.mark.parametrize(
    ("record", "kind", "coordinates"),
    [
        (struct.pack("<idd", 1, 1, 2), "Point", (1, 2)),
        (struct.pack("<idddd", 11, 1, 2, 3, 4), "Point", (1, 2)),
        (struct.pack("<i32xi4d", 8, 2, 1, 2, 3, 4), "MultiPoint", [(1, 2), (3, 4)]),
        (make_shape_record([[(0, 0), (1, 1)]], 3), "LineString", [(0, 0), (1, 1)]),
        (
            make_shape_record([[(0, 0), (1, 1)], [(2, 2), (3, 3)]], 23),
            "MultiLineString",
            [[(0, 0), (1, 1)], [(2, 2), (3, 3)]],
        ),
        (
            make_shape_record(
                [make_square_ring(0, 0, 2), make_square_ring(5, 5, 1)[::-1]]
            ),
            "MultiPolygon",
            [[make_square_ring(0, 0, 2)], [make_square_ring(5, 5, 1)[::-1]]],
        ),
    ],
    ids=[
        "point",
        "point with height",
        "points",
        "line",
        "lines with measures",
        "hole outside every ring",
    ],
)
def test_other_shape_types_are_converted_to_wkb(record, kind, coordinates):
    ((_, wkb, _, _),) = iter_layer_records(
        make_shapefile_zip([(record, {"A": "b"})], "layer"), "layer.shp"
    )
    assert wkb.hex().upper() == wkb_hex(kind, coordinates)


def test_inventory_counts_match_loaded_records(spark, data_dir):
    areas_by_path = group_by(
        brute_force.flood_zones_load(data_dir), key_getter("relative_path")
    )
    rows = collect_dicts(flood_zones.flood_archive_inventory(spark, data_dir))
    assert len(rows) == sum(
        file["relative_path"].endswith(".zip")
        for file in table(data_dir, "staged_files")
    )
    for row in rows:
        areas = areas_by_path[row["relative_path"]]
        expected_counts = (
            len(areas),
            sum(len(area["polygons"]) > 1 for area in areas),
            known(areas, "sfha_tf").count("T"),
        )
        assert key_getter("n_areas", "n_multipart", "n_high_hazard")(row) == (
            (None,) * 3 if row["error"] and not areas else expected_counts
        )


def test_archive_truncated_in_later_block_yields_no_records(spark, awkward_dir):
    archives_df = read_input(spark, awkward_dir, "staged_files").where(
        "relative_path LIKE '%.zip'"
    )
    records_df, _ = read_layer(archives_df, flood_zones.HAZARD_LAYER, block_records=2)
    actual_df = records_df.selectExpr(
        "relative_path", "record_no", "hex(wkb) AS wkb_hex"
    )
    assert_same_rows(actual_df, brute_force.flood_zones_load(awkward_dir))


def test_corrupt_lzma_archive_is_reported_and_valid_archives_load(
    spark, make_data, warehouse
):
    valid_zip = make_shapefile_zip(
        [(make_shape_record([make_square_ring(0, 0, 1)]), {"FLD_ZONE": "A"})]
    )
    lzma_buffer = BytesIO()
    with zipfile.ZipFile(BytesIO(valid_zip)) as source, zipfile.ZipFile(
        lzma_buffer, "w", zipfile.ZIP_LZMA
    ) as target:
        for name in source.namelist():
            target.writestr(name, source.read(name))
    # Deliberately corrupt the first member's compressed data.
    corrupt_zip = (
        lzma_buffer.getvalue()[:55] + b"\xff" * 20 + lzma_buffer.getvalue()[75:]
    )
    input_dir = make_data(
        staged_files=[("d/good.zip", at(), valid_zip), ("d/bad.zip", at(), corrupt_zip)]
    )
    assert flood_zones.flood_zones_load(spark, input_dir, warehouse.root).count() == 1
    ((path, error),) = collect_sorted_tuples(
        warehouse.table("flood_zone_errors").read()
    )
    assert path == "d/bad.zip" and "LZMA" in error
