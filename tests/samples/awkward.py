"""Small edge-case datasets for every input table. The corrupted content is deliberate."""

import gzip
import json
import math
import random
from datetime import date
from itertools import count

from tests.samples.builders import (
    at,
    make_building_feature,
    make_csv_bytes,
    make_table_markup,
    make_page_body,
    make_page_words,
    polygon_json,
    make_radon_feature,
    make_shape_record,
    make_shapefile_zip,
    make_square_ring,
    make_storm_export,
    storm_feature,
)

# Tracts form a square grid with corners exactly representable as floats, so points can lie exactly on a boundary.
TRACT_SIZE_DEGREES = 2**-6
TRACTS = {
    f"0390{1 + 2 * (x > 2)}0000{x}{y}": (
        10 + x * TRACT_SIZE_DEGREES,
        50 + y * TRACT_SIZE_DEGREES,
    )
    for x in range(5)
    for y in range(3)
}


def build_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        **_build_survey_tables(random.Random(1)),
        **_build_geography_tables(),
        "staged_files": _build_life_expectancy_files()
        + _build_floodplain_files()
        + _build_needs_files(random.Random(2))
        + _build_shapefile_archives(),
        "feature_pages": _build_feature_pages(random.Random(3)),
        "storm_files": _build_storm_files(random.Random(4)),
        "web_responses": _build_web_responses(),
        **_build_report_tables(random.Random(5)),
        "report_words": _build_report_words(),
    }


def _build_survey_tables(rng):
    labels = {
        "B90001_001E": "People | Total",
        "B90002_001E": "Income | Total",
        "B90003_001E": "Poverty | Total",
    }
    labels |= {
        "B90003_002E": "Poverty | Poor, by any measure",
        "B23025_001E": "Work | Total",
    }
    labels |= {
        "B23025_002E": "Work | Active",
        "B23025_004E": "Work | Active | Employed",
        "B23025_904E": "Work | Total",
    }
    groups = [
        "Total",
        "Hill",
        "HILL",
        "St. `Coast`",
        "Mixed",
        "Mixed | Two",
        "date",
        "",
        "null",
    ]
    labels |= {
        f"B02001_00{index}E": f"Heritage | {group}"
        for index, group in enumerate(groups)
    }
    catalogue = {
        f"{code}_{n}YR": f"{label}, {n}yr Estimate"
        for code, label in labels.items()
        for n in (1, 5)
    }
    catalogue |= {
        "B02001_010E_1YR": None,
        "B02001_011E_1YR": "No levels, 1yr Estimate",
        "B02001_012E_5YR": "A, b | c",
    }
    geo_ids = [
        "geoId/03901",
        "geoId/03903",
        "geoId/5203901",
        "GEOID/03901",
        "geoId/0390100001",
        "zip/00101",
    ]
    geo_ids += [f"geoId/{tract}" for tract in TRACTS][:8] + [
        f"censusBlockGroup/03901000000{n}" for n in ("0", "9", "12")
    ]
    series = [
        (
            geo_id,
            code,
            label,
            date(year, 12, 31),
            rng.choice([None, 0.0, 5.0, 5.0, 10.0, rng.randrange(900) / 2]),
        )
        for geo_id in geo_ids
        for code, label in catalogue.items()
        for year in (2019, 2023, 2024)
        if rng.random() < 0.8
    ]
    return {
        "survey_series": series + rng.choices(series, k=400),
        "survey_attributes": list(catalogue.items()),
    }


def _build_geography_tables():
    def make_geometry_row(code, geojson):
        return f"geoId/{code}", None, "coordinates_geojson", geojson

    hole = make_square_ring(
        10 + TRACT_SIZE_DEGREES / 4, 50 + TRACT_SIZE_DEGREES / 4, TRACT_SIZE_DEGREES / 4
    )
    island = make_square_ring(10.25, 50.25, TRACT_SIZE_DEGREES)
    characteristics = [
        make_geometry_row(
            code, polygon_json(make_square_ring(*corner, TRACT_SIZE_DEGREES))
        )
        for code, corner in TRACTS.items()
    ]
    characteristics[0] = make_geometry_row(
        "03901000000",
        json.dumps(
            {
                "type": "MultiPolygon",
                "coordinates": [
                    [make_square_ring(10, 50, TRACT_SIZE_DEGREES), hole],
                    [island],
                ],
            }
        ),
    )
    characteristics += [
        characteristics[1],
        make_geometry_row(
            "03901000001", polygon_json(make_square_ring(11, 51, TRACT_SIZE_DEGREES))
        ),
        make_geometry_row("03901000002", polygon_json(make_square_ring(1, 1, 1)[:-1])),
        make_geometry_row(
            "52001000001",
            polygon_json([(*point, 7) for point in make_square_ring(-1, -1, 1)]),
        ),
        make_geometry_row("52001000002", polygon_json(make_square_ring(-0.0, 0.0, 8))),
        make_geometry_row(
            "52001000003",
            polygon_json(
                [(10.01, 50.02), (10.02, 50.02), (10.03, 50.02), (10.01, 50.02)]
            ),
        ),
        make_geometry_row(
            "52001000004",
            polygon_json(
                [(10.001, 50.001), (10.06, 50.04), (10.0602, 50.04), (10.001, 50.001)]
            ),
        ),
        make_geometry_row(
            "52001000005",
            polygon_json([(str(x), y) for x, y in make_square_ring(1, 1, 1)]),
        ),
        make_geometry_row(
            "52001000006", polygon_json(make_square_ring(1, 1, 1)) + " and more"
        ),
        make_geometry_row("52001000007", polygon_json(make_square_ring(1, 1, 1))[:-9]),
        make_geometry_row("52001000008", polygon_json()),
        make_geometry_row("52001000009", polygon_json([(1, 1), (2, 2), (1, 1)])),
        make_geometry_row("52001000010", polygon_json([[1], [2], [3], [1]])),
        make_geometry_row("52001000011", '{"type": "Point", "coordinates": [1, 2]}'),
        make_geometry_row("52001000012", None),
        make_geometry_row("03901", polygon_json(make_square_ring(9, 49, 2))),
        ("geoId/03901000000", "Tract 0", "fips_code", "03901000000"),
    ]
    chain_edges = [(f"geoId/{n}", f"geoId/{n + 1}") for n in range(20)]
    containment_edges = [
        *chain_edges,
        chain_edges[0],
        ("geoId/3", "geoId/9"),
        ("geoId/12", "geoId/10"),
        ("geoId/5", "geoId/5"),
        ("geoId/5", None),
    ]
    overlap_edges = [
        ("zip/00101", "geoId/03901000000"),
        ("geoId/03901000000", "zip/00101"),
        ("geoId/03901000000", "zip/00102"),
    ]
    overlap_edges += [
        ("zip/00102", "geoId/03901000001"),
        ("zip/00102", "geoId/03901"),
        ("zip/00103", None),
    ]
    names = [
        "St. Varren",
        "EAST ST. VARREN",
        "Stx Varren",
        "St.  Varren",
        "St. Várren",
        None,
    ]
    return {
        "geography_index": [
            (f"geoId/{code}", names[index % 6], "CensusTract")
            for index, code in enumerate(TRACTS)
        ]
        + [("geoId/03901", "st. varren county", "County")],
        "geography_characteristics": characteristics,
        "geography_relationships": [(*edge, "Contains") for edge in containment_edges]
        + [(*edge, "Overlaps") for edge in overlap_edges],
    }


def _build_life_expectancy_files():
    def make_expectancy_line(tract, years, flag="1"):
        return f"{tract},03,901,{tract[5:]},{years},0.004,{flag}"

    def make_life_table_lines(
        tract,
        age_groups=(
            "Under 1",
            "1-4",
            *(f"{n}-{n + 9}" for n in range(5, 85, 10)),
            '"85, ""open"""',
        ),
    ):
        return [
            f"{tract},03,901,1,{age_group},0.01,{1000 - 10 * n},{10 + 5 * (n == 3)},900,1,1,,NULL"
            for n, age_group in enumerate(age_groups)
        ]

    initial_csv = make_csv_bytes(
        make_expectancy_line("03901000000", 77.5),
        make_expectancy_line("03901000000", "NULL"),
        "",
        make_expectancy_line("3901000001", '""', "2.5"),
        make_expectancy_line("", 70),
    )
    revised_csv = make_csv_bytes(
        make_expectancy_line("03901000000", '"8e1"', "-2.5"),
        make_expectancy_line("03903000042", "+.7e2"),
        make_expectancy_line("03903000041", "70."),
        ending="\r\n",
    )
    life_table_lines = (
        make_life_table_lines("03901000000") * 2
        + make_life_table_lines("03901000001")[1:]
        + make_life_table_lines("")
    )
    life_table_lines += [
        line.replace("0.01,1000", ",0") for line in make_life_table_lines("03901000002")
    ]
    malformed_lines = [
        "1,2,3,4,5,6",
        make_expectancy_line("1", 70) + ",",
        make_expectancy_line("1", "n/a"),
        make_expectancy_line("1", "NaN"),
        make_expectancy_line("1", "1e999"),
        make_expectancy_line("1", " 70"),
    ]
    malformed_lines += [
        make_expectancy_line("1", 70, "9223372036854775807.5"),
        make_expectancy_line('"1"x', 70),
        make_expectancy_line('"1', 70),
        make_expectancy_line("1", "7d"),
        " ",
    ]
    return [
        ("d1/X_A.CSV", at(1), initial_csv),
        ("d1/life/_empty_A.CSV", at(1), b""),
        ("d1/life/X_B.CSV.gz", at(1), gzip.compress(make_csv_bytes(*life_table_lines))),
        ("d1/notes_a.csv", at(1), b"not, a, table\nat all"),
        ("d2/é + 100% x_A.CSV/tmp1", at(2), gzip.compress(revised_csv)),
        (
            "d2/Y_A.CSV",
            at(2),
            make_csv_bytes(
                make_expectancy_line("03901000000", 60),
                make_expectancy_line("03901000012", 81),
            ).rstrip(),
        ),
        ("d2/Y_B.CSV", at(2), make_csv_bytes(*life_table_lines)),
        (
            "d2/Z_B.CSV.gz",
            at(2),
            gzip.compress(make_csv_bytes(*life_table_lines))[:-20],
        ),
        (
            "d3/good_A.CSV",
            at(3),
            make_csv_bytes(make_expectancy_line("03901000000", 1)),
        ),
        ("d3/latin_A.CSV", at(3), b"header\n\xe9,1,2,3,4,5,6\n"),
        (
            "d4/good_A.CSV",
            at(4),
            make_csv_bytes(make_expectancy_line("03901000000", 2)),
        ),
        *(
            (
                f"d4/bad{n}_A.CSV",
                at(4),
                make_csv_bytes(make_expectancy_line("1", 70), "", line),
            )
            for n, line in enumerate(malformed_lines)
        ),
        ("_SUCCESS", at(0, 1 / 7), b""),
    ]


def _build_floodplain_files():
    def make_block_group_line(code, land_area="10", population="2.5"):
        return f"{code},{land_area},1,2,3,{population},4,5,6,7,8,{population},9"

    initial_lines = [
        make_block_group_line("039010000001"),
        make_block_group_line("039010000001"),
        make_block_group_line("039010000002", "-99997", "-99999"),
        make_block_group_line("NULL"),
    ]
    initial_lines += [
        make_block_group_line('"039010000011"', "0.5", "-99997"),
        make_block_group_line("03901000012", "", ""),
        make_block_group_line("520010000011", "-99999", ""),
    ]
    return [
        ("d1/a_Floodplain.csv", at(5), make_csv_bytes(*initial_lines)),
        (
            "d2/a_Floodplain.csv",
            at(4),
            make_csv_bytes(
                make_block_group_line("039010000001", "99"),
                make_block_group_line("039030000421"),
                ending="\r\n",
            ),
        ),
        (
            "d3/a_Floodplain.csv",
            at(6),
            make_csv_bytes(make_block_group_line("039010000001"), ""),
        ),
        (
            "d4/a_Floodplain.csv",
            at(6),
            make_csv_bytes(make_block_group_line("0390100000011")),
        ),
        ("d1/a_Floodplain.csv.txt", at(6), b"header\nno table"),
    ]


def _build_needs_files(rng):
    def make_area_line(name, profile):
        return ",".join(
            [
                name,
                *(
                    (
                        rng.choice(["", "0", "1"])
                        if n % 4 != profile
                        else str(rng.randint(5, 9))
                    )
                    for n in range(16)
                ),
            ]
        )

    names = [
        'The "Flats"',
        '"Quoted',
        "NULL",
        " Old Town ",
        "OLD TOWN",
        "",
        "  ",
        *(f"Ward {n}" for n in range(30)),
    ]
    lines = [make_area_line(name, index % 4) for index, name in enumerate(names)] + [
        "Quiet" + "," * 16,
        "Owed,-3,1.5" + ",0" * 14,
    ]
    return [
        (
            "d1/needs/May (1).csv",
            at(31, 1),
            make_csv_bytes(*lines, lines[8], ending="\r\n"),
        ),
        ("d2/needs/good.csv", at(31, -1), make_csv_bytes(*lines[:9])),
        (
            "d2/needs/bad.csv",
            at(70),
            make_csv_bytes(lines[0], make_area_line('"Hill, East"', 0)),
        ),
        ("d3/needs/header only.csv", at(100), make_csv_bytes()),
        ("d3/needs/readme.txt", at(100), b"one\ntwo"),
        ("d4/needs/latin.csv", at(130), b"\xff"),
    ]


def _build_shapefile_archives():
    def make_flood_area(*rings, zone="AE", hazard="T", **extra_attributes):
        return make_shape_record(list(rings)), {
            "FLD_ZONE": zone,
            "SFHA_TF": hazard,
            **extra_attributes,
        }

    hole = make_square_ring(
        10 + TRACT_SIZE_DEGREES / 2, 50 + TRACT_SIZE_DEGREES / 2, TRACT_SIZE_DEGREES
    )
    island_hole = make_square_ring(
        10 + TRACT_SIZE_DEGREES * 7 / 8,
        50 + TRACT_SIZE_DEGREES * 7 / 8,
        TRACT_SIZE_DEGREES / 4,
    )
    island = make_square_ring(
        10 + TRACT_SIZE_DEGREES * 3 / 4,
        50 + TRACT_SIZE_DEGREES * 3 / 4,
        TRACT_SIZE_DEGREES / 2,
    )
    circle = [
        (
            10.06 + 0.012 * math.sin(n * math.tau / 90),
            50.02 + 0.012 * math.cos(n * math.tau / 90),
        )
        for n in range(90)
    ]
    flood_areas = [
        make_flood_area(
            island_hole[::-1],
            make_square_ring(10, 50, 2 * TRACT_SIZE_DEGREES),
            hole[::-1],
            island,
            FLD_AR_ID="007",
            STATIC_BFE=512.5,
        ),
        make_flood_area(),
        make_flood_area(
            [*circle, circle[0]], zone="", ZONE_SUBTY="Étang", STATIC_BFE="*****"
        ),
        make_flood_area(make_square_ring(9, 49, 1.03), zone="X", hazard="F"),
        make_flood_area(make_square_ring(10.07, 50.04, 1e-5), zone="A", hazard=""),
    ]
    return [
        ("d1/flood/a.zip", at(1), make_shapefile_zip(flood_areas)),
        ("d2/flood/a.zip", at(2), make_shapefile_zip(flood_areas[2:3])),
        (
            "d2/flood/other layer.zip",
            at(2),
            make_shapefile_zip(flood_areas, "S_STREAM_LN"),
        ),
        ("d2/flood/cut archive.zip", at(2), make_shapefile_zip(flood_areas)[:-30]),
        ("d2/flood/cut layer.zip", at(2), make_shapefile_zip(flood_areas, cut_bytes=9)),
        ("d2/flood/a.ZIP", at(2), make_shapefile_zip(flood_areas)),
    ]


def _build_feature_pages(rng):
    def sample_point():
        return (
            10 + rng.randrange(-2, 42) * TRACT_SIZE_DEGREES / 8,
            50 + rng.randrange(-2, 26) * TRACT_SIZE_DEGREES / 8,
        )

    def make_radon_tests(start_id, stop_id):
        return [
            make_radon_feature(
                object_id,
                rng.choice([0, 0.4, 4.0, "3.9", 17.25, -999, None]),
                *sample_point(),
                Zip=rng.choice(["00101", "00127-4000", 116, "0010", "ABCDE", None]),
                County=rng.choice([" Lake ", "LAKE", "", None, "Éden"]),
                Valid_Test=rng.choice(["Y", "Y", "y", "N", None]),
                Loc_Code=rng.choice(["B", "", None, 1]),
                Test_Year=rng.choice([2020, 2020.5, "2021", None]),
            )
            for object_id in range(start_id, stop_id)
        ]

    radon_edge_cases = [
        make_radon_feature(900, "<0.3"),
        make_radon_feature(2**63),
        make_radon_feature(901, True, Test_Year=[1]),
        make_radon_feature(None),
    ]
    radon_edge_cases += [
        make_radon_feature(902, x="10.01"),
        make_radon_feature(903, ""),
        make_radon_feature(904, "1e999"),
        make_radon_feature(905, zip="1", Extra={}),
    ]
    radon_edge_cases += [
        None,
        5,
        {},
        {"attributes": []},
        {"attributes": {"OBJECTID": "906"}, "geometry": None},
    ]
    radon_edge_cases += [
        make_radon_feature(907, 1.0, 10.255, 50.255),
        make_radon_feature(907, 2.0, 10.255, 50.255),
        make_radon_feature(908, 3, 0, 0),
    ]

    buildings = [
        make_building_feature(
            n, *sample_point(), rng.choice([0, 1, 1, None]), damage_pct_10m=rng.random()
        )
        for n in range(120)
    ]
    collinear_buildings = [
        make_building_feature(
            200 + n, 10.02 + n * 0.00069 + (n > 30) * 1e-4, 50.03, damage_pct_0m=2.5e-05
        )
        for n in range(50)
    ]
    building_edge_cases = [
        make_building_feature(2**63 - 1, Shape__Area="0.0000005"),
        make_building_feature(-7, -0.001, -0.001, 2),
        make_building_feature(None),
    ]
    building_edge_cases += [
        make_building_feature(300, Shape__Area=999999.9999995),
        make_building_feature(301, damaged="unsure"),
        make_building_feature(302, 10.07, 50.04, size=0.01),
    ]
    building_edge_cases += [
        make_building_feature(303, 10 - 2**-14, 50 + 2 * TRACT_SIZE_DEGREES + 2**-14),
        make_building_feature(304),
        make_building_feature(305),
    ]
    for index, rings in enumerate(
        [
            [],
            [[]],
            [[[10, "50"]]],
            [[[10, None]]],
            [[[10.01, 50.01, "high"]]],
            [[], make_square_ring(1, 1, 1)],
        ]
    ):
        building_edge_cases.append(
            make_building_feature(310 + index) | {"geometry": {"rings": rings}}
        )

    responses = [
        ("radon", "a", 0, at(1), make_page_body(make_radon_tests(0, 60), True)),
        ("radon", "a", 0, at(1), make_page_body(make_radon_tests(0, 50), True)),
        ("radon", "a", 50, at(1, 30), make_page_body(make_radon_tests(45, 150), True)),
        (
            "radon",
            "a",
            60,
            at(1, 60.001),
            make_page_body(make_radon_tests(140, 220), True),
        ),
        ("radon", "a", 155, at(1, 75), make_page_body(radon_edge_cases, "true")),
        ("radon", "a", 155, at(0), None),
        ("radon", "b", 0, at(2), make_page_body(make_radon_tests(0, 9), True)),
        (
            "radon",
            "b",
            5,
            at(2),
            make_page_body([make_radon_feature(1, 0.125, Test_Year="null")]).replace(
                "0.125", "1e999"
            ),
        ),
        ("radon", "c", 0, at(2), make_page_body([], True)),
        (
            "radon",
            "d",
            0,
            at(2),
            make_page_body(make_radon_tests(0, 3)) + " trailing text",
        ),
        ("radon", "e", 0, at(2), make_page_body(make_radon_tests(0, 3))[:-40]),
        ("radon", "f", 7, at(2), '{"features": {"not": "an array"}}'),
        ("damage", "a", 0, at(3), make_page_body(buildings, True)),
        (
            "damage",
            "a",
            120,
            at(3, 1),
            make_page_body(collinear_buildings + building_edge_cases, None),
        ),
        (
            "damage",
            "g",
            0,
            at(4),
            make_page_body(
                [
                    make_building_feature(n, *sample_point(), n % 2)
                    for n in range(100, 140)
                ],
                True,
            ),
        ),
        ("damage", "g", 40, at(4), "<html>Busy</html>"),
        ("damage", "h", 0, at(4), f"[{make_page_body(buildings[:2])}]"),
        ("other", "i", 0, at(5), make_page_body([{"attributes": {"kind": False}}])),
        ("other", "j", 0, at(5), ""),
    ]
    return [
        (response_id, dataset, f"https://maps.example/{endpoint}", *rest)
        for response_id, (dataset, endpoint, *rest) in enumerate(responses, 1)
    ]


def _build_storm_files(rng):
    damage_by_rating = {
        "EF0": "Small limbs down",
        "EF1": "Roof peeled (<25%)",
        "EF3": "Walls collapsed",
        "EF5": "House swept away",
    }

    def make_damage_point(point_id):
        rating = rng.choice([*damage_by_rating, "EFU"])
        fields = {
            "Point_ID": f"P{point_id}",
            "Event_ID": rng.choice(["EV-1", "EV-1", "EV-2", ""]),
            "EF_Rating": rating,
        }
        fields |= {
            "Lon": 10 + rng.randrange(8) * TRACT_SIZE_DEGREES / 8 + 3e-4,
            "Lat": rng.choice([50, 50 + TRACT_SIZE_DEGREES / 8, 50.03, ""]),
        }
        fields |= {
            "Degree_of_Damage": damage_by_rating.get(rating, ""),
            "Comments": rng.choice(["", " a <i>b</i> &amp; c < 5 m "]),
        }
        fields |= {
            "Deaths": rng.choice([0, "", "1.5"]),
            "Estimated_Windspeed_(mph)": rng.choice([90, "007", "<65", 1000]),
        }
        survey_dates = [
            "4/13/2025 0:05 UTC",
            "04/13/2025 23:59 UTC",
            "3/9/2025 02:30 UTC",
            "2/30/2025 1:00 UTC",
            "4/13/2025 24:00 UTC",
        ]
        fields["Survey_Date"] = rng.choice(
            [
                *survey_dates,
                "4/13/25 1:00 UTC",
                "4/13/2025 1:00 CST",
                "4/13/2025 1:5 UTC",
            ]
        )
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.93
        }
        return storm_feature(
            make_table_markup(**sampled_fields),
            Name=rating,
            tessellate=-1,
            visibility=True,
        )

    valid_markup = make_table_markup(
        Point_ID="Q", Event_ID="EV-3", EF_Rating="EF2", Lon=1, Lat=1
    )
    descriptions = [
        None,
        "",
        f"  {valid_markup}\n",
        valid_markup + " edited",
        valid_markup[:-8],
        valid_markup + valid_markup,
        "<table/>",
        make_table_markup(Point_ID="a & b"),
    ]
    descriptions += [
        f"<?xml version='1.0'?>{valid_markup}",
        f"{valid_markup}<!-- note -->",
        f"<!DOCTYPE table>{valid_markup}",
        make_table_markup(Note="&nbsp;"),
    ]
    descriptions += [
        make_table_markup(EF_Rating="EF1", EF_RATING="EF2"),
        make_table_markup(Injuries="several"),
        make_table_markup(Lat="1e999"),
        make_table_markup(Point_ID=""),
    ]
    descriptions += [
        "<t><tr><td>lone</td></tr><tr><td> </td><td>x</td></tr><tbody><tr><td>a</td><td>b</td></tr></tbody></t>"
    ]
    descriptions += [
        "<t><tr><th>h</th><td><b>Photo  Ref</b></td><td><![CDATA[007]]></td><td>more</td></tr></t>"
    ]
    descriptions += [
        make_table_markup(
            Point_ID=f"L{n}", Event_ID="EV-4", EF_Rating="EF1", Lon=n, Lat=2 * n
        )
        for n in range(3)
    ]
    geometries = [
        {"type": "LineString", "coordinates": make_square_ring(0, 0, 1)},
        {"type": "MultiPolygon", "coordinates": [[make_square_ring(0, 0, 1)]]},
    ]
    geometries += [
        {"type": "Point", "coordinates": ["1", 2]},
        {"type": "Point", "coordinates": [1]},
        {"type": "Blob"},
        "here",
    ]
    edge_cases = [
        *map(storm_feature, descriptions),
        *(storm_feature(valid_markup, geometry) for geometry in geometries),
        None,
        {"geometry": None},
    ]
    exports = [
        make_storm_export(*(make_damage_point(rng.randrange(40)) for _ in range(60)))
        for _ in range(4)
    ]
    return [
        *zip(
            ["s/b.json", "s/B.json", "s/Ａ.json", "s/\U0001f32a.json"],
            [at(2), at(2), at(1), at(3)],
            exports,
        ),
        ("s/again.json", at(9), exports[0]),
        ("s/odd.json", at(1), make_storm_export(*edge_cases)),
        ("s/cut.json", at(1), exports[0][:-3]),
        ("s/empty.json", at(1), make_storm_export()),
    ]


def _build_web_responses():
    index_html = """<html><script>document.write('<a href="lifetab_script.csv">x</a>')</script>
        <!-- <a href="lifetab_old.csv">old</a> --><a name="top">Top</a><a href="mailto:desk@a.example">Write</a>
        <A CLASS=x HREF=' ../LifeTab/a.csv '> <b>CSV</b> file &amp; 1 < 2 </A><a href=../LifeTab/a.csv>again</a>
        <a href="../LifeTab/a.csv#rows"></a><a href="get?set=lifetab&amp;f=1.CSV">query</a>
        <a title="a > b" href="lifetab.csv/">folder</a>
        <a href="//b.example/LifeTab/a.csv">elsewhere</a><a href="/lifetab%20é.CSV?v=1">escaped</a>
        <a href="lifetab_gone.csv">gone</a><a href="lifetab_slow.csv">slow</a><a href="lifetab_unknown.csv">unknown</a>
        <a href="lifetab.xlsx">other</a><a href="p0.html#top">next</a><a href="error.html">error</a>"""
    base_url = "https://a.example"
    rows = [
        (f"{base_url}/x/index.html", 200, "text/html; charset=utf-8", index_html, None),
        (
            f"{base_url}/x/error.html",
            500,
            "text/html",
            '<a href="lifetab_hidden.csv">x</a>',
            None,
        ),
        (
            f"{base_url}/unlinked.html",
            200,
            "text/html",
            '<a href="get?lifetab.csv">first</a><a href="LifeTab/a.csv">A</a>',
            None,
        ),
        ("https://b.example/index.html", 200, "text/html", None, None),
        ("https://c.example/index.html", None, None, None, "refused"),
        (f"{base_url}/LifeTab/a.csv", 200, "text/csv", 'é <a href="x">y</a>', None),
        ("https://b.example/LifeTab/a.csv", 302, None, None, None),
        (f"{base_url}/x/get?set=lifetab&f=1.CSV", 200, "text/csv", "1", None),
        (f"{base_url}/x/lifetab.csv/", 200, "text/csv", "", None),
        (f"{base_url}/lifetab%20é.CSV?v=1", 200, "text/csv", "2", None),
        (f"{base_url}/x/lifetab_gone.csv", 404, "text/html", "Gone", None),
        (f"{base_url}/x/lifetab_slow.csv", None, None, None, "no answer " * 40),
        *(
            (
                f"{base_url}/x/p{n}.html",
                200,
                "text/html",
                f'<a href="p{n + 1}.html">on</a><a href="p1.html">back</a>',
                None,
            )
            for n in range(30)
        ),
    ]
    return [(url, at(), *rest) for url, *rest in rows]


def _build_report_tables(rng):
    vocabulary = "the the of soil samples creek high levels radium thorium well Éden µg ½ 14.1 x_y 𝔸 survey water".split()

    def generate_text(n_paragraphs):
        return "".join(
            rng.choice(["\n# ", "\n\n", "\n\n\n", "\r\n", "\n"])
            + " ".join(rng.choices(vocabulary, k=rng.choice([3, 30, 400])))
            + "."
            for _ in range(n_paragraphs)
        )

    shared_text, ids = generate_text(12), count(1)
    uploads = [
        ("reports/a/1.pdf", at(2), generate_text(30)),
        ("reports/a/1.pdf", at(1), generate_text(5)),
        ("reports/a/2.pdf", at(1), generate_text(3)),
    ]
    uploads += [
        ("reports/a/2.pdf", at(1), shared_text),
        ("reports/b_/3.pdf", at(1), shared_text),
        ("Reports/4.pdf", at(1), shared_text),
    ]
    uploads += [
        ("reports/b/gone.pdf", at(2), None),
        ("reports/b/gone.pdf", at(1), shared_text),
        ("reports/b/blank.pdf", at(1), " \n" * 900),
    ]
    uploads += [
        ("reports/b/solid.pdf", at(1), "𝔸" * 3001),
        ("reports/b/fits.pdf", at(1), "so " * 500),
        ("reports/b/marks.pdf", at(1), "?! --"),
    ]
    requests = [
        ("soil CREEK", None, None),
        ("Soil, creek?", "reports/b_", 3),
        ("radium radium éden", "reports/a/", 2000),
    ]
    requests += [
        (None, None, 5),
        ("?!", None, 5),
        ("soil", None, 0),
        ("soil", None, -1),
        ("soil", "nowhere", 5),
        ("zzz", "", 5),
        ("so", "", 1),
    ]
    return {
        "report_texts": [(next(ids), *upload) for upload in uploads],
        "search_requests": [(next(ids), *request) for request in requests],
    }


def _build_report_words():
    header = [["", "Sample", "", ""], ["Analyte", "Date", "Result", "Units"]]
    results = ["1,204.5", "<0.50", "ND", "-3", "n/a", "", "1.", "7"]
    body = [
        ["Ra\n226" if n % 2 else "Th 230", "2020", result, "pCi/g"]
        for n, result in enumerate(results)
    ] + [["", "footer"]]
    titled_table = [["Table 1. " + "wide " * 80], [], *header, *body]
    duplicate_header_table = [
        ["Title"],
        [],
        ["Site", "result", "RESULT", "", "n" * 79 + " tail", "n" * 79 + " rest"],
        *([list("abcdef")] * 8),
    ]
    layouts = {
        261: titled_table,
        262: titled_table,
        263: header + body,
        264: duplicate_header_table,
        265: titled_table,
        267: titled_table,
        268: titled_table[:9],
        269: titled_table[:10],
    }
    layouts |= {
        270: [["prose"]] * 9 + [[]] + header + body,
        271: [["prose"]] * 9 + [[], ["only", "header"]],
        502: titled_table,
    }
    layouts |= {
        272: [["", "never", "labelled"]] * 11 + body,
        273: header + body + [[], ["late gap"]],
    }
    words = [
        word
        for page, rows in layouts.items()
        for word in make_page_words("reports/a.pdf", page, rows)
    ]
    invalid_positions = [
        (None, 1.0, 1.0),
        (2.0, 1.0, 1.0),
        (1.0, math.inf, 1.0),
        (1.0, 2.0, math.nan),
        (1.0, 2.0, None),
    ]
    for page, position in enumerate(invalid_positions, 262):
        words += [
            *make_page_words("reports/b.pdf", page, titled_table),
            ("reports/b.pdf", page, *position, "x"),
        ]
    blank_words = [
        ("reports/a.pdf", 262, None, None, None, " \t"),
        ("reports/a.pdf", 300, 1.0, 2.0, 3.0, None),
    ]
    return (
        words
        + words[:150]
        + blank_words
        + make_page_words("reports/c.pdf", 7, titled_table)
    )
