from datetime import date
from decimal import Decimal

import pytest

from tests.samples.builders import (
    at,
    make_table_markup,
    polygon_json,
    make_square_ring,
    make_storm_export,
    storm_feature,
)
from tests.support import collect_sorted_tuples
from tractwise.plans.dictionary import profile_columns
from tractwise.plans.exposure import storm_population_exposure
from tractwise.plans.geography import GEOJSON_BOUNDARY
from tractwise.plans.survey import POOR, POPULATION
from tractwise.sources.inputs import create_literal_df


def test_profile_columns_computes_stats_by_type_and_handles_empty_table(spark):
    rows = [
        ("é𝔸", 1.5, Decimal("2.50"), at(1)),
        ("", -9.0, Decimal("2.50"), at(2)),
        (None, None, None, at(2)),
    ]
    df = create_literal_df(
        spark, rows, "name string, amount double, price decimal(3,2), seen timestamp"
    )
    assert collect_sorted_tuples(
        profile_columns({"full": df, "none": df.select("name").limit(0)}).drop(
            "description"
        )
    ) == [
        ("full", "amount", "double", 3, 1, None, -9, 1.5, None),
        ("full", "name", "string", 3, 1, 2, None, None, 2),
        ("full", "price", "decimal(3,2)", 3, 1, 1, 2.5, 2.5, None),
        ("full", "seen", "timestamp", 3, 0, 2, None, None, None),
        ("none", "name", "string", 0, 0, 0, None, None, None),
    ]


def test_storm_exposure_matches_hand_calculated_values(spark, make_data):
    vertices = [(0, 0, "EF1"), (6, 0, "EF0"), (0, 6, "EF0")]
    points = (
        make_table_markup(Point_ID=n, Event_ID="E", EF_Rating=ef, Lon=x, Lat=y)
        for n, (x, y, ef) in enumerate(vertices)
    )
    # The triangle covers 13/15 of the first tract's area, half of the second, and all of the third.
    boundaries = [
        polygon_json(make_square_ring(0, 0, 4), make_square_ring(1, 1, 1)),
        *map(polygon_json, (make_square_ring(4, 0, 2), make_square_ring(0, 4, 1))),
    ]
    tracts = [f"geoId/{tract_no:011d}" for tract_no in range(3)]
    observations = [
        (0, POPULATION, 2020, 1.0),
        (0, POPULATION, 2021, 150.0),
        (0, POPULATION, 2022, None),
    ]
    observations += [
        (1, POPULATION, 2020, 40.0),
        (0, POOR, 2020, 30.0),
        (2, POOR, 2020, 7.0),
    ]
    input_dir = make_data(
        storm_files=[("s", at(), make_storm_export(*map(storm_feature, points)))],
        geography_characteristics=[
            (tract, None, GEOJSON_BOUNDARY, boundary)
            for tract, boundary in zip(tracts, boundaries)
        ],
        survey_series=[
            (tracts[n], code, None, date(year, 12, 31), value)
            for n, code, year, value in observations * 2
        ],
    )
    expected = [("E", 0, 130 + 20, 26 + 7, 15 / 18), ("E", 1, 0, 0, None)]
    assert collect_sorted_tuples(storm_population_exposure(spark, input_dir)) == [
        pytest.approx(row) for row in expected
    ]
