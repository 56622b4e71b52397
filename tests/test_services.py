import gzip
import json
from bisect import bisect_left, bisect_right
from pathlib import Path
from urllib.parse import parse_qsl

import pytest

from tests.brute_force import services as brute_force
from tests.brute_force.common import key_getter, group_by, known, parse_json
from tests.samples.builders import at, make_page_body, make_radon_feature
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
)
from tractwise.plans import buildings, damage, radon, services
from tractwise.sources.feature_service import HttpPages, land_pages
from tractwise.sources.http import Response
from tractwise.sources.inputs import create_literal_df

JOBS = [
    services.feature_pages_fetch,
    services.feature_attribute_census,
    services.feature_rejects,
    radon.radon_merge,
    radon.eligible_zip_radon,
    radon.radon_county_years,
    radon.radon_by_tract,
    radon.radon_interpolation,
    buildings.building_merge,
    damage.damage_by_tract,
    damage.damage_grid,
    damage.damage_clusters,
    damage.nearest_storm_point,
]


def read_landed_files(warehouse):
    landing_dir = Path(warehouse.files("pages").root.removeprefix("file:"))
    return {
        path: gzip.decompress(path.read_bytes()).decode()
        for path in landing_dir.rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_brute_force(spark, data_dir, job):
    assert_matches_reference(job, brute_force, spark, data_dir)


@pytest.mark.parametrize(
    ("job", "dataset"),
    [(radon.radon_results, "radon"), (buildings.building_damage, "damage")],
)
def test_every_landed_feature_is_parsed_or_quarantined(
    spark, data_dir, warehouse, job, dataset
):
    expected = getattr(brute_force, job.__name__)(data_dir)
    rows = assert_same_rows(
        job(spark, data_dir, warehouse.root), expected, ignore=["geometry_data"]
    )
    feature_key = key_getter("fetch_id", "pos")
    assert {feature_key(row): parse_json(row["geometry_data"]) for row in rows} == {
        feature_key(row): row["geometry"] for row in expected
    }

    requests = [
        request
        for request in brute_force.feature_pages_fetch(data_dir)
        if request["dataset"] == dataset
    ]
    quarantined_keys = set(
        map(feature_key, collect_dicts(warehouse.table(f"{dataset}_quarantine").read()))
    )
    assert len(rows) + len(quarantined_keys) == sum(known(requests, "n_features"))
    assert warehouse.table(f"{dataset}_raw").read().count() == len(
        known(requests, "n_features")
    )


def test_page_fetch_is_idempotent(spark, awkward_dir, warehouse):
    requests = collect_dicts(
        services.feature_pages_fetch(spark, awkward_dir, warehouse.root)
    )
    initial_files = read_landed_files(warehouse)
    bodies = {
        entry["fetch_id"]: entry["body"] for entry in brute_force.log(awkward_dir)
    }
    assert sorted(initial_files.values()) == sorted(
        bodies[row["fetch_id"]] for row in requests if row["outcome"] != "failed"
    )

    next(iter(initial_files)).write_bytes(b"an earlier copy")
    services.feature_pages_fetch(spark, awkward_dir, warehouse.root)
    assert read_landed_files(warehouse) == initial_files


def test_http_pagination_fetches_each_feature_once_despite_short_pages_and_failures(
    spark, warehouse
):
    failed_requests = []

    def fake_get(url, timeout):
        name, query = url.split("?")
        if "returnIdsOnly" in query:
            return Response(200, b'{"objectIdFieldName": "gid"}')
        assert "orderByFields=gid" in query
        offset, page_size = (
            int(dict(parse_qsl(query))[key])
            for key in ("resultOffset", "resultRecordCount")
        )
        if name == "exact" and len(failed_requests) < 2:
            failed_requests.append(url)
            return [Response(503), Response(200, b'{"error": {}}')][
                len(failed_requests) - 1
            ]
        if name == "broken" and offset:
            return Response(None, error_text=f"no answer in {timeout} seconds")
        total = {"empty": 0, "exact": 10, "long": 61, "broken": 50}[name]
        ids = list(range(total))[offset : offset + (7 if offset == 20 else page_size)]
        page = {
            "features": [f"{name} {n}" for n in ids],
            "exceededTransferLimit": offset + len(ids) < total,
        }
        return Response(200, json.dumps(page).encode())

    services_df = create_literal_df(
        spark,
        [("d", name) for name in ("empty", "exact", "long", "broken")],
        "dataset string, service_url string",
    )
    transport = HttpPages(page_size=10, connections=2, get=fake_get, pauses=(0, 0, 0))
    requests_df = land_pages(services_df, transport, warehouse.files("pages"))
    last_pages_df = requests_df.where("outcome != 'more'").select(
        "service_url", "page_no", "result_offset", "outcome", "attempts"
    )
    assert collect_sorted_tuples(last_pages_df) == [
        ("broken", 1, 10, "failed", 3),
        ("empty", 0, 0, "complete", 1),
        ("exact", 0, 0, "complete", 3),
        ("long", 6, 57, "complete", 1),
    ]
    landed_features = [
        feature
        for body in read_landed_files(warehouse).values()
        for feature in json.loads(body)["features"]
    ]
    expected_counts = {"exact": 10, "long": 61, "broken": 10}
    assert sorted(landed_features) == sorted(
        f"{name} {n}" for name, total in expected_counts.items() for n in range(total)
    )


@pytest.mark.parametrize("job", [radon.radon_merge, buildings.building_merge])
def test_merge_is_idempotent_across_batch_counts(spark, awkward_dir, warehouse, job):
    for n_batches in (2, 1):
        assert_same_rows(
            job(spark, awkward_dir, warehouse.root, n_batches),
            getattr(brute_force, job.__name__)(awkward_dir),
        )


def test_analysis_can_read_merged_table_instead_of_fetch_log(
    spark, awkward_dir, make_data, warehouse
):
    buildings.building_merge(spark, awkward_dir, warehouse.root, batches=1)
    grid_df = damage.damage_grid(spark, make_data(), merged_dir=warehouse.root)
    assert_same_rows(grid_df, brute_force.damage_grid(awkward_dir))


def test_zip_lookup_load_is_idempotent(spark, awkward_dir, warehouse):
    for _ in range(2):
        radon.eligible_zip_radon(spark, awkward_dir, warehouse.root)
    assert spark.table(f"{warehouse.database}.eligible_zip_codes").count() == 21


@pytest.mark.also_larger
def test_radon_percentiles_are_within_rank_tolerance(spark, data_dir):
    radon_tests = brute_force.get_valid_radon_tests(data_dir)
    groups = group_by(radon_tests, lambda test: ("floor", test["loc_code"] or "")) | {
        ("all", ""): radon_tests
    }
    result = collect_dicts(radon.radon_quantiles(spark, data_dir))
    assert sorted(map(key_getter("scope", "loc_code", "percentile"), result)) == [
        (*key, p) for key in sorted(groups) for p in (50, 90, 99)
    ]
    for row in result:
        values = sorted(known(groups[row["scope"], row["loc_code"]], "final_result"))
        quantile = row["percentile"] / 100
        assert row["n_tests"] == len(values) and row["result"] in values
        assert (
            bisect_left(values, row["result"]) <= (quantile + 0.005) * len(values) + 1
        )
        assert (
            bisect_right(values, row["result"]) >= (quantile - 0.005) * len(values) - 1
        )


def test_inspection_sample_covers_all_strata_and_is_independent_of_partitioning(
    spark, data_dir, configure
):
    stratum_key = key_getter("service_url", "damaged")
    strata = group_by(
        (
            row
            for row in brute_force.building_merge(data_dir)
            if row["damaged"] in (0, 1)
        ),
        stratum_key,
    )
    sample = collect_dicts(damage.damage_inspection_sample(spark, data_dir))
    assert group_by(sample, stratum_key).keys() == strata.keys()
    for key, sampled_rows in group_by(sample, stratum_key).items():
        ids = set(known(strata[key], "id"))
        assert (
            len(sampled_rows)
            == len(ids.intersection(known(sampled_rows, "id")))
            == min(20, len(ids))
        )
        assert set(map(key_getter("stratum_size", "weight"), sampled_rows)) == {
            (len(ids), len(ids) / len(sampled_rows))
        }

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(damage.damage_inspection_sample(spark, data_dir), sample)


def test_features_are_parsed_once_without_python_udfs(spark, awkward_dir):
    plan = get_executed_plan(buildings.current_buildings(spark, awkward_dir))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("from_json(StructField(pair_") == 1


def test_parses_duplicate_json_keys_and_scientific_notation_without_data_loss(
    spark, make_data
):
    first_page = """{"features": [], "exceededTransferLimit": true, "features": [{"geometry": {"x": 1e1, "y": 2, "y": 3},
        "attributes": {"OBJECTID": 9007199254740993e0, "Test_Year": 2.4999999999999999999e0, "Zip": 6.3101e4,
        "City": "a\\": 1e5", "County": "1e5", "x": 1, "x": 2, "Final_Result": 1, "Final_Result": 25E-1}}]}"""
    pages = [
        (1, "radon", "s", 0, at(), first_page),
        (2, "radon", "s", 1, at(), make_page_body([make_radon_feature(2)])),
    ]
    tests_by_id = {
        row["object_id"]: row
        for row in collect_dicts(
            radon.radon_results(spark, make_data(feature_pages=pages))
        )
    }
    assert tests_by_id.keys() == {2, 9007199254740993}
    get_values = key_getter(
        "test_year",
        "zip_code",
        "city",
        "county",
        "final_result",
        "lon",
        "lat",
        "geometry_data",
    )
    assert get_values(tests_by_id[9007199254740993]) == (
        2,
        "63101",
        'a": 1e5',
        "1e5",
        2.5,
        10.0,
        3.0,
        '{"x":1e1,"y":3}',
    )
