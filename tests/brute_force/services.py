import math
import re
import statistics
from datetime import timedelta
from decimal import Decimal
from functools import cache

from tests.brute_force import shapes
from tests.brute_force.common import (
    ValidationError,
    as_text,
    key_getter,
    distinct,
    features,
    group_by,
    is_json_number,
    known,
    mean,
    get_nested,
    number,
    parse_json,
    table,
)
from tests.brute_force.geography import tract_at, tracts
from tests.brute_force.storms import storm_point_merge

_ATTRIBUTES = {
    "radon": {
        "OBJECTID": ("object_id", int),
        "City": ("city", str),
        "Zip": ("zip_code", str),
        "Analysis_Date": ("date", int),
        "Final_Result": ("final_result", float),
        "County": ("county", str),
        "Loc_Code": ("loc_code", str),
        "Test_Year": ("test_year", int),
        "Valid_Test": ("valid_test", str),
    },
    "damage": {
        "Shape__Area": ("shape_area", Decimal),
        "Shape__Length": ("shape_length", Decimal),
        **{name: (name, int) for name in ("fid", "id", "damaged")},
        **{
            name: (name, Decimal)
            for name in (
                "damage_pct_0m",
                "damage_pct_10m",
                "damage_pct_20m",
                "unknown_pct",
            )
        },
    },
}
position = key_getter("lon", "lat")


@cache
def log(data_dir):
    entries = sorted(
        table(data_dir, "feature_pages"), key=key_getter("fetched_at", "fetch_id")
    )
    return [{**entry, "features": features(entry["body"])} for entry in entries]


@cache
def feature_pages_fetch(data_dir):
    requests = []
    for (dataset, url), entries in group_by(
        log(data_dir), key_getter("dataset", "service_url")
    ).items():
        responses = {entry["result_offset"]: entry for entry in entries}
        offset = 0
        page_no = 0
        outcome = "more"
        while outcome == "more":
            response = responses.get(offset, {})
            page = response.get("features")
            has_more = (
                page
                and parse_json(response["body"]).get("exceededTransferLimit") is True
            )
            outcome = "failed" if page is None else "more" if has_more else "complete"
            request = {
                "dataset": dataset,
                "service_url": url,
                "page_no": page_no,
                "result_offset": offset,
            }
            n_features = None if page is None else len(page)
            requests.append(
                request
                | {
                    "fetch_id": response.get("fetch_id"),
                    "n_features": n_features,
                    "outcome": outcome,
                }
            )
            offset = offset + (n_features or 0)
            page_no = page_no + 1
    return requests


def _located(dataset, geometry):
    if dataset == "radon":
        points = [[get_nested(geometry, "x"), get_nested(geometry, "y")]]
    else:
        points = [
            point[:2] for ring in get_nested(geometry, "rings") or () for point in ring
        ]
    is_valid = points and all(
        len(point) == 2 and all(map(is_json_number, point)) for point in points
    )
    lon, lat = (
        shapes.centre([(float(x), float(y)) for x, y in points])
        if is_valid
        else (None, None)
    )
    return {"geometry": geometry, "lon": lon, "lat": lat}


@cache
def _typed(data_dir, dataset):
    """Parse all features into typed rows, oldest first, recording the attributes that fail validation."""
    rows = []
    for entry in log(data_dir):
        for pos, feature in enumerate(
            entry["dataset"] == dataset and entry["features"] or ()
        ):
            row = {
                "dataset": dataset,
                "service_url": entry["service_url"],
                "fetch_id": entry["fetch_id"],
                "pos": pos,
            }
            errors = {}
            for name, (column, dtype) in _ATTRIBUTES[dataset].items():
                value = get_nested(feature, "attributes", name)
                try:
                    row[column] = (
                        as_text(value) if dtype is str else number(value, dtype)
                    )
                except ValidationError as exc:
                    errors[name] = str(exc)
            rows.append(
                {
                    **row,
                    **_located(dataset, get_nested(feature, "geometry")),
                    "refused": errors,
                }
            )
    return rows


def _get_valid_features(data_dir, dataset):
    return [row for row in _typed(data_dir, dataset) if not row["refused"]]


def _get_landed_features(data_dir, dataset):
    fetch_ids = set(known(feature_pages_fetch(data_dir), "fetch_id"))
    return [
        row
        for row in _get_valid_features(data_dir, dataset)
        if row["fetch_id"] in fetch_ids
    ]


def radon_results(data_dir):
    return _get_landed_features(data_dir, "radon")


def building_damage(data_dir):
    return _get_landed_features(data_dir, "damage")


def feature_rejects(data_dir):
    for entry in log(data_dir):
        if entry["dataset"] in _ATTRIBUTES and entry["features"] is None:
            yield {**entry, "pos": -1, "attribute": "", "reason": "not_a_page"}
    for row in _typed(data_dir, "radon") + _typed(data_dir, "damage"):
        for attribute, reason in row["refused"].items():
            yield {**row, "attribute": attribute, "reason": reason}


def feature_attribute_census(data_dir):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    all_occurrences = [
        ((entry["dataset"], name, json_types.get(type(value), "number")), entry)
        for entry in log(data_dir)
        for feature in entry["features"] or ()
        if isinstance(get_nested(feature, "attributes"), dict)
        for name, value in feature["attributes"].items()
    ]
    for key, occurrences in group_by(
        all_occurrences, lambda occurrence: occurrence[0]
    ).items():
        yield {
            **dict(zip(("dataset", "attribute", "json_type"), key)),
            "n_features": len(occurrences),
            "n_services": len({entry["service_url"] for _, entry in occurrences}),
            "first_seen": occurrences[0][1]["fetched_at"],
        }


def fetch_health_stream(data_dir):
    sessions = []
    for entries in group_by(
        log(data_dir), key_getter("dataset", "service_url")
    ).values():
        for previous, entry in zip([None, *entries], entries):
            if previous is None or entry["fetched_at"] - previous[
                "fetched_at"
            ] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(entry)
    for session in sessions:
        pages = known(session, "features")
        session_window = {
            "run_start": session[0]["fetched_at"],
            "run_end": session[-1]["fetched_at"],
        }
        yield session[0] | session_window | {
            "n_requests": len(session),
            "n_failed": len(session) - len(pages),
            "n_features": sum(map(len, pages)),
        }


def radon_merge(data_dir):
    versions = (
        row
        for row in _get_valid_features(data_dir, "radon")
        if row["object_id"] is not None
    )
    return [
        rows[-1]
        for rows in group_by(versions, key_getter("service_url", "object_id")).values()
    ]


def get_valid_radon_tests(data_dir):
    tests = (test for test in radon_merge(data_dir) if test["final_result"] is not None)
    return [
        test
        for test in tests
        if test["valid_test"] in ("Y", "y") and test["final_result"] >= 0
    ]


def _summarize_tests(tests):
    results = known(tests, "final_result")
    return {
        "n_tests": len(results),
        "n_high": sum(result >= 4 for result in results),
        "mean_result": mean(results),
    }


def eligible_zip_radon(data_dir):
    tests_by_zip = group_by(
        get_valid_radon_tests(data_dir), lambda test: (test["zip_code"] or "")[:5]
    )
    for label, codes in (
        ("North Varren", range(101, 116)),
        ("Varren City", (116, 117)),
        ("Varren Shore", range(127, 131)),
    ):
        for code in codes:
            yield {
                "zip_code": f"00{code}",
                "region_label": label,
                **_summarize_tests(tests_by_zip[f"00{code}"]),
            }


def radon_page_stream(data_dir):
    def get_zip5(test):
        return (
            test["zip_code"][:5]
            if re.match("[0-9]{5}", test["zip_code"] or "")
            else "unknown"
        )

    return [
        {"zip5": code, **_summarize_tests(tests)}
        for code, tests in group_by(get_valid_radon_tests(data_dir), get_zip5).items()
    ]


def radon_county_years(data_dir):
    def county_year_key(test):
        return (test["county"] or "").lower().strip(" ") or "unknown", test["test_year"]

    for (county, year), tests in group_by(
        get_valid_radon_tests(data_dir), county_year_key
    ).items():
        results = known(tests, "final_result")
        if year is not None:
            yield _summarize_tests(tests) | {
                "county": county,
                "test_year": year,
                "median_result": statistics.median(results),
                "max_result": max(results),
                "pct_high": 100 * mean([result >= 4 for result in results]),
            }


def radon_by_tract(data_dir):
    tests_by_tract = group_by(
        get_valid_radon_tests(data_dir),
        lambda test: tract_at(data_dir, *position(test)),
    )
    return [
        {"geo_id": geo_id, **_summarize_tests(tests_by_tract[geo_id])}
        for geo_id in tests_by_tract
    ]


def radon_interpolation(data_dir):
    tests = [
        test for test in get_valid_radon_tests(data_dir) if test["lon"] is not None
    ]
    for tract in tracts(data_dir):
        center = shapes.centre(shapes.get_vertices(tract["polygons"]))
        neighbors = [
            (max(d, 50) ** -2, test["final_result"])
            for d, test in _find_within_radius(2000, center, tests)
        ]
        estimate = (
            sum(w * result for w, result in neighbors) / sum(w for w, _ in neighbors)
            if neighbors
            else None
        )
        yield {
            "geo_id": tract["geo_id"],
            "n_tests": len(neighbors),
            "estimate": estimate,
        }


def _find_within_radius(radius_m, point, rows):
    candidates = (
        row for row in rows if abs(row["lat"] - point[1]) < radius_m / 100_000
    )
    return [
        (d, row)
        for row in candidates
        if (d := shapes.great_circle_distance_m(point, position(row))) <= radius_m
    ]


def building_merge(data_dir):
    versions = group_by(
        (
            row
            for row in _get_valid_features(data_dir, "damage")
            if row["id"] is not None
        ),
        key_getter("id"),
    )
    return [
        {**rows[-1], "verdict_changed": len(set(known(rows, "damaged"))) > 1}
        for rows in versions.values()
    ]


def damage_alert_stream(data_dir):
    damaged = (
        row
        for row in _get_valid_features(data_dir, "damage")
        if row["id"] is not None and row["damaged"] == 1
    )
    return distinct(
        {"id": row["id"], "geo_id": tract_at(data_dir, *position(row))}
        for row in damaged
    )


def damage_by_tract(data_dir):
    for geo_id, rows in group_by(
        building_merge(data_dir), lambda row: tract_at(data_dir, *position(row))
    ).items():
        damaged = [row for row in rows if row["damaged"] == 1]
        damage_flags = known(rows, "damaged")
        yield {
            "geo_id": geo_id,
            "n_buildings": len(rows),
            "n_damaged": len(damaged),
            "damaged_area": sum(known(damaged, "shape_area"), Decimal(0)),
            "pct_damaged": (
                100 * len(damaged) / len(damage_flags) if damage_flags else None
            ),
        }


def damage_grid(data_dir):
    buildings = [row for row in building_merge(data_dir) if row["lon"] is not None]
    for scale in (16, 128, 1024):
        cells = group_by(
            buildings,
            lambda row: (
                math.floor(row["lon"] * scale),
                math.floor(row["lat"] * scale),
            ),
        )
        for (x, y), rows in cells.items():
            yield {
                "cells_per_degree": scale,
                "cell_x": x,
                "cell_y": y,
                "n_buildings": len(rows),
                "n_damaged": known(rows, "damaged").count(1),
                "max_damage": max(known(rows, "damage_pct_0m"), default=None),
            }


def damage_clusters(data_dir):
    damaged = sorted(
        (row for row in building_merge(data_dir) if row["damaged"] == 1),
        key=key_getter("id"),
    )
    unvisited = {row["id"]: row for row in damaged if row["lon"] is not None}
    while unvisited:
        cluster = [unvisited.pop(min(unvisited))]
        for building in cluster:
            cluster += [
                unvisited.pop(r["id"])
                for _, r in _find_within_radius(
                    50, position(building), unvisited.values()
                )
            ]
        yield from (
            {
                "id": row["id"],
                "cluster_id": cluster[0]["id"],
                "cluster_size": len(cluster),
            }
            for row in cluster
        )


def nearest_storm_point(data_dir):
    points = [
        point for point in storm_point_merge(data_dir) if None not in position(point)
    ]
    for building in building_merge(data_dir):
        neighbors = (
            _find_within_radius(100, position(building), points)
            if building["lon"] is not None
            else []
        )
        nearest = min(
            ((d, point["point_id"], point["ef_rating"]) for d, point in neighbors),
            default=(None,) * 3,
        )
        yield building | dict(zip(("distance_m", "point_id", "ef_rating"), nearest))
