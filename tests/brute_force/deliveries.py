import csv
import gzip
import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from tests.brute_force.common import (
    ValidationError,
    key_getter,
    distinct,
    group_by,
    known,
    number,
    table,
)
from tests.brute_force.geography import tract_neighbors
from tractwise.plans.needs import NEEDS

_CODES = dict.fromkeys(("tract_id", "state2kx", "cnty2kx", "tract2kx"), str)
_FLOOD = {
    "land_m": int,
    "land_p": float,
    "imp_m": int,
    "imp_p": float,
    "pop_c": float,
    "pop_p": float,
}
LAYOUTS = {
    "life_expectancy_load": _CODES
    | {
        "life_expectancy": float,
        "std_error_life_expectancy": float,
        "life_table_flag": int,
    },
    "life_table_details": _CODES
    | {"age_group": str}
    | dict.fromkeys("nqx lx ndx nlx tx ex se_nqx se_ex".split(), float),
    "floodplain_load": {"bgrp": str}
    | {
        f"{fp}_{name}": dtype
        for fp in ("fp1", "fp02")
        for name, dtype in _FLOOD.items()
    },
    "neighborhood_needs": {"nhd_name": str} | dict.fromkeys(NEEDS, int),
}
_FILE_FILTERS = {
    "life_expectancy_load": lambda path: "_A.CSV" in path,
    "life_table_details": lambda path: "_B.CSV" in path,
    "floodplain_load": lambda path: path.endswith("_Floodplain.csv"),
    "neighborhood_needs": lambda path: "/needs/" in path and path.endswith(".csv"),
}


def _parse_record(load, line):
    """Parse a CSV line into a typed record, or return None if it is invalid."""
    quoted = load != "neighborhood_needs"
    schema = LAYOUTS[load]
    try:
        fields = next(csv.reader([line], strict=True)) if quoted else line.split(",")
        fields = [
            None if field == "" or quoted and field == "NULL" else field
            for field in fields
        ]
        record = {
            name: field if dtype is str else number(field, dtype)
            for (name, dtype), field in zip(schema.items(), fields)
        }
    except (csv.Error, ValidationError):
        return None
    return (
        record
        if len(fields) == len(schema) and len(record.get("bgrp") or "") <= 12
        else None
    )


@cache
def _parse_files(data_dir, load):
    files = []
    for file in table(data_dir, "staged_files"):
        if not _FILE_FILTERS[load](file["relative_path"]):
            continue
        try:
            content = file["content"]
            lines = re.split(
                "\r?\n",
                (
                    gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
                ).decode(),
            )
        except (OSError, EOFError, zlib.error, UnicodeError):
            files.append({**file, "records": None, "faulty": True})
            continue
        data_lines = list(enumerate(lines if lines[-1] else lines[:-1], 1))[1:]
        records = {
            i: _parse_record(load, line)
            for i, line in data_lines
            if line or not load.startswith("life")
        }
        files.append({**file, "records": records, "faulty": None in records.values()})
    aborted_dirs = {
        file["relative_path"].split("/")[0] for file in files if file["faulty"]
    }
    return [
        {**file, "load_aborts": file["relative_path"].split("/")[0] in aborted_dirs}
        for file in files
    ]


def _flatten_records(files):
    return [
        {
            "relative_path": file["relative_path"],
            "modified_at": file["modified_at"],
            **record,
        }
        for file in files
        for record in file["records"].values()
    ]


def load_records(data_dir, load):
    return _flatten_records(
        file for file in _parse_files(data_dir, load) if not file["load_aborts"]
    )


def life_expectancy_load(data_dir):
    return load_records(data_dir, "life_expectancy_load")


def life_table_details(data_dir):
    return load_records(data_dir, "life_table_details")


def floodplain_load(data_dir):
    return load_records(data_dir, "floodplain_load")


def neighborhood_needs(data_dir):
    return load_records(data_dir, "neighborhood_needs")


def csv_load_validation(data_dir):
    for load in LAYOUTS:
        for file in _parse_files(data_dir, load):
            stats = dict.fromkeys(("n_records", "n_bad", "first_bad_line"))
            if file["records"] is not None:
                bad_lines = [
                    line_no
                    for line_no, record in file["records"].items()
                    if record is None
                ]
                stats = dict(
                    zip(
                        stats,
                        (
                            len(file["records"]),
                            len(bad_lines),
                            min(bad_lines, default=None),
                        ),
                    )
                )
            yield {
                **file,
                **stats,
                "dataset": load,
                "readable": file["records"] is not None,
            }


def _merge_latest_records(data_dir, load, key):
    def sort_key(row):
        return (
            row["modified_at"],
            row["relative_path"],
            [(row[name] is not None, row[name]) for name in LAYOUTS[load]],
        )

    return [
        {
            **max(rows, key=sort_key),
            "n_files": len(set(known(rows, "relative_path"))),
            "n_replaced": len(rows) - 1,
        }
        for key_value, rows in group_by(
            load_records(data_dir, load), key_getter(key)
        ).items()
        if key_value is not None
    ]


def life_expectancy_merge(data_dir):
    return _merge_latest_records(data_dir, "life_expectancy_load", "tract_id")


def floodplain_merge(data_dir):
    return _merge_latest_records(data_dir, "floodplain_load", "bgrp")


def get_life_expectancy_lookup(data_dir):
    rows = life_expectancy_merge(data_dir)
    return {
        "geoId/" + row["tract_id"]: row["life_expectancy"]
        for row in rows
        if row["life_expectancy"] is not None
    }


def life_expectancy_by_tract(data_dir):
    geo_lookup = group_by(
        table(data_dir, "geography_characteristics"), key_getter("geo_id")
    )
    rows = [
        row
        for row in life_expectancy_load(data_dir)
        if (row["tract_id"] or "").startswith("03901")
    ]
    return [row | geo for row in rows for geo in geo_lookup["geoId/" + row["tract_id"]]]


def floodplain_with_geography(data_dir):
    geo_lookup = group_by(
        table(data_dir, "geography_characteristics"),
        key_getter("geo_id", "relationship_type"),
    )
    rows = [row for row in floodplain_load(data_dir) if row["bgrp"] is not None]
    return [
        row | geo
        for row in rows
        for geo in geo_lookup["geoId/" + row["bgrp"][:11], "coordinates_geojson"]
    ]


def geo_code_coverage(data_dir):
    counts = Counter(
        ("survey", row["geo_id"]) for row in table(data_dir, "survey_series")
    )
    counts.update(
        ("life_expectancy", f"geoId/{code}")
        for code in known(life_expectancy_load(data_dir), "tract_id")
    )
    counts.update(
        ("floodplain", f"censusBlockGroup/{code}")
        for code in known(floodplain_load(data_dir), "bgrp")
    )
    valid_ids = set(known(table(data_dir, "geography_index"), "geo_id"))
    return [
        {"source": s, "geo_id": geo_id, "n_rows": n}
        for (s, geo_id), n in counts.items()
        if geo_id not in valid_ids
    ]


def county_life_expectancy(data_dir):
    rows = sorted(table(data_dir, "survey_series"), key=key_getter("date"))
    population = {
        r["geo_id"]: r["value"]
        for r in rows
        if r["variable"] == "B90001_001E_5YR" and r["value"] is not None
    }
    life_expectancy = get_life_expectancy_lookup(data_dir)
    tracts = sorted(
        tract for tract in life_expectancy if re.fullmatch("geoId/[0-9]{11}", tract)
    )
    for county, county_tracts in group_by(tracts, lambda tract: tract[6:11]).items():
        weights = {
            tract: population[tract]
            for tract in county_tracts
            if population.get(tract, 0) > 0
        }
        min_tract = min(county_tracts, key=life_expectancy.get)
        max_tract = max(county_tracts, key=life_expectancy.get)
        yield {
            "county_code": county,
            "n_tracts": len(county_tracts),
            "min_years": life_expectancy[min_tract],
            "max_years": life_expectancy[max_tract],
            "lowest_tract": min_tract[6:],
            "highest_tract": max_tract[6:],
            "weighted_years": (
                sum(life_expectancy[t] * w for t, w in weights.items())
                / sum(weights.values())
                if weights
                else None
            ),
        }


def life_table_audit(data_dir):
    def parse_start_age(row):
        match = re.match("[0-9]+", row["age_group"] or "")
        return 0 if row["age_group"] == "Under 1" else int(match[0]) if match else -1

    records = distinct(
        row for row in life_table_details(data_dir) if row["tract_id"] is not None
    )
    for rows in group_by(
        sorted(records, key=parse_start_age), key_getter("relative_path", "tract_id")
    ).values():
        is_complete = list(map(parse_start_age, rows)) == [0, 1, *range(5, 86, 10)]
        n_inconsistent = survival_prob = life_expectancy = None
        if is_complete:
            steps = [(a["lx"], a["ndx"], b["lx"]) for a, b in zip(rows, rows[1:])]
            n_inconsistent = sum(
                None not in step and abs(step[0] - step[1] - step[2]) > 2
                for step in steps
            )
            death_probs = [row["nqx"] for row in rows if parse_start_age(row) < 65]
            survival_prob = (
                None
                if None in death_probs
                else math.prod(1 - prob for prob in death_probs)
            )
            person_years = known(rows, "nlx")
            life_expectancy = (
                sum(person_years) / rows[0]["lx"]
                if len(person_years) == 11 and rows[0]["lx"]
                else None
            )
        metrics = {
            "n_broken": n_inconsistent,
            "survival_to_65": survival_prob,
            "years_at_birth": life_expectancy,
        }
        yield {**rows[0], "n_rows": len(rows), "is_complete": is_complete, **metrics}


def life_expectancy_gap_fill(data_dir):
    observed = get_life_expectancy_lookup(data_dir)
    neighbors = defaultdict(list)
    for pair in tract_neighbors(data_dir):
        neighbors[pair["geo_id"]].append(pair["neighbor_id"])
        neighbors[pair["neighbor_id"]].append(pair["geo_id"])
    visited = set(observed)
    while (
        frontier := {
            neighbor for tract in visited for neighbor in neighbors.get(tract, ())
        }
        - visited
    ):
        visited |= frontier
    missing = sorted(visited - set(observed))
    laplacian = [
        [len(neighbors[a]) * (a == b) - (b in neighbors[a]) for b in missing]
        for a in missing
    ]
    rhs = [
        sum(observed.get(neighbor, 0) for neighbor in neighbors[tract])
        for tract in missing
    ]
    estimates = (
        dict(zip(missing, np.linalg.solve(laplacian, rhs).tolist())) if missing else {}
    )
    return [
        {
            "geo_id": t,
            "n_neighbors": len(ids),
            "n_known": len(observed.keys() & ids),
            "estimate": estimates.get(t),
        }
        for t, ids in neighbors.items()
        if t not in observed
    ]


def flood_exposure_rollup(data_dir):
    def clean_values(rows, column):
        return [
            0 * value if value == -99999 else value
            for value in known(rows, column)
            if value != -99997
        ]

    block_groups = [
        row
        for row in floodplain_merge(data_dir)
        if re.fullmatch("[0-9]{12}", row["bgrp"])
    ]
    sum_cols = {
        "people_1pct": "fp1_pop_c",
        "people_02pct": "fp02_pop_c",
        "land_1pct_m2": "fp1_land_m",
    }
    for level, prefix_len in (("tract", 11), ("county", 5), ("state", 2), ("all", 0)):
        for code, rows in group_by(
            block_groups, lambda row: row["bgrp"][:prefix_len]
        ).items():
            yield {
                "area_level": level,
                "area_code": code,
                "n_groups": len(rows),
                "n_unknown": len(rows) - len(clean_values(rows, "fp1_pop_c")),
                **{
                    name: sum(clean_values(rows, c)) if clean_values(rows, c) else None
                    for name, c in sum_cols.items()
                },
            }


def count_needs_by_neighborhood(data_dir):
    groups = group_by(
        neighborhood_needs(data_dir),
        lambda r: (r["relative_path"], (r["nhd_name"] or "").lower().strip(" ")),
    )
    return {
        key: {need: sum(known(groups[key], need)) for need in NEEDS}
        for key in groups
        if key[1]
    }


def needs_ranking(data_dir):
    for (path, neighborhood), counts in count_needs_by_neighborhood(data_dir).items():
        ranked = sorted(
            (need for need in counts if counts[need] > 0),
            key=lambda need: (-counts[need], need),
        )
        for rank, need in enumerate(ranked[:3], 1):
            yield {
                "relative_path": path,
                "neighborhood": neighborhood,
                "need_rank": rank,
                "need": need,
                "requests": counts[need],
                "share": counts[need] / sum(map(counts.get, ranked)),
            }


def needs_arrival_stream(data_dir):
    records = _flatten_records(
        file
        for file in _parse_files(data_dir, "neighborhood_needs")
        if not file["faulty"]
    )
    for month, rows in group_by(
        records, lambda row: row["modified_at"].date().replace(day=1)
    ).items():
        for need in NEEDS:
            yield {
                "month": month,
                "need": need,
                "requests": sum(known(rows, need)),
                "n_records": len(known(rows, need)),
            }
