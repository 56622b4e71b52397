import re
from datetime import UTC, datetime
from functools import cache
from itertools import groupby
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force import shapes
from tests.brute_force.common import (
    ValidationError,
    as_text,
    key_getter,
    features,
    group_by,
    known,
    get_nested,
    number,
    table,
)

RATINGS = [f"EF{digit}" for digit in range(6)]
_TEXT_FIELDS = "point_id comments damage_dir degree_of_damage ef_rating event_id office qc survey_type".split()


def _parse_xml_root(markup):
    try:
        nodes = minidom.parseString(markup).childNodes
    except ExpatError:
        return None
    return nodes[0] if len(nodes) == 1 and not markup.startswith("<?") else None


def _geometry_to_wkb_hex(geometry):
    try:
        return shapes.wkb_hex(geometry["type"], geometry["coordinates"])
    except (TypeError, LookupError, ValueError):
        return None


@cache
def storm_features(data_dir):
    rows = []
    for file in sorted(table(data_dir, "storm_files"), key=key_getter("relative_path")):
        for pos, feature in enumerate(features(file["body"]) or ()):
            column_map = {
                "event_name": "Name",
                "altitude_mode": "altitudeMode",
                "description_str": "description",
            }
            column_map |= {
                name: name for name in ("tessellate", "extrude", "visibility")
            }
            row = {
                column: as_text(get_nested(feature, "properties", name))
                for column, name in column_map.items()
            }
            root = None
            if row["description_str"] is not None:
                row["description_str"] = re.sub(
                    "<([0-9 ])", r"&lt;\1", row["description_str"].strip(" ")
                )
                root = _parse_xml_root(row["description_str"])
            row |= {
                "item_number": len(rows) + 1,
                "pos": pos,
                "location_hex": _geometry_to_wkb_hex(get_nested(feature, "geometry")),
            }
            rows.append(
                file
                | row
                | {
                    "well_formed": root is not None,
                    "pairs": root and _extract_properties(root),
                }
            )
    return rows


def _extract_properties(root):
    def get_text(node):
        is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        return node.data if is_text else "".join(map(get_text, node.childNodes))

    rows = (row for row in root.childNodes if row.nodeName == "tr")
    cells = (
        [get_text(cell).strip() for cell in row.childNodes if cell.nodeName == "td"]
        for row in rows
    )
    return [
        (row[0].lower().replace(" ", "_"), row[1])
        for row in cells
        if len(row) > 1 and row[0]
    ]


def storm_properties(data_dir):
    for row in storm_features(data_dir):
        if row["pairs"] and len(dict(row["pairs"])) == len(row["pairs"]):
            for key, value in row["pairs"]:
                yield {
                    "item_number": row["item_number"],
                    "property_key": key,
                    "property_value": value,
                }


def _parse_utc_time(text):
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d) UTC", text or "", re.ASCII
    )
    try:
        month, day, year, hour, minute = map(int, match.groups() if match else ())
        return datetime(year, month, day, hour, minute, tzinfo=UTC)
    except ValueError:
        return None


def _parse_point(row):
    properties = dict(row["pairs"] or ())
    if row["description_str"] is None:
        raise ValidationError("no_description")
    if not row["well_formed"]:
        raise ValidationError("malformed")
    if len(properties) < len(row["pairs"]):
        raise ValidationError("repeated_key")
    if not properties:
        raise ValidationError("no_pairs")
    try:
        field_types = {"deaths": int, "injuries": int, "lat": float, "lon": float}
        point = {
            name: number(properties.get(name) or None, field_type)
            for name, field_type in field_types.items()
        }
    except ValidationError:
        raise ValidationError("bad_number") from None
    point |= {
        name: _parse_utc_time(properties.get(name))
        for name in ("event_date", "survey_date")
    }
    point |= {name: properties.get(name) for name in _TEXT_FIELDS}
    return point | {
        "estimated_windspeed_mph": properties.get("estimated_windspeed_(mph)")
    }


def _validate_features(data_dir):
    for row in storm_features(data_dir):
        try:
            yield row | _parse_point(row)
        except ValidationError as error:
            yield row | {"reason": str(error)}


@cache
def storm_survey(data_dir):
    return [row for row in _validate_features(data_dir) if "reason" not in row]


def storm_rejects(data_dir):
    return [row for row in _validate_features(data_dir) if "reason" in row]


def _group_point_versions(data_dir):
    rows = sorted(storm_survey(data_dir), key=key_getter("modified_at", "item_number"))
    return group_by(
        (row for row in rows if row["point_id"]), key_getter("point_id")
    ).values()


def storm_point_merge(data_dir):
    return [
        versions[-1] | {"n_versions": len(versions)}
        for versions in _group_point_versions(data_dir)
    ]


def storm_rating_history(data_dir):
    for versions in _group_point_versions(data_dir):
        runs = [list(run) for _, run in groupby(versions, key_getter("ef_rating"))]
        starts = [run[0]["modified_at"] for run in runs] + [None]
        for i, run in enumerate(runs, 1):
            yield run[0] | {
                "version_no": i,
                "valid_from": starts[i - 1],
                "valid_to": starts[i],
                "n_rows": len(run),
            }


def _group_points_by_event(data_dir):
    return group_by(
        (point for point in storm_point_merge(data_dir) if point["event_id"]),
        key_getter("event_id"),
    ).items()


def storm_event_summary(data_dir):
    for event_id, points in _group_points_by_event(data_dir):
        wind_speeds = [
            int(mph)
            for mph in known(points, "estimated_windspeed_mph")
            if re.fullmatch("[0-9]{1,3}", mph)
        ]
        yield {
            "event_id": event_id,
            "n_points": len(points),
            "max_ef": max(
                (
                    int(rating[2])
                    for rating in known(points, "ef_rating")
                    if rating in RATINGS
                ),
                default=None,
            ),
            "max_wind_mph": max(wind_speeds, default=None),
            "deaths": sum(known(points, "deaths")),
            "injuries": sum(known(points, "injuries")),
            "first_survey": min(known(points, "survey_date"), default=None),
            "last_survey": max(known(points, "survey_date"), default=None),
        }


def storm_swaths(data_dir):
    for event_id, points in _group_points_by_event(data_dir):
        for min_ef in range(6):
            locations = {
                (p["lon"], p["lat"])
                for p in points
                if p["ef_rating"] in RATINGS[min_ef:]
            }
            if locations := [
                location for location in locations if None not in location
            ]:
                hull = shapes.hull(locations)
                area = (
                    float(
                        sum(
                            shapes.turn(hull[0], *edge) for edge in shapes.edges([hull])
                        )
                    )
                    / 2
                )
                yield {
                    "event_id": event_id,
                    "min_ef": min_ef,
                    "n_spots": len(locations),
                    "area_sq_degrees": area,
                    "hull": hull,
                }


def storm_daily_stream(data_dir):
    points = (
        row
        for row in storm_survey(data_dir)
        if row["survey_date"] and row["point_id"] and row["event_id"]
    )
    reports = [
        rows[0]
        for rows in group_by(
            points, key_getter("event_id", "point_id", "survey_date", "ef_rating")
        ).values()
    ]
    for (event_id, day), rows in group_by(
        reports, lambda row: (row["event_id"], row["survey_date"].date())
    ).items():
        yield {
            "event_id": event_id,
            "survey_day": day,
            "n_reports": len(rows),
            "n_strong": sum(row["ef_rating"] in RATINGS[2:] for row in rows),
            "last_survey": max(known(rows, "survey_date")),
        }


def damage_severity(data_dir):
    groups = group_by(
        storm_survey(data_dir), key_getter("degree_of_damage", "comments")
    )
    return [
        rows[0] | {"n_points": len(rows), "ratings": set(known(rows, "ef_rating"))}
        for rows in groups.values()
    ]
