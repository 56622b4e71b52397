import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

import pyarrow.parquet as pq


class ValidationError(ValueError):
    pass


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def key_getter(*columns):
    return (
        (lambda row: row[columns[0]])
        if len(columns) == 1
        else lambda row: tuple(row[name] for name in columns)
    )


def distinct(rows):
    return list({tuple(row.items()): row for row in rows}.values())


def known(rows, name):
    return [row[name] for row in rows if row[name] is not None]


def mean(values):
    return math.fsum(values) / len(values) if values else None


def is_tract(geo_id):
    return bool(re.fullmatch(r"geoId/[0-9]{11}", geo_id))


def number(value, dtype):
    """Cast a string or JSON number to ``float``, ``int`` or a ``Decimal`` with precision 12 and scale 6."""
    if value is None:
        return None
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", str(value)
    ):
        raise ValidationError("not_a_number")
    decimal_value = Decimal(str(value))
    if dtype is float:
        result = float(decimal_value)
        in_range = math.isfinite(decimal_value)
    elif abs(decimal_value) > 10**20:
        result, in_range = None, False
    elif dtype is int:
        result = int(decimal_value.quantize(Decimal(1), ROUND_HALF_UP))
        in_range = -(2**63) <= result < 2**63
    else:
        result = decimal_value.quantize(Decimal("0.000001"), ROUND_HALF_UP)
        in_range = abs(result) < 10**6
    if not in_range:
        raise ValidationError("too_large")
    return result


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text or "", parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None


def features(text):
    parsed_features = get_nested(parse_json(text), "features")
    return parsed_features if isinstance(parsed_features, list) else None


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def is_json_number(value):
    return type(value) in (int, Decimal)


def as_text(value):
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else None if value is None else str(value)
    )
