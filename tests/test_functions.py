import json
import struct
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force.common import ValidationError, number
from tests.support import collect_sorted_tuples
from tractwise.functions.documents import with_parsed_json
from tractwise.functions.numbers import parse_as
from tractwise.sources.inputs import create_literal_df

POINT_1_2 = bytes.fromhex("0101000000000000000000F03F0000000000000040")
positions = st.tuples(st.floats(-180, 180), st.floats(-90, 90))
number_like_strings = st.text("0123456789+-.eEd x", max_size=6) | st.from_regex(
    r"-?[0-9]{1,20}\.[0-9]{0,6}5", fullmatch=True
)


def evaluate(spark, expression, values, data_type="string"):
    df = create_literal_df(spark, list(enumerate(values)), f"id int, value {data_type}")
    return [result for _, result in collect_sorted_tuples(df.select("id", expression))]


@pytest.mark.parametrize(
    ("data_type", "kind"),
    [("bigint", int), ("double", float), ("decimal(12,6)", Decimal)],
)
@settings(max_examples=5, deadline=None)
@given(texts=st.lists(number_like_strings, min_size=30, max_size=60))
def test_numbers_are_parsed_strictly_without_intermediate_rounding(
    spark, data_type, kind, texts
):
    def parse_expected(text):
        try:
            return number(text, kind)
        except ValidationError:
            return None

    texts += [
        "0e99",
        "1e-999999",
        "-9223372036854775808.4",
        "0.12345649999999999999",
        "1\n",
        "0x1p3",
        "Infinity",
        "٣",
        None,
    ]
    assert evaluate(spark, parse_as("value", data_type), texts) == list(
        map(parse_expected, texts)
    )


def test_json_parsing_requires_exactly_one_valid_object(spark):
    texts = [
        ' {"a": 1}\n',
        '{"a": 2, "a": 1}',
        "{} {}",
        "{}]",
        "{},1",
        "{},{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": "',
    ]
    texts += ['{"a": 1, "b": [1,]}', '{"b": 01e1, "a": 1}', "[]", "null", "", None]
    parsed_df = with_parsed_json(
        create_literal_df(spark, list(enumerate(texts)), "id int, value string"),
        "value",
        "a: int",
    )
    assert [document for *_, document in collect_sorted_tuples(parsed_df)] == [
        {"a": 1}
    ] * 2 + [None] * 13
