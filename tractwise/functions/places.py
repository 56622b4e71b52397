"""Geographic ID helpers. An ID is a namespace followed by a code, and codes form a hierarchy by prefix."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, substring_index

PLACE_NAMESPACE = "geoId/"
BLOCK_GROUP_NAMESPACE = "censusBlockGroup/"
ZIP_NAMESPACE = "zip/"
STATE_DIGITS = 2
COUNTY_DIGITS = 5
TRACT_DIGITS = 11
BLOCK_GROUP_DIGITS = 12


def is_code(text: Column, num_digits: int, namespace: str = "") -> Column:
    """Check whether ``text`` is the namespace followed by exactly ``num_digits`` digits."""
    # The regex implies the prefix check, but only the prefix check is pushed down to the Parquet reader.
    return text.startswith(namespace) & text.rlike(
        rf"\A{namespace}[0-9]{{{num_digits}}}\z"
    )


def is_tract(geo_id: Column) -> Column:
    return is_code(geo_id, TRACT_DIGITS, PLACE_NAMESPACE)


def is_block_group(geo_id: Column) -> Column:
    return is_code(geo_id, BLOCK_GROUP_DIGITS, BLOCK_GROUP_NAMESPACE)


def in_county(geo_id: Column, county_code: str) -> Column:
    """Check whether ``geo_id`` identifies the county or one of its tracts or block groups."""
    return geo_id.startswith(PLACE_NAMESPACE + county_code) | geo_id.startswith(
        BLOCK_GROUP_NAMESPACE + county_code
    )


def place_id(code: Column, namespace: str = PLACE_NAMESPACE) -> Column:
    return concat(lit(namespace), code)


def extract_geo_code(geo_id: Column, num_digits: int) -> Column:
    """Return the first ``num_digits`` digits of the ID's code, which identify the parent geography at that level."""
    return substring(substring_index(geo_id, "/", -1), 1, num_digits)
