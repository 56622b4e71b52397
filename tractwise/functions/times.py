"""UTC date and timestamp helpers that don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_replace,
    unix_seconds,
    when,
)

_US_UTC_TIME = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}):([0-9]{2}) UTC\z"
)
_SECONDS_PER_DAY = 86_400


def parse_utc_time(text: Column) -> Column:
    """Parse a timestamp like ``04/13/2025 16:24 UTC``, returning null for other formats or invalid dates."""
    iso_text = regexp_replace(text, _US_UTC_TIME, "$3-$1-$2 $4:$5:00Z")
    return when(text.rlike(_US_UTC_TIME), iso_text.try_cast("timestamp_ltz"))


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
