"""Strict numeric parsing. A plain cast would also accept surrounding whitespace, ``NaN`` and ``1d``.

These helpers run on every field of wide records, so they take SQL expressions, such as column names, and build
one expression each. Composing them from ``Column`` calls takes longer than reading a small input batch.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, try_divide

_IS_NUMBER_SQL = (
    r"RLIKE r'\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z'"
)
# Smaller magnitudes round to zero at any decimal scale, and rescaling a value like 1e-99999999 takes minutes.
_UNDERFLOW_THRESHOLD = 1e-40


def is_number(expr: str) -> Column:
    """Check whether ``expr`` is a decimal number with an optional exponent."""
    return F.expr(f"{expr} {_IS_NUMBER_SQL}")


def parse_as(expr: str, data_type: str) -> Column:
    """Parse ``expr`` as a ``string``, ``double``, ``bigint`` or ``decimal(p,s)``.

    Numbers are rounded from their exact decimal text, half away from zero. Numeric types return null if the text
    is not a decimal number or overflows the type.
    """
    return F.expr(parse_as_sql(expr, data_type))


def parse_as_sql(expr: str, data_type: str) -> str:
    """Build the SQL for ``parse_as``, for use inside a larger expression."""
    if data_type == "string":
        return expr
    as_double = f"try_cast({expr} AS double)"
    if data_type == "double":
        return f"CASE WHEN {expr} {_IS_NUMBER_SQL} AND abs({as_double}) < double('inf') THEN {as_double} END"
    number_sql = f"CASE WHEN {expr} {_IS_NUMBER_SQL} THEN if(abs({as_double}) < {_UNDERFLOW_THRESHOLD}, '0', {expr}) END"
    if data_type == "bigint":
        number_sql = f"try_cast({number_sql} AS decimal(38, 0))"
    return f"try_cast({number_sql} AS {data_type})"


def any_parse_failed(parsed_to_raw: Mapping[str, str]) -> Column:
    """Check whether any parsed column is null while its raw value is not."""
    return F.expr(
        " OR ".join(
            f"{parsed} IS NULL AND {raw} IS NOT NULL"
            for parsed, raw in parsed_to_raw.items()
        )
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is zero."""
    return try_divide(numerator * 100.0, denominator)


def array_sum(values: Column | str, data_type: str = "double") -> Column:
    """Sum an array, returning null if any element is null."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)
