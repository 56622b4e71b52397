"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, struct


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a select expression that is evaluated once per row, even if a later filter references it.

    Predicate pushdown inlines the projected expression into the filter, which would, for example,
    parse a document twice. Filters on a generator's output are not pushed down.
    """
    return explode(array(column))


def evaluate_all_once(*columns: Column | str) -> Column:
    """Like ``evaluate_once``, but for multiple named columns. Expands to one output column per input."""
    return inline(array(struct(*columns)))
