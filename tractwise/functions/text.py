"""Text helpers. Unlike Spark's ``trim``, they handle all Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, regexp_replace


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Null input returns null."""
    return text.rlike(r"(?U)\S")


def strip(text: Column) -> Column:
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def terms(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
