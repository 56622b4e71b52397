"""Dynamic pivot and unpivot for wide tables whose columns are discovered from the data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def pivot_discovered(
    df: DataFrame, keys: list[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot to one column per category, in code point order, summing ``value_col``. Empty cells are null.

    Spark column names are case-insensitive, so colliding names get a numeric suffix. The original
    category is stored in the column metadata. Categories must not be null.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    categories = sorted(
        row[0] for row in df.select(pivot_col).distinct().limit(limit + 1).collect()
    )
    if len(categories) > limit:
        raise ValueError(
            f"More than spark.sql.pivotMaxValues ({limit}) distinct values of {pivot_col}."
        )
    names = _deduplicate_names([*keys, *categories])
    if not categories:
        return df.select(*keys)
    wide_df = df.groupBy(*keys).pivot(pivot_col, categories).sum(value_col).toDF(*names)
    category_cols = [
        col(_quote_identifier(name)).alias(name, metadata={"category": label})
        for name, label in zip(names[len(keys) :], categories)
    ]
    return wide_df.select(*keys, *category_cols)


def unpivot_cells(wide_df: DataFrame) -> DataFrame:
    """Unpivot a ``pivot_discovered`` table to one row per cell: keys, ``category``, ``column_no`` and ``value``."""
    keys = [field.name for field in wide_df.schema if "category" not in field.metadata]
    cells = [
        struct(
            lit(field.metadata["category"]).alias("category"),
            lit(column_no).alias("column_no"),
            col(_quote_identifier(field.name))
            .cast("double")
            .alias("value", metadata={}),
        )
        for column_no, field in enumerate(wide_df.schema.fields[len(keys) :], start=1)
    ]
    cell_type = "array<struct<category: string, column_no: int, value: double>>"
    return wide_df.select(*keys, inline(array(*cells).cast(cell_type)))


def _deduplicate_names(labels: list[str]) -> list[str]:
    names, seen = [], {""}
    for label in labels:
        name, suffix = label, 1
        while name.lower() in seen:
            suffix += 1
            name = f"{label} ({suffix})"
        names.append(name)
        seen.add(name.lower())
    return names


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
