"""Consistency checks and summary statistics across all population estimates."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    length,
    lit,
    percentile_approx,
    posexplode,
    split,
    stack,
    substring,
    substring_index,
    when,
    year,
    zeroifnull,
)

from tractwise.functions.places import (
    BLOCK_GROUP_NAMESPACE,
    TRACT_DIGITS,
    extract_geo_code,
    is_block_group,
    is_tract,
    place_id,
)
from tractwise.jobs import job
from tractwise.operators.partitioning import (
    deduplicate_partitioned,
    repartition_for_aggregation,
)
from tractwise.plans.survey import (
    ENDING_SEPARATOR,
    LEVEL_SEPARATOR,
    read_published_values,
)
from tractwise.sources.inputs import read_input
from tractwise.storage.folders import materialize

# Maximum absolute difference at which two counts are considered equal.
TOLERANCE = 0.5
# This table's variables are medians, which are not additive.
MEDIAN_TABLE = "B90002"
TOTAL_LEVEL = "Total"


@job
def survey_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tract estimates that do not match the sum of their block groups."""
    geo_id, value = col("geo_id"), col("value")
    series = read_input(spark, data_dir, "survey_series").where(
        value.isNotNull()
        & ~col("variable").startswith(MEDIAN_TABLE)
        & (is_tract(geo_id) | is_block_group(geo_id))
    )
    block_group_digit = when(
        geo_id.startswith(BLOCK_GROUP_NAMESPACE), substring(geo_id, -1, 1).cast("int")
    )
    # A tract has at most ten block groups. Using one aggregate for each deduplicates and sums in a single shuffle.
    block_group_values = [
        F.max(when(col("digit") == digit, value)) for digit in range(10)
    ]
    tracts = series.withColumns(
        {
            "digit": block_group_digit,
            "geo_id": place_id(extract_geo_code(geo_id, TRACT_DIGITS)),
        }
    )
    group_keys = ["geo_id", "variable", "date"]
    totals = (
        repartition_for_aggregation(
            tracts.select(*group_keys, "digit", "value"), *group_keys
        )
        .groupBy(*group_keys)
        .agg(
            F.max(when(col("digit").isNull(), value)).alias("published"),
            reduce(operator.add, map(zeroifnull, block_group_values)).alias("summed"),
            reduce(
                operator.add,
                (
                    group_value.isNotNull().cast("bigint")
                    for group_value in block_group_values
                ),
            ).alias("n_groups"),
        )
    )
    return _find_sum_mismatches(totals.where(col("n_groups") > 0))


@job
def survey_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published totals that do not match the sum of their children in the label hierarchy."""
    hierarchy = build_label_hierarchy(read_input(spark, data_dir, "survey_attributes"))
    # Each value is grouped under its parents as a child, and under its own variable as the published total.
    stacked_roles = stack(lit(2), "child", lit(True), "parent", lit(False)).alias(
        "variable", "is_line"
    )
    variable_roles = materialize(hierarchy.select("parent", stacked_roles).distinct())
    child_value = when(col("is_line"), col("value"))
    totals = (
        deduplicate_partitioned(
            read_published_values(spark, data_dir), ["geo_id", "date"]
        )
        .join(variable_roles, "variable")
        .groupBy("geo_id", col("parent").alias("variable"), "date")
        .agg(
            F.max(when(~col("is_line"), col("value"))).alias("published"),
            F.sum(child_value).alias("summed"),
            count(child_value).alias("n_children"),
        )
    )
    return _find_sum_mismatches(totals)


def build_label_hierarchy(catalog: DataFrame) -> DataFrame:
    """Derive ``(child, parent)`` variables by dropping each label's last level. First levels roll up to the total."""
    label = col("variable_name")
    path = col("path")
    suffix = substring_index(label, ENDING_SEPARATOR, -1)
    levels = left(label, length(label) - length(suffix) - len(ENDING_SEPARATOR))
    labels = catalog.where(
        label.contains(LEVEL_SEPARATOR) & label.contains(ENDING_SEPARATOR)
    ).select(
        "variable",
        suffix.alias("ending"),
        split(levels, rf"\Q{LEVEL_SEPARATOR}\E").alias("path"),
    )
    is_child_of_total = (array_size(path) == 2) & (get(path, 1) != TOTAL_LEVEL)
    parent_path = when(is_child_of_total, array(path[0], lit(TOTAL_LEVEL)))
    parent_path = parent_path.otherwise(F.slice(path, 1, array_size(path) - 1))
    children = labels.select(
        col("variable").alias("child"), "ending", parent_path.alias("path")
    )
    return children.join(labels, ["ending", "path"]).select(
        "child", col("variable").alias("parent")
    )


@job
def survey_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct places per variable with HyperLogLog, by year and overall. The standard error is under 1%."""
    yearly_sketches = (
        read_input(spark, data_dir, "survey_series")
        .where(col("value").isNotNull())
        .groupBy("variable", year("date").alias("year"))
        .agg(count("*").alias("n_rows"), hll_sketch_agg("geo_id", 14).alias("places"))
    )
    period_sketches = yearly_sketches.withColumn(
        "period", explode(array(col("year").cast("string"), lit("all")))
    )
    return period_sketches.groupBy("variable", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("places")).alias("approx_places"),
    )


@job
def survey_class_breaks(
    spark: SparkSession, data_dir: str, classes: int = 5
) -> DataFrame:
    """Compute each variable's quantile breaks for a block group choropleth map, with a rank error of 0.2%."""
    block_group_values = read_published_values(spark, data_dir).where(
        col("geo_id").startswith(BLOCK_GROUP_NAMESPACE)
    )
    breaks = percentile_approx("value", [i / classes for i in range(1, classes)], 500)
    return (
        repartition_for_aggregation(block_group_values, "geo_id", "variable", "date")
        .distinct()
        .groupBy("variable", "date")
        .agg(count("*").alias("n_places"), breaks.alias("breaks"))
        .select("*", posexplode("breaks").alias("pos", "break_value"))
        .select(
            "variable",
            "date",
            (col("pos") + 1).alias("break_no"),
            "n_places",
            "break_value",
        )
    )


def _find_sum_mismatches(totals: DataFrame) -> DataFrame:
    return totals.where(F.abs(col("published") - col("summed")) > TOLERANCE)
