"""Jobs for yearly population estimates, which arrive in long format: one row per place, variable and date."""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    lower,
    regexp_count,
    split_part,
    stack,
    struct,
    substring_index,
    when,
)

from tractwise.concurrency import run_concurrently
from tractwise.functions.numbers import percent
from tractwise.functions.places import ZIP_NAMESPACE, in_county, is_tract
from tractwise.jobs import job
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.partitioning import deduplicate_partitioned
from tractwise.operators.pivot import pivot_discovered, unpivot_cells
from tractwise.sources.inputs import read_input
from tractwise.storage.folders import materialize
from tractwise.storage.warehouse import Warehouse

HOME_COUNTY = "03901"
METRO_COUNTIES = (HOME_COUNTY, "03903")

# Variable codes. The suffix distinguishes five-year from one-year estimates.
POPULATION = "B90001_001E_5YR"
MEDIAN_INCOME = "B90002_001E_5YR"
POVERTY_BASE = "B90003_001E_5YR"
POOR = "B90003_002E_5YR"
WORKING_AGE = "B23025_001E_5YR"
EMPLOYED = "B23025_004E_5YR"
WORKING_AGE_1YR = "B23025_001E_1YR"
EMPLOYED_1YR = "B23025_004E_1YR"
HERITAGE_TABLE = "B02001"

# Label format: "Topic | level 1 | ... | level n, estimate type".
LEVEL_SEPARATOR, ENDING_SEPARATOR = " | ", ", "


@job
def survey_region_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    counties: Sequence[str] = METRO_COUNTIES,
) -> DataFrame:
    """Write the estimates for each county, its tracts and its block groups to the table ``survey_<county>``.

    The full input is scanned once, regardless of the number of counties.
    """
    series, warehouse = read_input(spark, data_dir, "survey_series"), Warehouse(
        spark, output_dir
    )
    if len(counties) > 1:
        in_region = reduce(
            operator.or_, (in_county(col("geo_id"), county) for county in counties)
        )
        series = materialize(series.where(in_region))

    def write_county_table(county: str) -> DataFrame:
        county_series = warehouse.table(f"survey_{county}").replace(
            series.where(in_county(col("geo_id"), county))
        )
        return county_series.select(lit(county).alias("county_code"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(write_county_table, county) for county in counties)
        ),
    )


@job
def employment_rate(
    spark: SparkSession, data_dir: str, county: str = HOME_COUNTY
) -> DataFrame:
    """Compute the yearly employment rate of a county's working-age residents.

    Each row's variable is resolved by joining to the catalog on its label. Values are summed across all
    places in the county that publish one-year estimates.
    """
    series = read_input(spark, data_dir, "survey_series").where(
        in_county(col("geo_id"), county)
    )
    catalog = read_input(spark, data_dir, "survey_attributes")
    catalog = catalog.where(col("variable").isin(WORKING_AGE_1YR, EMPLOYED_1YR))
    return (
        series.drop("variable")
        .join(catalog, "variable_name")
        .groupBy("date")
        .agg(
            F.sum(_value_for_variable(WORKING_AGE_1YR)).alias("total"),
            F.sum(_value_for_variable(EMPLOYED_1YR)).alias("employed"),
        )
        .withColumn("pct_employed", percent(col("employed"), col("total")))
        .orderBy("date")
    )


def build_category_table(
    series: DataFrame, county: str = HOME_COUNTY, table_code: str = HERITAGE_TABLE
) -> DataFrame:
    """Pivot a county's one-year estimates into one column per first-level category, sorted by date.

    Nested labels are summed into their first-level category, so the columns may not add up to the total.
    """
    label = col("variable_name")
    category = when(
        label.contains(LEVEL_SEPARATOR), _extract_first_level(label)
    ).otherwise("null")
    estimates = series.where(
        in_county(col("geo_id"), county) & _is_in_table(table_code, "1YR")
    )
    pivoted = pivot_discovered(
        estimates.withColumn("category", category),
        ["geo_id", "date"],
        "category",
        "value",
    )
    return pivoted.orderBy("date", "geo_id")


@job
def category_breakdown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    county: str = HOME_COUNTY,
) -> DataFrame:
    """Write a county's population by heritage group and year as a wide table, and return it unpivoted."""
    pivoted = build_category_table(read_input(spark, data_dir, "survey_series"), county)
    return unpivot_cells(
        Warehouse(spark, output_dir).table("category_breakdown").replace(pivoted)
    )


@job
def survey_place_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per place and year with population, income, employment and poverty metrics."""
    variables = (POPULATION, MEDIAN_INCOME, WORKING_AGE, EMPLOYED, POVERTY_BASE, POOR)
    # Duplicate rows are identical, so max() deduplicates them without an extra shuffle.
    value_by_variable = {
        variable: F.max(_value_for_variable(variable)) for variable in variables
    }
    series = read_input(spark, data_dir, "survey_series").where(
        col("variable").isin(*variables)
    )
    return series.groupBy("geo_id", "date").agg(
        value_by_variable[POPULATION].alias("population"),
        value_by_variable[MEDIAN_INCOME].alias("median_income"),
        percent(value_by_variable[EMPLOYED], value_by_variable[WORKING_AGE]).alias(
            "pct_employed"
        ),
        percent(value_by_variable[POOR], value_by_variable[POVERTY_BASE]).alias(
            "pct_poor"
        ),
    )


@job
def category_shares(
    spark: SparkSession, data_dir: str, table_code: str = HERITAGE_TABLE
) -> DataFrame:
    """Find the largest heritage group per place and year. Nested labels are excluded to avoid double counting."""
    label = col("variable_name")
    is_first_level = regexp_count(label, lit(rf"\Q{LEVEL_SEPARATOR}\E")) == 1
    largest_group = F.min(struct(-col("people"), "category"))
    estimates = (
        read_input(spark, data_dir, "survey_series")
        .where(_is_in_table(table_code, "5YR") & (col("value") > 0) & is_first_level)
        .select(
            "geo_id",
            "date",
            "variable",
            lower(_extract_first_level(label)).alias("category"),
            "value",
        )
        .where(col("category") != "total")
    )
    return (
        deduplicate_partitioned(estimates, ["geo_id", "date"])
        .groupBy("geo_id", "date", "category")
        .agg(F.sum("value").alias("people"))
        .groupBy("geo_id", "date")
        .agg(
            count("*").cast("int").alias("n_categories"),
            F.sum("people").alias("people"),
            largest_group.category.alias("largest_category"),
            (F.max("people") / F.sum("people")).alias("largest_share"),
        )
    )


@job
def survey_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each estimate's change since its previous release, which may be more than one year earlier."""
    release_window = Window.partitionBy("geo_id", "variable").orderBy("date")
    lag_columns = {
        "previous_date": lag("date").over(release_window),
        "previous_value": lag("value").over(release_window),
    }
    return (
        deduplicate_partitioned(
            read_published_values(spark, data_dir),
            ["geo_id", "variable"],
            few_per_key=True,
        )
        .withColumns(lag_columns)
        .where(col("previous_date").isNotNull())
        .withColumn("change", col("value") - col("previous_value"))
        .withColumn("pct_change", percent(col("change"), col("previous_value")))
    )


@job
def zip_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ZIP area populations by allocating each tract's population equally across the areas it overlaps."""
    geo_id = col("geo_id")
    related_geo_id = col("related_geo_id")
    crosswalk = (
        read_input(spark, data_dir, "geography_relationships")
        .where(col("relationship_type") == "Overlaps")
        .select(
            stack(lit(2), geo_id, related_geo_id, related_geo_id, geo_id).alias(
                "zip_id", "geo_id"
            )
        )
        .where(col("zip_id").startswith(ZIP_NAMESPACE) & is_tract(col("geo_id")))
        .distinct()
    )
    populations = get_tract_populations(
        read_input(spark, data_dir, "survey_series")
    ).distinct()
    tracts_with_zip_counts = populations.join(
        crosswalk.groupBy("geo_id").agg(count("*").alias("n_zips")), "geo_id"
    )
    return (
        skew_aware_join(crosswalk, tracts_with_zip_counts, ["geo_id"])
        .groupBy("zip_id", "date")
        .agg(
            count("*").alias("n_tracts"),
            F.sum(col("value") / col("n_zips")).alias("population"),
        )
    )


def read_published_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(geo_id, variable, date, value)`` for non-null estimates, including duplicates."""
    series = read_input(spark, data_dir, "survey_series")
    return series.where(col("value").isNotNull()).select(
        "geo_id", "variable", "date", "value"
    )


def get_tract_populations(series: DataFrame, variable: str = POPULATION) -> DataFrame:
    """Return ``(geo_id, date, value)`` for non-null tract populations, including duplicates."""
    is_tract_population = (
        (col("variable") == variable)
        & col("value").isNotNull()
        & is_tract(col("geo_id"))
    )
    return series.where(is_tract_population).select("geo_id", "date", "value")


def _value_for_variable(variable: str) -> Column:
    return when(col("variable") == variable, col("value"))


def _is_in_table(table_code: str, period: str) -> Column:
    return col("variable").startswith(table_code) & col("variable").endswith(period)


def _extract_first_level(label: Column) -> Column:
    return substring_index(
        split_part(label, lit(LEVEL_SEPARATOR), lit(2)), ENDING_SEPARATOR, 1
    )
