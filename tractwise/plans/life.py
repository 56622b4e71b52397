"""Life expectancy and abridged life tables per tract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    max_by,
    regexp_extract,
    struct,
    substring,
    try_divide,
    when,
)

from tractwise.functions.numbers import array_sum
from tractwise.functions.places import (
    COUNTY_DIGITS,
    PLACE_NAMESPACE,
    TRACT_DIGITS,
    is_code,
    place_id,
)
from tractwise.jobs import job
from tractwise.operators.harmonic import impute_from_neighbors
from tractwise.plans.deliveries import (
    CsvDataset,
    current_records,
    load_staged,
    merge_staged,
    staged_records,
)
from tractwise.plans.geography import tract_neighbors
from tractwise.plans.survey import HOME_COUNTY, get_tract_populations
from tractwise.sources.delimited import CsvFormat
from tractwise.sources.inputs import read_input
from tractwise.storage.declared import Field

LIFE_CSV = CsvFormat(quoted=True, null_texts=("", "NULL"), skip_empty_lines=True)
_TRACT_FIELDS = (
    Field("tract_id", "string", "State, county and tract code, 11 digits"),
    Field("state2kx", "string", "State code, 2 digits"),
    Field("cnty2kx", "string", "County code within the state, 3 digits"),
    Field("tract2kx", "string", "Tract code within the county, 6 digits"),
)
LIFE_EXPECTANCY = CsvDataset(
    name="life_expectancy",
    comment="Life expectancy at birth per tract",
    path_pattern=r".*_A\.CSV.*",
    csv_format=LIFE_CSV,
    key="tract_id",
    fields=(
        *_TRACT_FIELDS,
        Field("life_expectancy", "double", "Years that a newborn can expect to live"),
        Field("std_error_life_expectancy", "double", "Standard error of that estimate"),
        Field(
            "life_table_flag",
            "bigint",
            "Death rates were 1 observed, 2 predicted or 3 both",
        ),
    ),
)
LIFE_TABLES = CsvDataset(
    name="life_table_details",
    comment="Abridged life tables: one row per tract and age group",
    path_pattern=r".*_B\.CSV.*",
    csv_format=LIFE_CSV,
    fields=(
        *_TRACT_FIELDS,
        Field("age_group", "string", "The ages that the row covers"),
        Field("nqx", "double", "Chance of dying within the age group"),
        Field("lx", "double", "Survivors at the start of the age group"),
        Field("ndx", "double", "Deaths within the age group"),
        Field("nlx", "double", "Years lived within the age group"),
        Field("tx", "double", "Years lived from the start of the age group on"),
        Field("ex", "double", "Years left to expect at the start of the age group"),
        Field("se_nqx", "double", "Standard error of nqx"),
        Field("se_ex", "double", "Standard error of ex"),
    ),
)
# Lower bound of each age group in a complete life table.
AGES = (0, 1, 5, 15, 25, 35, 45, 55, 65, 75, 85)
# Published counts are rounded, so survivors minus deaths may differ from the next group's survivors by this much.
SURVIVOR_TOLERANCE = 2


@job
def life_expectancy_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load life expectancy files from the landing folder. A bad record aborts its delivery."""
    return load_staged(spark, data_dir, output_dir, LIFE_EXPECTANCY)


@job
def life_table_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load plain or gzip life table files from the landing folder. A bad record aborts its delivery."""
    return load_staged(spark, data_dir, output_dir, LIFE_TABLES)


@job
def life_expectancy_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert revised deliveries and return one current row per tract, with the number of files containing the tract."""
    current = merge_staged(spark, data_dir, output_dir, LIFE_EXPECTANCY, batches)
    return current.select(*LIFE_EXPECTANCY.columns, "relative_path", "n_files")


def current_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(geo_id, tract_id, life_expectancy)`` for tracts whose current life expectancy is not null."""
    current = current_records(
        staged_records(spark, data_dir, LIFE_EXPECTANCY), LIFE_EXPECTANCY
    )
    non_null = current.where(col("life_expectancy").isNotNull())
    return non_null.select(
        place_id(col("tract_id")).alias("geo_id"), "tract_id", "life_expectancy"
    )


@job
def life_expectancy_by_tract(
    spark: SparkSession,
    data_dir: str,
    county: str = HOME_COUNTY,
    relationship_type: str | None = None,
) -> DataFrame:
    """Join a county's loaded life expectancy rows to tract characteristics, optionally of one ``relationship_type``."""
    records = staged_records(spark, data_dir, LIFE_EXPECTANCY).where(
        col("tract_id").startswith(county)
    )
    characteristics = read_input(spark, data_dir, "geography_characteristics")
    characteristics = characteristics.where(
        col("geo_id").startswith(PLACE_NAMESPACE + county)
    )
    if relationship_type:
        characteristics = characteristics.where(
            col("relationship_type") == relationship_type
        )
    return records.select(*LIFE_EXPECTANCY.columns).join(
        characteristics, place_id(col("tract_id")) == col("geo_id")
    )


@job
def county_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute county life expectancy weighted by each tract's latest population, with the highest and lowest tract."""
    populations = get_tract_populations(read_input(spark, data_dir, "survey_series"))
    weights = populations.groupBy("geo_id").agg(max_by("value", "date").alias("weight"))
    life_expectancy = col("life_expectancy")
    weight = col("weight")
    return (
        current_life_expectancy(spark, data_dir)
        .where(is_code(col("tract_id"), TRACT_DIGITS))
        .join(weights.where(weight > 0), "geo_id", "left")
        .groupBy(substring("tract_id", 1, COUNTY_DIGITS).alias("county_code"))
        .agg(
            count("*").alias("n_tracts"),
            F.min(life_expectancy).alias("min_years"),
            F.max(life_expectancy).alias("max_years"),
            F.min(struct(life_expectancy, "tract_id")).tract_id.alias("lowest_tract"),
            F.min(struct(-life_expectancy, "tract_id")).tract_id.alias("highest_tract"),
            (F.sum(life_expectancy * weight) / F.sum(weight)).alias("weighted_years"),
        )
    )


@job
def life_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loaded life table for completeness and consistent survivor counts, and recompute summary metrics."""
    age_group = col("age_group")
    age = when(age_group == "Under 1", 0).otherwise(
        regexp_extract(age_group, "^[0-9]+", 0).try_cast("int")
    )
    records = (
        staged_records(spark, data_dir, LIFE_TABLES)
        .where(col("tract_id").isNotNull())
        .distinct()
    )
    age_conditions = [col("age") == start_age for start_age in AGES]
    life_tables = records.withColumn("age", age).groupBy("relative_path", "tract_id")
    life_tables = life_tables.agg(
        count("*").alias("n_rows"),
        (
            (count("*") == len(AGES)) & (least(*map(count_if, age_conditions)) == 1)
        ).alias("is_complete"),
        *(
            array(
                *(F.max(when(condition, col(measure))) for condition in age_conditions)
            ).alias(measure)
            for measure in ("nqx", "lx", "ndx", "nlx")
        ),
    )
    lx, ndx = col("lx"), col("ndx")
    mismatches = F.filter(
        lx,
        lambda survivors, i: F.abs(survivors - ndx[i] - get(lx, i + 1))
        > SURVIVOR_TOLERANCE,
    )
    metrics = {
        "n_broken": array_size(mismatches).cast("bigint"),
        "survival_to_65": aggregate(
            F.slice("nqx", 1, AGES.index(65)), lit(1.0), lambda p, q: p * (1 - q)
        ),
        "years_at_birth": try_divide(array_sum("nlx"), lx[0]),
    }
    metric_columns = (
        when(col("is_complete"), metric).alias(name) for name, metric in metrics.items()
    )
    return life_tables.select(
        "relative_path", "tract_id", "n_rows", "is_complete", *metric_columns
    )


@job
def life_expectancy_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing life expectancy so that each imputed value is the mean of the neighboring tracts."""
    edges = (
        tract_neighbors(spark, data_dir)
        .select("geo_id", "neighbor_id")
        .toDF("source", "target")
    )
    known_values = (
        current_life_expectancy(spark, data_dir)
        .select("geo_id", "life_expectancy")
        .toDF("node", "value")
    )
    return impute_from_neighbors(edges, known_values).withColumnRenamed(
        "node", "geo_id"
    )
