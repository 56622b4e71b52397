"""Population and land area in floodplains, by block group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    substring,
    when,
)

from tractwise.functions.places import (
    BLOCK_GROUP_DIGITS,
    COUNTY_DIGITS,
    STATE_DIGITS,
    TRACT_DIGITS,
    is_code,
    place_id,
)
from tractwise.jobs import job
from tractwise.plans.deliveries import (
    CsvDataset,
    current_records,
    load_staged,
    merge_staged,
    staged_records,
)
from tractwise.plans.geography import GEOJSON_BOUNDARY
from tractwise.sources.delimited import CsvFormat
from tractwise.sources.inputs import read_input
from tractwise.storage.declared import Field, check_key

# Sentinel values used in the measure columns.
NOT_KNOWN, NONE_AT_RISK = -99997, -99999

FLOODPLAIN_CSV = CsvFormat(quoted=True, null_texts=("", "NULL"))
_MEASURES = (
    ("land_m", "bigint", "Square metres of land"),
    ("land_p", "double", "Percent of the land"),
    ("imp_m", "bigint", "Square metres of paved land"),
    ("imp_p", "double", "Percent of paved land"),
    ("pop_c", "double", "People"),
    ("pop_p", "double", "Percent of the people"),
)
FLOODPLAIN = CsvDataset(
    name="floodplain",
    comment=f"Floodplain measures per block group; {NOT_KNOWN} is not known, {NONE_AT_RISK} is nothing at risk",
    path_pattern=r".*_Floodplain\.csv",
    csv_format=FLOODPLAIN_CSV,
    key="bgrp",
    fields=(
        Field(
            "bgrp",
            "string",
            "Block group code, 12 digits",
            max_length=BLOCK_GROUP_DIGITS,
        ),
        *(
            Field(
                f"{prefix}_{measure}",
                data_type,
                f"{description} with a {probability} yearly chance of flooding",
            )
            for prefix, probability in (("fp1", "1%"), ("fp02", "0.2%"))
            for measure, data_type, description in _MEASURES
        ),
    ),
)
_AREA_DIGITS = {
    "tract": TRACT_DIGITS,
    "county": COUNTY_DIGITS,
    "state": STATE_DIGITS,
    "all": 0,
}


@job
def floodplain_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load floodplain files from the landing folder, preserving sentinel values. A bad record aborts its delivery."""
    return load_staged(spark, data_dir, output_dir, FLOODPLAIN)


@job
def floodplain_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert one current row per block group, check the key constraint and count the rows each one replaced."""
    current = merge_staged(spark, data_dir, output_dir, FLOODPLAIN, batches)
    check_key(current, FLOODPLAIN.key)
    return current.select(
        *FLOODPLAIN.columns, "relative_path", (col("n_records") - 1).alias("n_replaced")
    )


@job
def floodplain_with_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loaded block group to its tract's GeoJSON boundary, sorted by block group."""
    records = staged_records(spark, data_dir, FLOODPLAIN).select(*FLOODPLAIN.columns)
    characteristics = read_input(spark, data_dir, "geography_characteristics")
    boundaries = characteristics.where(col("relationship_type") == GEOJSON_BOUNDARY)
    return records.join(
        boundaries, place_id(substring("bgrp", 1, TRACT_DIGITS)) == col("geo_id")
    ).orderBy("bgrp")


def tract_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current block group records by ``tract_id``. A sum is null if all its inputs are unknown."""
    current = current_records(staged_records(spark, data_dir, FLOODPLAIN), FLOODPLAIN)
    block_groups = current.where(is_code(col("bgrp"), BLOCK_GROUP_DIGITS))
    return block_groups.groupBy(
        substring("bgrp", 1, TRACT_DIGITS).alias("tract_id")
    ).agg(
        count("*").alias("n_groups"),
        count_if(_replace_sentinels("fp1_pop_c").isNull()).alias("n_unknown"),
        F.sum(_replace_sentinels("fp1_pop_c")).alias("people_1pct"),
        F.sum(_replace_sentinels("fp02_pop_c")).alias("people_02pct"),
        F.sum(_replace_sentinels("fp1_land_m")).alias("land_1pct_m2"),
    )


@job
def flood_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up floodplain population and land area by tract, county and state, with a grand total."""
    tracts = tract_exposure(spark, data_dir)
    rollup_keys = [
        struct(
            lit(level).alias("area_level"),
            substring("tract_id", 1, digits).alias("area_code"),
        )
        for level, digits in _AREA_DIGITS.items()
    ]
    sums = (
        F.sum(measure).alias(measure) for measure in tracts.drop("tract_id").columns
    )
    return (
        tracts.select("*", inline(array(*rollup_keys)))
        .groupBy("area_level", "area_code")
        .agg(*sums)
    )


def _replace_sentinels(measure: str) -> Column:
    value = col(measure)
    return when(value == NONE_AT_RISK, 0).when(value != NOT_KNOWN, value)
