"""Relief request counts by neighborhood."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    explode,
    lit,
    lower,
    map_from_arrays,
    row_number,
    sqrt,
    transform,
    trim,
    zeroifnull,
    zip_with,
)

from tractwise.concurrency import run_concurrently
from tractwise.functions.numbers import array_sum
from tractwise.jobs import job
from tractwise.plans.deliveries import CsvDataset, load_staged, staged_records
from tractwise.sources.delimited import CsvFormat
from tractwise.storage.declared import Field
from tractwise.storage.folders import materialize

# The count columns in file order: housing damage (hd), housing and shelter (hs), supplies and food (sf).
NEEDS = {
    "hd_assistance_with_temporary_storage_of_household_items": "somewhere to keep belongings",
    "hd_debris_removal": "clearing debris",
    "hd_mold_remediation_assistance": "removing mold",
    "hd_significant_housing_damage_needs_home_repair": "major home repairs",
    "hd_tarping_and_boarding_assistance": "tarps and boards",
    "hs_housing_assistance_temporary_shelter_interim_to_long_service": "interim housing",
    "hs_power_outage": "help during a power cut",
    "hs_shelter": "shelter",
    "hs_utilities_assistance_deposits_monthly_expenses_for_water_electric_gas_phones": "help with utility bills",
    "sf_essential_clothing": "clothes",
    "sf_essential_furniture_and_or_appliances": "furniture or appliances",
    "sf_food_describe_below": "food",
    "sf_household_goods": "household goods",
    "sf_hygiene_or_toiletries": "toiletries",
    "sf_infant_supplies": "baby supplies",
    "sf_supply_drop_needed_resident_cannot_pick_up": "delivery to the door",
}
NEIGHBORHOOD_NEEDS = CsvDataset(
    name="neighborhood_needs",
    comment="Relief requests per neighborhood and kind of need",
    path_pattern=r"(.*/)?needs/.*\.csv",
    csv_format=CsvFormat(),
    fields=(
        Field("nhd_name", "string", "The neighborhood, as the file spells it"),
        *(
            Field(need, "bigint", f"Requests for {description}")
            for need, description in NEEDS.items()
        ),
    ),
)
_NEIGHBORHOOD_KEY = ["relative_path", "neighborhood"]


@job
def neighborhood_needs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the relief request files from the landing folder. A malformed record aborts its delivery.

    The files are unquoted, so quote characters are kept as part of a name. Only empty fields are read as null.
    """
    return load_staged(spark, data_dir, output_dir, NEIGHBORHOOD_NEEDS)


def neighborhood_totals(records: DataFrame) -> DataFrame:
    """Sum each need by file and neighborhood, after trimming and lowercasing neighborhood names."""
    normalized = records.withColumn("neighborhood", lower(trim("nhd_name"))).where(
        col("neighborhood") != ""
    )
    return normalized.groupBy(*_NEIGHBORHOOD_KEY).agg(
        *(zeroifnull(F.sum(need)).alias(need) for need in NEEDS)
    )


@job
def needs_ranking(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each neighborhood's most requested relief types and their share of its requests."""
    neighborhood_window = Window.partitionBy(*_NEIGHBORHOOD_KEY)
    requests = col("requests")
    return (
        neighborhood_totals(staged_records(spark, data_dir, NEIGHBORHOOD_NEEDS))
        .select(
            *_NEIGHBORHOOD_KEY,
            explode(map_from_arrays(lit(list(NEEDS)), array(*NEEDS))),
        )
        .toDF(*_NEIGHBORHOOD_KEY, "need", "requests")
        .where(requests > 0)
        .select(
            *_NEIGHBORHOOD_KEY,
            row_number()
            .over(neighborhood_window.orderBy(requests.desc(), "need"))
            .alias("need_rank"),
            "need",
            requests,
            (requests / F.sum(requests).over(neighborhood_window)).alias("share"),
        )
        .where(col("need_rank") <= top)
    )


@job
def needs_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 4,
    min_requests: int = 20,
    starts: int = 6,
) -> DataFrame:
    """Cluster neighborhoods by their distribution of requests, and compute each one's distance to its centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``starts`` initializations is used.
    """
    totals = neighborhood_totals(staged_records(spark, data_dir, NEIGHBORHOOD_NEEDS))
    totals = totals.withColumn("total", array_sum(array(*NEEDS), "bigint"))
    shares = transform(array(*NEEDS), lambda count: count / col("total"))
    features = totals.where(col("total") >= min_requests).select(
        *_NEIGHBORHOOD_KEY, "total", shares.alias("mix")
    )
    features = materialize(
        features.sortWithinPartitions(*_NEIGHBORHOOD_KEY)
    ).withColumn("features", array_to_vector("mix"))
    if features.isEmpty():
        clustered = features.withColumn("cluster_no", lit(0))
    else:
        estimators = (
            KMeans(k=clusters, seed=seed, maxIter=100, predictionCol="cluster_no")
            for seed in range(starts)
        )
        models = run_concurrently(
            spark,
            (partial(estimator.fit, features) for estimator in estimators),
            starts,
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            features
        )
    centroid = array(*(avg(col("mix")[i]) for i in range(len(NEEDS))))
    squared_diffs = zip_with(
        "mix", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of neighborhoods.
    centroids = broadcast(clustered.groupBy("cluster_no").agg(centroid.alias("mean")))
    return clustered.join(centroids, "cluster_no").select(
        *_NEIGHBORHOOD_KEY,
        col("total").alias("requests"),
        "cluster_no",
        sqrt(array_sum(squared_diffs)).alias("distance"),
    )
