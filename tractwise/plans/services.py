"""Jobs that fetch pages from all map feature services, then profile and validate the responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode_outer

from tractwise.functions.documents import explode_features, json_type
from tractwise.jobs import job
from tractwise.plans.buildings import BUILDINGS
from tractwise.plans.features import list_validation_errors, read_page_log
from tractwise.plans.radon import RADON
from tractwise.sources.feature_service import PageTransport, RecordedPages, land_pages
from tractwise.sources.inputs import read_input
from tractwise.storage.warehouse import Warehouse


@job
def feature_pages_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: PageTransport | None = None,
) -> DataFrame:
    """Paginate through every service, land each page as a gzip JSON file, and record the result of each request.

    If no transport is given, responses are replayed from the page log.
    """
    warehouse = Warehouse(spark, output_dir)
    services = read_input(spark, data_dir, "feature_pages")
    requests = land_pages(
        services,
        transport or RecordedPages(read_page_log(spark, data_dir)),
        warehouse.files("pages"),
    )
    return (
        warehouse.table("page_requests")
        .replace(requests)
        .drop("attempts", "relative_path")
    )


@job
def feature_attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile logged attributes by JSON type and first-seen time to detect schema drift before casting."""
    return (
        explode_features(
            read_page_log(spark, data_dir), "struct<attributes: map<string, variant>>"
        )
        .select("*", explode_outer("feature.attributes").alias("attribute", "value"))
        .where(col("attribute").isNotNull())
        .groupBy("dataset", "attribute", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("n_features"),
            count_distinct("service_url").alias("n_services"),
            F.min("fetched_at").alias("first_seen"),
        )
    )


@job
def feature_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged responses that are not valid pages (``pos`` -1) and attributes that fail strict type validation."""
    page_log = read_page_log(spark, data_dir)
    radon_errors, building_errors = (
        list_validation_errors(dataset.checked(page_log), ["fetch_id", "dataset"])
        for dataset in (RADON, BUILDINGS)
    )
    return radon_errors.union(building_errors).select(
        "fetch_id", "pos", "attribute", "dataset", "reason"
    )
