"""End-to-end ingestion from URLs or a folder of files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from tractwise.functions.documents import explode_features, json_text
from tractwise.functions.urls import strip_fragment
from tractwise.functions.wkb import normalize_wkb, wkb_from_service
from tractwise.jobs import job
from tractwise.operators.lookups import skew_aware_join
from tractwise.operators.ranking import first_per_group
from tractwise.plans.buildings import BUILDINGS
from tractwise.plans.deliveries import summarize_file_validation, is_invalid_file
from tractwise.plans.features import is_valid_feature, read_page_log, store_features
from tractwise.plans.life import LIFE_EXPECTANCY
from tractwise.plans.radon import RADON
from tractwise.plans.storms import load_exports
from tractwise.plans.web import (
    LIFE_TABLE_EXTENSIONS,
    LIFE_TABLE_NAMES,
    harvest,
    is_html_page,
)
from tractwise.sources.delimited import GOOD, read_lines
from tractwise.sources.downloads import (
    DownloadTransport,
    RecordedDownloads,
    failure_message,
)
from tractwise.sources.feature_service import (
    PageTransport,
    RecordedAttempts,
    land_pages,
)
from tractwise.sources.http import TIMEOUT_SECONDS
from tractwise.sources.inputs import read_input
from tractwise.sources.landing import list_files, path_matches, read_files, read_texts
from tractwise.sources.links import extract_links
from tractwise.storage.files import FileStore
from tractwise.storage.folders import materialize
from tractwise.storage.tables import LoadLog
from tractwise.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

FEATURE_DATASETS = {dataset.name: dataset for dataset in (RADON, BUILDINGS)}
JSON_DATASETS = [*FEATURE_DATASETS, "storm"]


def ingest_services(
    urls: DataFrame, transport: PageTransport, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``layer_features`` with all features from each ``service_url``, as JSON attributes and WKB geometry.

    Requests are logged in ``layer_requests``. If a service fails, its earlier pages are kept and the others continue.
    """
    store = warehouse.files("pages")
    services = urls.select(lit("layer").alias("dataset"), "service_url")
    requests = warehouse.table("layer_requests").replace(
        land_pages(services, transport, store)
    )
    if n_failed := requests.where(col("outcome") == "failed").count():
        logger.warning(
            "%d services failed; the table layer_requests says where.", n_failed
        )
    landed_pages = requests.select(
        "service_url", "page_no", "attempts", "relative_path"
    ).dropna()
    features = explode_features(
        read_texts(landed_pages, store),
        "struct<attributes: variant, geometry: variant>",
    )
    attributes = json_text(col("feature.attributes"))
    rows = features.where(col("pos").isNotNull()).select(
        "service_url",
        "page_no",
        "pos",
        "attempts",
        when(attributes.startswith("{"), attributes).alias("attributes"),
        wkb_from_service(json_text(col("feature.geometry"))).alias("wkb"),
    )
    return warehouse.table("layer_features").replace(rows)


@job
def service_layer_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all features from the logged services regardless of schema, replaying the recorded attempts in order."""
    urls = read_input(spark, data_dir, "feature_pages")
    transport = RecordedAttempts(read_page_log(spark, data_dir))
    features = ingest_services(urls, transport, Warehouse(spark, output_dir))
    return features.withColumn("wkb_hex", F.hex("wkb")).drop("wkb")


def ingest_linked_files(
    urls: DataFrame, transport: DownloadTransport, warehouse: Warehouse
) -> DataFrame:
    """Fetch the index page at each ``url``, download its life expectancy files, and append them to a typed table.

    A file linked from several pages is assigned to the page whose URL sorts first. Each page is one load, and a bad
    record aborts it. Downloads and failed pages are logged in ``download_audit``, and per-file validation errors in
    ``linked_life_expectancy_log``. Returns the full ``linked_life_expectancy`` table. Reruns skip files already loaded.
    """
    store = warehouse.files("downloads")
    table = warehouse.table("linked_life_expectancy")
    seed_urls = urls.select(
        "url", strip_fragment(col("url")).alias("address")
    ).distinct()
    pages = materialize(transport.get(seed_urls, TIMEOUT_SECONDS))
    html_pages = pages.where(is_html_page()).withColumn(
        "body", make_valid_utf8(col("body").cast("string"))
    )
    downloads = harvest(
        extract_links(html_pages),
        LIFE_TABLE_NAMES,
        LIFE_TABLE_EXTENSIONS,
        transport,
        store,
    )
    message = coalesce(failure_message(), lit("not an HTML page")).alias("message")
    failed_pages = pages.where(~is_html_page().eqNullSafe(True))
    failed_pages = failed_pages.select(
        "url", lit("FAILED").alias("upload_status"), message
    )
    audit = warehouse.table("download_audit").replace(
        downloads.unionByName(failed_pages, allowMissingColumns=True)
    )

    matching_downloads = audit.where(
        col("filename").rlike(LIFE_EXPECTANCY.path_pattern)
    )
    files = matching_downloads.select(
        "page_url", strip_fragment(col("url")).alias("file_url"), "relative_path"
    )
    files = first_per_group(files, ["file_url"], ["page_url", "relative_path"])
    if table.exists():
        files = files.join(
            LoadLog(table).read().where(~col("load_aborts")), "file_url", "left_anti"
        )
    files = materialize(files.withColumn("modified_at", current_timestamp()))
    lines = materialize(
        read_lines(
            read_files(files, store), LIFE_EXPECTANCY.fields, LIFE_EXPECTANCY.csv_format
        )
    )
    file_summaries = files.join(summarize_file_validation(lines), "relative_path")
    load_statuses = file_summaries.groupBy("page_url").agg(
        bool_or(is_invalid_file()).alias("load_aborts")
    )
    report = materialize(skew_aware_join(file_summaries, load_statuses, ["page_url"]))
    LoadLog(table).announce(report)
    records = lines.where(col("status") == GOOD).join(
        report.where(~col("load_aborts")), "relative_path"
    )
    table.append(
        records.select("page_url", "file_url", "line_no", *LIFE_EXPECTANCY.columns)
    )
    return table.read()


@job
def linked_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest life expectancy files linked from index pages into a typed table, replaying recorded HTTP responses."""
    responses = read_input(spark, data_dir, "web_responses")
    seed_urls = responses.where(col("url").endswith(".html"))
    return ingest_linked_files(
        seed_urls, RecordedDownloads(responses), Warehouse(spark, output_dir)
    )


def load_json_folder(
    folder: FileStore, pattern: str, dataset: str, warehouse: Warehouse
) -> DataFrame:
    """Rebuild a dataset's raw, typed and quarantine tables from plain or gzip files whose path fully matches ``pattern``.

    Returns each file's ``n_features``, ``n_loaded`` and ``n_rejected``, which are null unless it is ``readable``.
    """
    if dataset not in JSON_DATASETS:
        raise ValueError(f"The dataset must be one of {', '.join(JSON_DATASETS)}.")
    listing = list_files(warehouse.spark, folder).where(path_matches(pattern))
    files = read_texts(listing.select("relative_path", "modified_at"), folder)
    if dataset in FEATURE_DATASETS:
        raw = warehouse.table(f"{dataset}_raw").replace(
            files.withColumn("dataset", lit(dataset))
        )
        (_, validated), is_loaded = (
            store_features(FEATURE_DATASETS[dataset], raw, warehouse),
            is_valid_feature(),
        )
    else:
        (_, validated), is_loaded = (
            load_exports(files, warehouse),
            col("reason").isNull(),
        )
    n_features = F.max("n_features").cast("bigint")
    n_loaded = count_if(is_loaded)
    return validated.groupBy(
        col("relative_path").alias("file_path"), lit(dataset).alias("dataset")
    ).agg(
        n_features.isNotNull().alias("readable"),
        n_features.alias("n_features"),
        when(n_features.isNotNull(), n_loaded).alias("n_loaded"),
        (n_features - n_loaded).alias("n_rejected"),
    )


def import_geometries(
    df: DataFrame, wkb_column: str, warehouse: Warehouse, table_name: str = "geometries"
) -> DataFrame:
    """Validate WKB from any system and return all rows with ``wkb_column`` replaced by the ``normalize_wkb`` result.

    Rows with status ``ok`` overwrite ``table_name``. The rest overwrite ``<table_name>_quarantine`` and keep their
    original bytes.
    """
    passthrough_columns = df.drop(
        wkb_column, "status", "geometry_type", "n_points", "wkb", "given_wkb"
    ).columns
    validated = df.select(
        struct(*passthrough_columns).alias("row"),
        normalize_wkb(col(wkb_column)).alias("verdict"),
        wkb_column,
    )
    rejected_wkb = when(col("verdict.status") != "ok", col(wkb_column))
    validated = materialize(
        validated.select("row.*", "verdict.*", rejected_wkb.alias("given_wkb"))
    )
    warehouse.replace_all(
        {
            table_name: validated.where(col("status") == "ok").drop(
                "status", "given_wkb"
            ),
            f"{table_name}_quarantine": validated.where(col("status") != "ok").drop(
                "wkb"
            ),
        }
    )
    return validated.drop("given_wkb")
