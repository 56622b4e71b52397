"""Build typed tables from feature service pages. Shared by the radon and building datasets."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline_outer,
    lit,
    struct,
    when,
)

from tractwise.functions.documents import (
    explode_features,
    json_text,
    json_type,
    number_text,
    normalize_json_string,
)
from tractwise.functions.evaluation import evaluate_all_once
from tractwise.functions.numbers import any_parse_failed, is_number, parse_as
from tractwise.operators.partitioning import repartition_small_scan
from tractwise.sources.feature_service import (
    PageTransport,
    RecordedPages,
    land_pages,
    read_landed_pages,
)
from tractwise.sources.inputs import read_input
from tractwise.storage.folders import materialize
from tractwise.storage.warehouse import Warehouse

# Ordering that selects the latest version of a feature: fetch time, then log entry, then position in the page.
FEATURE_VERSION = ["fetched_at", "fetch_id", "pos"]
# Number of consecutive ids to co-locate. Pages are sorted by id, so each page touches few partitions.
NEIGHBOURING_IDS = 4096

_VALIDATION_ERROR_TYPE = "struct<attribute: string, value: string, reason: string>"


class Attribute(NamedTuple):
    source: str
    column: str
    data_type: str

    @property
    def raw(self) -> str:
        """Field path of the raw value in an exploded feature: a string for string columns, otherwise a variant."""
        return f"feature.attributes.`{self.source}`"

    @property
    def text(self) -> str:
        return f"{self.column}_text"

    @property
    def value(self) -> Column:
        parsed = (
            normalize_json_string(self.raw)
            if self.data_type == "string"
            else parse_as(self.text, self.data_type)
        )
        return parsed.alias(self.column)

    @property
    def refusal(self) -> Column:
        """Validation error for a value that cannot be parsed as the column's numeric type, or null if valid."""
        is_numeric = (json_type(col(self.raw)) == "number") | is_number(self.text)
        error = struct(
            lit(self.source),
            col(self.text),
            when(is_numeric, "too_large").otherwise("not_a_number"),
        )
        return when(
            any_parse_failed({self.column: self.text}),
            error.cast(_VALIDATION_ERROR_TYPE),
        )


@dataclass(frozen=True)
class FeatureDataset:
    """A feature type's attribute schema and the function that derives ``lon`` and ``lat`` from ``geometry``.

    Methods take service responses with ``dataset`` and JSON ``body`` columns, and pass other columns through.
    """

    name: str
    attributes: tuple[Attribute, ...]
    with_position: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> list[str]:
        return [attribute.column for attribute in self.attributes]

    def features(self, responses: DataFrame) -> DataFrame:
        """Return the features whose attributes are all valid, with ``pos``, ``geometry_data`` and coordinates."""
        return self._located(
            self._typed(responses).where(col("pos").isNotNull() & ~self._refused)
        ).drop("n_features")

    def checked(self, responses: DataFrame) -> DataFrame:
        """Like ``features``, but return every feature, with its validation errors in ``refusals`` (null if valid).

        A response without features yields one row with a null ``pos``. ``n_features`` is null for an invalid page.
        """
        page_errors = array(
            expr("struct('', NULL, 'not_a_page')").cast(_VALIDATION_ERROR_TYPE)
        )
        attribute_errors = array_compact(
            array(*(attribute.refusal for attribute in self._numeric))
        )
        errors = when(col("n_features").isNull(), page_errors).when(
            self._refused, attribute_errors
        )
        return self._located(self._typed(responses).withColumn("refusals", errors))

    @property
    def _numeric(self) -> list[Attribute]:
        return [
            attribute
            for attribute in self.attributes
            if attribute.data_type != "string"
        ]

    @property
    def _refused(self) -> Column:
        return any_parse_failed(
            {attribute.column: attribute.text for attribute in self._numeric}
        )

    def _typed(self, responses: DataFrame) -> DataFrame:
        raw_schema = ", ".join(
            f"`{a.source}`: {'variant' if a in self._numeric else 'string'}"
            for a in self.attributes
        )
        dataset_responses = responses.where(col("dataset") == self.name)
        exploded = explode_features(
            dataset_responses,
            f"struct<attributes: struct<{raw_schema}>, geometry: variant>",
        )
        text_columns = {
            attribute.text: number_text(attribute.raw) for attribute in self._numeric
        }
        return exploded.withColumns(text_columns).select(
            "*", evaluate_all_once(*(attribute.value for attribute in self.attributes))
        )

    def _located(self, parsed: DataFrame) -> DataFrame:
        with_geometry = parsed.withColumn("geometry", col("feature.geometry"))
        with_coordinates = self.with_position(
            with_geometry.withColumn("geometry_data", json_text(col("geometry")))
        )
        return with_coordinates.drop(
            "feature", "geometry", *(attribute.text for attribute in self._numeric)
        )


def is_valid_feature() -> Column:
    """Return a predicate for validated rows that contain a feature and have no validation errors."""
    return col("pos").isNotNull() & col("refusals").isNull()


def list_validation_errors(validated: DataFrame, source: list[str]) -> DataFrame:
    """Return ``(*source, pos, attribute, value, reason)`` per validation error. Invalid pages have ``pos`` -1."""
    errors = validated.select(
        *source, coalesce("pos", lit(-1)).alias("pos"), inline_outer("refusals")
    )
    return errors.where(col("reason").isNotNull())


def store_features(
    dataset: FeatureDataset, pages: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Parse the pages once and overwrite ``<name>_results`` and ``<name>_quarantine``.

    Returns the typed table and all rows with their validation results. Both keep the pages' lineage columns.
    """
    validated = materialize(dataset.checked(pages))
    lineage_columns = pages.drop("body").columns
    results, _ = warehouse.replace_all(
        {
            f"{dataset.name}_results": validated.where(is_valid_feature()).drop(
                "dataset", "n_features", "refusals"
            ),
            f"{dataset.name}_quarantine": list_validation_errors(
                validated, lineage_columns
            ),
        }
    )
    return results, validated


def read_page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logged feature service responses."""
    return repartition_small_scan(read_input(spark, data_dir, "feature_pages"))


def load_features(
    dataset: FeatureDataset,
    services: DataFrame,
    transport: PageTransport,
    warehouse: Warehouse,
) -> DataFrame:
    """Fetch the dataset's services, rebuild its tables from the landed pages and return the typed table.

    Writes ``<name>_requests``, ``<name>_raw`` (one document per page), ``<name>_results`` and
    ``<name>_quarantine``.
    """
    store = warehouse.files("pages")
    requests = land_pages(
        services.where(col("dataset") == dataset.name), transport, store
    )
    pages, _ = warehouse.replace_all(
        {
            f"{dataset.name}_raw": read_landed_pages(requests, store),
            f"{dataset.name}_requests": requests,
        }
    )
    results, _ = store_features(dataset, pages, warehouse)
    return results.select(
        "fetch_id",
        "pos",
        "service_url",
        *dataset.columns,
        "geometry_data",
        "lon",
        "lat",
    )


def load_logged_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dataset: FeatureDataset,
    transport: PageTransport | None,
) -> DataFrame:
    """Run ``load_features`` for the logged services, replaying logged responses unless a transport is given."""
    services = read_input(spark, data_dir, "feature_pages")
    return load_features(
        dataset,
        services,
        transport or RecordedPages(repartition_small_scan(services)),
        Warehouse(spark, output_dir),
    )
