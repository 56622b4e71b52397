"""Offset-based pagination for map feature services.

Each page's offset depends on the feature count of the previous page. To avoid one Spark job per
page, a transport prefetches pages and the contiguous sequence is selected afterwards.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial, reduce
from typing import ClassVar, Protocol
from urllib.parse import urlencode

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    explode,
    format_string,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from tractwise.functions.arrow import flat_map_rows, apply_scalar_udf
from tractwise.functions.documents import FEATURES_FIELD, with_parsed_json
from tractwise.operators.chains import follow_chains
from tractwise.operators.ranking import first_per_group, latest_per_key, top_per_group
from tractwise.sources.http import (
    RETRY_DELAYS_SECONDS,
    TIMEOUT_SECONDS,
    HttpGet,
    Response,
    http_get,
    with_retries,
)
from tractwise.sources.landing import read_texts, write_texts
from tractwise.storage.files import FileStore
from tractwise.storage.folders import materialize

SERVICE_KEY = ["dataset", "service_url"]
PAGE_SIZE = 2000
# Query parameters that request all features, including every attribute and the geometry.
QUERY_PARAMETERS = {
    "where": "1=1",
    "outFields": "*",
    "returnGeometry": "true",
    "f": "json",
}
# Query parameters that request only the ID field name, and the fallback if the service doesn't return one.
ID_FIELD_PARAMETERS = {"where": "1=0", "returnIdsOnly": "true"}
USUAL_ID_FIELD = "OBJECTID"

_REQUEST_KEY = [*SERVICE_KEY, "result_offset"]
_RESPONSE_SCHEMA = "dataset string, service_url string, result_offset bigint, fetched_at timestamp, attempts int, body string"
_RESPONSE_ORDER = ["fetched_at", "fetch_id"]


class PageTransport(Protocol):
    #: Whether one ``fetch`` returns every available response, so that fetching a missing offset again is pointless.
    exhaustive: ClassVar[bool]

    def fetch(self, cursors: DataFrame) -> DataFrame:
        """Fetch responses for each service's cursor ``(result_offset, page_no, page_length)`` and any later offsets.

        Responses are ``(dataset, service_url, result_offset, fetch_id, fetched_at, attempts, body)`` and must be
        deterministic across reads. If an offset has multiple responses, the latest is used.
        """


@dataclass(frozen=True)
class RecordedPages:
    """Transport that replays responses from a request log."""

    log: DataFrame
    exhaustive: ClassVar[bool] = True

    def fetch(self, cursors: DataFrame) -> DataFrame:
        responses = self.log.join(
            cursors.select(*SERVICE_KEY, col("result_offset").alias("cursor")),
            SERVICE_KEY,
        )
        return (
            responses.where(col("result_offset") >= col("cursor"))
            .drop("cursor")
            .withColumn("attempts", lit(1))
        )


@dataclass(frozen=True)
class RecordedAttempts:
    """Transport that replays retries from a log, using one entry per attempt until an offset returns a valid page."""

    log: DataFrame
    max_attempts: int = len(RETRY_DELAYS_SECONDS)
    exhaustive: ClassVar[bool] = True

    def fetch(self, cursors: DataFrame) -> DataFrame:
        request_key = ["service_url", "result_offset"]
        attempts = top_per_group(
            self.log.drop("dataset"),
            request_key,
            _RESPONSE_ORDER,
            self.max_attempts,
            "attempts",
        )
        pages = (
            with_parsed_json(attempts, "body", FEATURES_FIELD)
            .where(col("document.features").isNotNull())
            .drop("document")
        )
        return materialize(
            first_per_group(pages, request_key, ["attempts"]).join(
                cursors.select(*SERVICE_KEY), "service_url"
            )
        )


@dataclass(frozen=True)
class HttpPages:
    """Transport that fetches over HTTP, prefetching as many pages as a service has returned so far.

    Results are sorted by the service's ID field so that pages can't overlap. ``parameters`` are merged into the
    query and may override ``orderByFields``. Each request is attempted at most once per delay in ``pauses``.
    """

    page_size: int = PAGE_SIZE
    parameters: Mapping[str, str] = field(default_factory=dict)
    timeout: float = TIMEOUT_SECONDS
    connections: int = 32
    get: HttpGet = http_get
    pauses: tuple[float, ...] = RETRY_DELAYS_SECONDS
    exhaustive: ClassVar[bool] = False

    def fetch(self, cursors: DataFrame) -> DataFrame:
        order_by = apply_scalar_udf(self._order, "string", "service_url")
        prefetch_df = materialize(
            cursors.repartition(self.connections).withColumn("order", order_by)
        )
        prefetch_df = prefetch_df.withColumn(
            "ahead", explode(sequence(lit(0), "page_no"))
        )
        requests = prefetch_df.select(
            *SERVICE_KEY,
            col("result_offset") + col("ahead") * col("page_length"),
            "order",
        )
        responses = flat_map_rows(
            requests.repartition(self.connections), self._request, _RESPONSE_SCHEMA
        )
        return materialize(
            responses.withColumn("fetch_id", xxhash64(*_REQUEST_KEY, "fetched_at"))
        )

    def _order(self, service_url: str) -> str:
        if "orderByFields" in self.parameters:
            return self.parameters["orderByFields"]
        query = {**QUERY_PARAMETERS, **self.parameters, **ID_FIELD_PARAMETERS}
        response, _ = self._ask(service_url, query, "objectIdFieldName")
        return str(_get_json_field(response, "objectIdFieldName") or USUAL_ID_FIELD)

    def _request(
        self, dataset: str, service_url: str, offset: int, order_by: str
    ) -> Iterator[tuple]:
        pagination = {
            "orderByFields": order_by,
            "resultRecordCount": self.page_size,
            "resultOffset": offset,
        }
        response, attempts = self._ask(
            service_url,
            {**QUERY_PARAMETERS, **self.parameters, **pagination},
            "features",
        )
        body = (
            response.body.decode(errors="replace")
            if response.http_status == 200
            else None
        )
        yield dataset, service_url, offset, datetime.now(UTC), attempts, body

    def _ask(
        self, service_url: str, query: dict, required_field: str
    ) -> tuple[Response, int]:
        request = partial(self.get, f"{service_url}?{urlencode(query)}", self.timeout)
        return with_retries(
            request,
            lambda response: _get_json_field(response, required_field) is not None,
            self.pauses,
        )


def land_pages(
    services: DataFrame, transport: PageTransport, store: FileStore
) -> DataFrame:
    """Paginate each ``(dataset, service_url)`` from offset 0 and write every page as a gzipped JSON file.

    Returns one row per request: ``page_no``, ``result_offset``, ``fetch_id``, ``n_features``, ``attempts``, the
    file's ``relative_path`` and the ``outcome``, which is ``more``, ``complete`` or ``failed``. A failure stops only
    the affected service. Files are named by service and offset, so a rerun overwrites them.
    """
    zero = lit(0).cast("bigint")
    cursors = services.select(*SERVICE_KEY).distinct()
    cursors = materialize(
        cursors.withColumns(
            {"result_offset": zero, "page_no": zero, "page_length": zero}
        )
    )
    request_batches = []
    while True:
        responses = transport.fetch(cursors)
        requests = materialize(_build_request_sequence(cursors, responses))
        pages = responses.join(
            requests.where(col("relative_path").isNotNull()),
            [*_REQUEST_KEY, "fetch_id"],
        )
        write_texts(pages, store)
        if transport.exhaustive:
            return requests
        request_batches.append(requests.where(col("fetch_id").isNotNull()))
        cursors = _get_pending_cursors(requests)
        if cursors.isEmpty():
            return reduce(DataFrame.union, request_batches)


def read_landed_pages(requests: DataFrame, store: FileStore) -> DataFrame:
    """Read the files written by ``land_pages`` as ``(dataset, service_url, fetch_id, body)``."""
    landed_df = requests.where(col("relative_path").isNotNull()).select(
        *SERVICE_KEY, "fetch_id", "relative_path"
    )
    return read_texts(landed_df, store).drop("relative_path")


def _summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each response's ``n_features`` (null if it is not a valid page) and its ``truncated`` flag."""
    return with_parsed_json(
        responses, "body", f"{FEATURES_FIELD}, exceededTransferLimit: variant"
    ).select(
        *_REQUEST_KEY,
        *_RESPONSE_ORDER,
        "attempts",
        array_size("document.features").alias("n_features"),
        (to_json("document.exceededTransferLimit") == "true").alias("truncated"),
    )


def _build_request_sequence(cursors: DataFrame, responses: DataFrame) -> DataFrame:
    n_features = col("n_features")
    offset = col("result_offset")
    summaries = materialize(
        latest_per_key(_summarize_responses(responses), _REQUEST_KEY, _RESPONSE_ORDER)
    )

    chain_key = struct(*SERVICE_KEY)
    has_more = col("truncated") & (n_features > 0)
    visited_offsets = follow_chains(
        cursors.select(chain_key, offset, "page_no").toDF(
            "chain", "position", "step_no"
        ),
        summaries.where(has_more)
        .select(chain_key, offset, offset + n_features)
        .toDF("chain", "position", "next"),
    )
    visited_offsets = visited_offsets.select("chain.*", "position", "step_no").toDF(
        *_REQUEST_KEY, "page_no"
    )
    file_name = format_string(
        "%s/offset_%012d.json.gz", sha2(to_json(chain_key), 256), offset
    )
    return visited_offsets.join(summaries, _REQUEST_KEY, "left").select(
        *SERVICE_KEY,
        col("page_no").cast("int"),
        "result_offset",
        "fetch_id",
        "n_features",
        "attempts",
        when(n_features.isNull(), "failed")
        .when(has_more, "more")
        .otherwise("complete")
        .alias("outcome"),
        when(n_features.isNotNull(), file_name).alias("relative_path"),
    )


def _get_pending_cursors(requests: DataFrame) -> DataFrame:
    """Return a cursor for each service whose last request has not been fetched yet."""
    cursors = requests.groupBy(*SERVICE_KEY).agg(
        F.max("result_offset").alias("result_offset"),
        F.max("page_no").cast("bigint").alias("page_no"),
        F.max("n_features").alias("page_length"),
        bool_or(col("fetch_id").isNull()).alias("is_open"),
    )
    return cursors.where("is_open").drop("is_open")


def _get_json_field(response: Response, name: str) -> object:
    """Return a field of the JSON response body, or None. Services can also report errors with status 200."""
    try:
        return json.loads(response.body)[name] if response.http_status == 200 else None
    except (ValueError, TypeError, KeyError, RecursionError):
        return None
