"""Bulk download of URLs into a landing folder."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, substring, when

from tractwise.functions.arrow import (
    flat_map_rows,
    apply_scalar_udf,
    set_default_batch_size,
)
from tractwise.functions.urls import strip_fragment
from tractwise.operators.partitioning import repartition_evenly
from tractwise.sources.http import (
    RETRY_DELAYS_SECONDS,
    TIMEOUT_SECONDS,
    HttpGet,
    Response,
    http_get,
    with_retries,
)
from tractwise.storage.files import FileStore
from tractwise.storage.folders import materialize

MAX_MESSAGE_LENGTH = 200


class DownloadTransport(Protocol):
    def get(self, requests: DataFrame, timeout: float) -> DataFrame:
        """Add ``http_status``, a binary ``body``, ``error_text`` and ``content_type`` for each row's ``address``."""


@dataclass(frozen=True)
class RecordedDownloads:
    """Transport that replays a table of recorded responses."""

    responses: DataFrame

    def get(self, requests: DataFrame, timeout: float) -> DataFrame:
        responses = self.responses.select(
            col("url").alias("address"),
            "http_status",
            col("body").cast("binary"),
            "error_text",
            "content_type",
        )
        return repartition_evenly(requests, "address").join(
            responses, "address", "left"
        )


@dataclass(frozen=True)
class HttpDownloads:
    """HTTP transport with at most ``connections`` concurrent requests. Retries 429 and transient 5xx responses."""

    connections: int = 32
    fetch: HttpGet = http_get
    pauses: tuple[float, ...] = RETRY_DELAYS_SECONDS

    def get(self, requests: DataFrame, timeout: float) -> DataFrame:
        address_index = requests.columns.index("address")

        def fetch_response(*request) -> Iterator[tuple]:
            response, _ = with_retries(
                lambda: self.fetch(request[address_index], timeout),
                _is_non_retryable,
                self.pauses,
            )
            yield *request, *response

        schema = f"{requests.schema.toDDL()}, http_status int, body binary, error_text string, content_type string"
        return flat_map_rows(
            requests.repartition(self.connections, "address"), fetch_response, schema
        )


def download(
    requests: DataFrame,
    transport: DownloadTransport,
    store: FileStore,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Download each row's ``url`` to its ``relative_path``, and add ``size_bytes`` and ``message`` columns.

    A failed download gets an error message and a null size, and does not stop the others. The result is
    materialized, so reading it does not resend any requests.
    """
    responses = transport.get(
        requests.withColumn("address", strip_fragment(col("url"))), timeout
    )
    status = col("http_status")

    def write_body(relative_path: str, body: bytes | None) -> int:
        store.write(relative_path, body or b"")
        return len(body or b"")

    set_default_batch_size(responses.sparkSession)
    size_bytes = apply_scalar_udf(
        write_body, "bigint", when(status < 400, col("relative_path")), "body"
    )
    result_columns = size_bytes.alias("size_bytes"), failure_message().alias("message")
    return materialize(responses.select(*requests.columns, *result_columns))


def failure_message() -> Column:
    """Return the error message for a failed request, or null on success."""
    status = col("http_status")
    message = when(
        status.isNull(), coalesce(nullif("error_text", lit("")), lit("no answer"))
    )
    return substring(
        message.when(status >= 400, concat(lit("HTTP status "), status)),
        1,
        MAX_MESSAGE_LENGTH,
    )


def _is_non_retryable(response: Response) -> bool:
    return response.http_status not in (429, 500, 502, 503, 504)
