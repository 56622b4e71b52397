"""HTTP requests that return errors instead of raising. Transports accept any function matching ``HttpGet``."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from http.client import HTTPException
from typing import NamedTuple
from urllib.parse import quote

TIMEOUT_SECONDS = 30.0
# Delay before each request attempt, including the first.
RETRY_DELAYS_SECONDS = (0.0, 1.0, 4.0)


class Response(NamedTuple):
    http_status: int | None
    body: bytes | None = None
    error_text: str | None = None
    content_type: str | None = None


HttpGet = Callable[[str, float], Response]


def http_get(url: str, timeout: float = TIMEOUT_SECONDS) -> Response:
    """Send a GET request, following redirects."""
    # URLs come from untrusted pages, and urllib would also open local files.
    if not url.lower().startswith(("http://", "https://")):
        return Response(None, error_text="not an HTTP address")
    try:
        with urllib.request.urlopen(
            quote(url, safe="%/:?#[]@!$&'()*+,;="), timeout=timeout
        ) as response:
            return Response(
                response.status,
                response.read(),
                content_type=response.headers.get_content_type(),
            )
    except urllib.error.HTTPError as error:
        return Response(error.code)
    except (OSError, HTTPException, ValueError) as error:
        return Response(None, error_text=f"{type(error).__name__}: {error}")


def with_retries(
    request: Callable[[], Response],
    is_final: Callable[[Response], bool],
    delays: Sequence[float],
) -> tuple[Response, int]:
    """Retry until ``is_final`` is true or attempts are exhausted. Return the last response and the attempt count."""
    for attempts, delay in enumerate(delays, 1):
        time.sleep(delay)
        if is_final(response := request()):
            break
    return response, attempts
