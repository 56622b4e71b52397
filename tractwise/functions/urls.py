"""URL parsing and resolution."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index

# Captures scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL_PATTERN = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def strip_fragment(url: Column) -> Column:
    return substring_index(url, "#", 1)


def last_path_segment(url: Column) -> Column:
    """Return the last path segment without decoding it. Unlike ``parse_url``, this accepts URLs with spaces."""
    return substring_index(regexp_extract(url, _URL_PATTERN, 3), "/", -1)


def resolve_url(base_url: str, link: str) -> str:
    """Resolve ``link`` against ``base_url`` according to RFC 3986, section 5.2.

    ``urllib.parse.urljoin`` also lowercases the scheme and drops empty segments, queries and fragments,
    so its result would no longer match the recorded URL.
    """
    scheme, authority, path, query, fragment = re.match(_URL_PATTERN, link).groups("")
    base_scheme, base_authority, base_path, base_query, _ = re.match(
        _URL_PATTERN, base_url
    ).groups("")
    if scheme or authority:
        return (
            (scheme or base_scheme)
            + authority
            + _remove_dot_segments(path)
            + query
            + fragment
        )
    if not path:
        return (
            base_scheme + base_authority + base_path + (query or base_query) + fragment
        )
    if not path.startswith("/"):
        base_dir = (
            "/"
            if base_authority and not base_path
            else base_path[: base_path.rfind("/") + 1]
        )
        path = base_dir + path
    return base_scheme + base_authority + _remove_dot_segments(path) + query + fragment


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix("/").split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return root + "/".join(resolved_segments)
