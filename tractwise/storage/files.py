"""Whole-file access to a shared folder from inside tasks."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem, FileType

_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)
# Hadoop connector schemes and what Arrow calls the same stores.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def read_url(url: str) -> bytes:
    """The content of a file, given its address from a listing or an absolute path that every node has."""
    return _read(*FileSystem.from_uri(url))


class FileStore:
    """The files under one fully qualified folder. The object can be sent to executors."""

    def __init__(self, root: str):
        location = _LOCATION_PATTERN.fullmatch(root.rstrip("/"))
        if location is None:
            raise ValueError(f"Not a fully qualified folder: {root!r}")
        scheme = _ARROW_SCHEMES.get(location["scheme"], location["scheme"])
        self.root = location[0]
        self._root_url = (
            f"{scheme}://{location['authority'] or ''}{quote(location['path'])}"
        )
        self._connection = None

    def url(self, relative_path: str) -> str:
        return f"{self._root_url}/{quote(relative_path)}"

    def read(self, relative_path: str) -> bytes:
        file_system, base = self._connect()
        return _read(file_system, f"{base}/{relative_path}")

    def write(self, relative_path: str, content: bytes) -> None:
        """Store a file whole or not at all, so a retried task can repeat the call.

        The bytes go to a sibling folder first, where no listing of this one can see them.
        """
        if {"", ".", ".."} & set(relative_path.split("/")):
            raise ValueError(f"Not a path inside the folder: {relative_path!r}")
        file_system, base = self._connect()
        partial = f"{base}.partial/{uuid.uuid4().hex}"
        target = f"{base}/{relative_path}"
        for path in (partial, target):
            file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(partial, compression=None) as stream:
            stream.write(content)
        file_system.move(partial, target)

    def entries(
        self, relative_folder: str
    ) -> Iterator[tuple[str, bool, int | None, datetime | None]]:
        """``(relative_path, is_folder, size_bytes, modified_at)`` for each direct child of a folder."""
        file_system, base = self._connect()
        selector = FileSelector(
            f"{base}/{relative_folder}".rstrip("/"), allow_not_found=True
        )
        for entry in file_system.get_file_info(selector):
            relative_path = posixpath.join(relative_folder, entry.base_name)
            yield relative_path, entry.type == FileType.Directory, entry.size, entry.mtime

    def _connect(self) -> tuple[FileSystem, str]:
        if self._connection is None:
            self._connection = FileSystem.from_uri(self._root_url)
        return self._connection


def _read(file_system: FileSystem, path: str) -> bytes:
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()
