"""Parquet tables with atomic, idempotent writes.

Spark's overwrite mode deletes existing data before writing, and its append mode duplicates the rows of a
replayed batch. Each write therefore goes to its own subfolder, ``<version>-<attempt>-<kind>``, and is committed
only once Spark has written its ``_SUCCESS`` marker. Rewriting a version supersedes the previous
attempt, which makes it safe to replay a streaming batch under its batch id. A bucketed write has one
partition folder per bucket, which supersedes earlier folders for the same bucket.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractwise.storage.folders import glob_paths

FULL = "full"
APPENDED = "appended"
CHANGES = "changes"
BUCKETS = "buckets"


class UnmergedChangesError(ValueError):
    """Raised when a table with pending upserts is read without its merge function."""


class Write(NamedTuple):
    version: int
    attempt: int
    kind: str

    @classmethod
    def from_folder(cls, folder: str) -> "Write":
        version, attempt, kind = folder.split("-")
        return cls(int(version), int(attempt), kind)

    @property
    def folder(self) -> str:
        return f"{self.version:08d}-{self.attempt}-{self.kind}"


class Table:
    """A versioned table that supports overwrites and appends from a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None

    def exists(self, before: int | None = None) -> bool:
        return bool(self._live_writes(before))

    def next_version(self) -> int:
        return max((write.version + 1 for write in self._live_writes()), default=0)

    def folders(self) -> list[str]:
        """Return the folders that make up the current snapshot."""
        return self._folders(self._live_writes())

    def superseded_folders(self) -> list[str]:
        """Return folders safe to delete: neither the current snapshot nor a replay of the last write needs them."""
        last_version = self.next_version() - 1
        retained = {
            folder.partition("/bucket=")[0]
            for folder in self.folders()
            + self._folders(self._live_writes(last_version))
        }
        candidates = (
            f"{self.path}/{write.folder}"
            for write in sorted(self._attempts("*-*-*"))
            if write.version < last_version
        )
        return [folder for folder in candidates if folder not in retained]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        writes = self._live_writes(before)
        df = self._scan(writes)
        return self._apply_changes(df) if writes[-1].kind == CHANGES else df

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._write(df, FULL, version)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        return self._write(df, APPENDED, version)

    def _apply_changes(self, df: DataFrame) -> DataFrame:
        raise UnmergedChangesError(
            f"{self.path} has changes that are not merged yet; open it with its merge rule."
        )

    def _write(self, df: DataFrame, kind: str, version: int | None) -> DataFrame:
        if version is None:
            version = self.next_version()
        last_attempt = max(
            (write.attempt for write in self._attempts(f"{version:08d}-*")), default=0
        )
        write = Write(version, last_attempt + 1, kind)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/{write.folder}",
            partitionBy="bucket" if kind == BUCKETS else None,
        )
        self._schema = df.drop("bucket").schema if kind == BUCKETS else df.schema
        return self._read_folders(
            self._folders([write]) or [f"{self.path}/{write.folder}"]
        )

    def _scan(self, writes: list[Write]) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._read_folders(self._folders(writes))

    def _read_folders(self, folders: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(*folders)

    def _folders(self, writes: list[Write]) -> list[str]:
        unbucketed = [
            f"{self.path}/{write.folder}" for write in writes if write.kind != BUCKETS
        ]
        return (
            unbucketed
            if len(unbucketed) == len(writes)
            else unbucketed + list(self._buckets(writes).values())
        )

    def _buckets(self, writes: list[Write]) -> dict[str, str]:
        """Map each bucket to its latest folder among the given writes."""
        live_folders = {write.folder for write in writes}
        paths = sorted(glob_paths(self.spark, f"{self.path}/*-{BUCKETS}/bucket=*"))
        partitions = (
            (path.parent.name, path.name)
            for path in paths
            if path.parent.name in live_folders
        )
        return {
            bucket.removeprefix("bucket="): f"{self.path}/{folder}/{bucket}"
            for folder, bucket in partitions
        }

    def _live_writes(self, before: int | None = None) -> list[Write]:
        """Return the latest committed attempt of each version, starting from the last full write."""
        markers = glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        committed = sorted(Write.from_folder(marker.parent.name) for marker in markers)
        by_version = {
            write.version: write
            for write in committed
            if before is None or write.version < before
        }
        base_version = max(
            (write.version for write in by_version.values() if write.kind == FULL),
            default=0,
        )
        return [write for write in by_version.values() if write.version >= base_version]

    def _attempts(self, pattern: str) -> list[Write]:
        """Return all write attempts whose folders match ``pattern``, committed or not."""
        return [
            Write.from_folder(path.name)
            for path in glob_paths(self.spark, f"{self.path}/{pattern}")
        ]


class MergedTable(Table):
    """A merge-on-read table that supports upserts.

    ``merge`` reduces any combination of existing and new rows to the current records. An upsert writes only
    its own batch; the table is compacted every ``max_pending`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_pending: int = 16,
    ):
        super().__init__(spark, path)
        self._merge = merge
        self._max_pending = max_pending

    def upsert(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert a batch and return its rows, read back from storage. The batch itself must already be merged."""
        previous_writes = self._live_writes(version)
        written_df = self._write(changes, CHANGES if previous_writes else FULL, version)
        if len(previous_writes) >= self._max_pending:
            self.compact()
        return written_df

    def history(self, before: int | None = None) -> DataFrame:
        """Return the unmerged rows, including superseded ones. Filter to a few keys before merging."""
        return self._scan(self._live_writes(before))

    def compact(self) -> DataFrame:
        """Compact pending changes into a single folder that any Parquet reader can use, and return its rows."""
        last_write = self._live_writes()[-1]
        return (
            self.replace(self.read(), last_write.version)
            if last_write.kind == CHANGES
            else self.read()
        )

    def _apply_changes(self, df: DataFrame) -> DataFrame:
        return self._merge(df)


class LoadLog:
    """A companion table that records the inputs consumed by each write to a target table.

    An entry is written under the target's next version and becomes visible only once that version is committed.
    After a failure between the two writes, the next run rewrites that version, so each input is loaded exactly once.
    """

    def __init__(self, table: Table):
        self._table = table
        self._entries = Table(table.spark, f"{table.path}_log")

    def announce(self, inputs: DataFrame) -> None:
        """Record the inputs of the table's next write."""
        self._entries.append(inputs, self._table.next_version())

    def read(self) -> DataFrame:
        return self._entries.read(before=self._table.next_version())
