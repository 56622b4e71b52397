"""Output storage for jobs: tables, landed files and streaming checkpoints."""

import hashlib
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.concurrency import run_concurrently
from tractwise.storage.declared import TableDefinition, DeclaredTable, create_database
from tractwise.storage.files import FileStore
from tractwise.storage.folders import glob_paths, new_folder, qualify
from tractwise.storage.tables import MergedTable, Table, UnmergedChangesError


class Warehouse:
    """Provides access to the data under ``root``, which defaults to a new folder in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = qualify(spark, root or new_folder(spark, "warehouse"))
        self.database = (
            f"tractwise_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._tables = f"{self.root}/tables"

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self._tables}/{name}")

    def replace_all(self, tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Overwrite tables concurrently and return their rows, read back from storage. Each commits independently."""
        return run_concurrently(
            self.spark,
            (partial(self.table(name).replace, df) for name, df in tables.items()),
        )

    def merged_table(
        self, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        return MergedTable(self.spark, f"{self._tables}/{name}", merge)

    def declare(self, definition: TableDefinition) -> DeclaredTable:
        """Create a table with its schema and comments in this warehouse's catalog database if it does not exist."""
        create_database(self.spark, self.database, self._tables)
        return DeclaredTable(
            self.spark, f"{self._tables}/{definition.name}", self.database, definition
        )

    def files(self, name: str) -> FileStore:
        return FileStore(f"{self.root}/files/{name}")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table_names(self) -> list[str]:
        """Return the names of tables with at least one committed write."""
        names = sorted(
            path.name for path in glob_paths(self.spark, f"{self._tables}/*")
        )
        return [name for name in names if self.table(name).exists()]

    def register_views(self) -> None:
        """Register each stored table as a temporary view, skipping tables with unmerged changes."""
        for name in self.table_names():
            with suppress(UnmergedChangesError):
                self.table(name).read().createOrReplaceTempView(name)
