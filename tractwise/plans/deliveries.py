"""All-or-nothing ingestion of CSV files from the landing directory.

Each delivery is loaded as one unit per dataset. A single invalid record or undecodable file aborts the load: no rows
are written, and the load log records the error location. Files are tracked by path and loaded only once. Aborted
deliveries are retried on the next run in case they have been fixed.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, when

from tractwise.operators.lookups import KeySet
from tractwise.operators.partitioning import split_into_batches, repartition_small_scan
from tractwise.operators.ranking import latest_per_key
from tractwise.sources.delimited import BAD, GOOD, UNREADABLE, CsvFormat, read_lines
from tractwise.sources.inputs import read_input
from tractwise.sources.landing import (
    extract_delivery_name,
    list_files,
    path_matches,
    read_files,
    write_files,
)
from tractwise.storage.declared import TableDefinition, Field
from tractwise.storage.files import FileStore
from tractwise.storage.folders import materialize
from tractwise.storage.tables import LoadLog, MergedTable, Table
from tractwise.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvDataset:
    """A CSV dataset's path pattern, file format and schema."""

    name: str
    comment: str
    path_pattern: str
    csv_format: CsvFormat
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def record_version(self) -> list[str]:
        """The ordering columns used to select the latest record per key."""
        return [
            "modified_at",
            "relative_path",
            *(name for name in self.columns if name != self.key),
        ]

    @property
    def declaration(self) -> TableDefinition:
        path_field = Field(
            "relative_path", "string", "The landed file that held the record"
        )
        return TableDefinition(
            self.name, self.comment, (path_field, *self.fields), self.key
        )

    def lines(self, files: DataFrame) -> DataFrame:
        return read_lines(
            files.where(path_matches(self.path_pattern)), self.fields, self.csv_format
        )


class CheckedFiles:
    """A dataset's files, parsed once and validated per delivery."""

    def __init__(self, dataset: CsvDataset, files: DataFrame):
        self._lines = materialize(dataset.lines(files)).withColumn(
            "delivery", extract_delivery_name(col("relative_path"))
        )
        self._aborted = KeySet(
            self._lines.where(col("status").isin(BAD, UNREADABLE)).select("delivery")
        )
        if self._aborted:
            logger.warning(
                "Some deliveries of %s have faulty files and are left out.",
                dataset.name,
            )

    def records(self) -> DataFrame:
        """Return ``(relative_path, modified_at, *fields)`` records from deliveries that passed validation."""
        return self._aborted.exclude(self._lines.where(col("status") == GOOD)).drop(
            "delivery", "line_no", "status"
        )

    def report(self) -> DataFrame:
        """Return the ``summarize_file_validation`` output with a ``load_aborts`` flag for each file."""
        summary = summarize_file_validation(self._lines).withColumn(
            "delivery", extract_delivery_name(col("relative_path"))
        )
        return self._aborted.mark(summary, "load_aborts").drop("delivery")


def summarize_file_validation(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return a ``readable`` flag per file, plus ``n_records``, ``n_bad`` and ``first_bad_line`` for readable files.

    ``extra_aggs`` are additional aggregate expressions evaluated over each file's lines.
    """
    status = col("status")
    is_readable = ~bool_or(status == UNREADABLE)
    return lines.groupBy("relative_path").agg(
        is_readable.alias("readable"),
        when(is_readable, count_if(status.isin(GOOD, BAD))).alias("n_records"),
        when(is_readable, count_if(status == BAD)).alias("n_bad"),
        when(is_readable, F.min(when(status == BAD, col("line_no")))).alias(
            "first_bad_line"
        ),
        *extra_aggs,
    )


def is_invalid_file() -> Column:
    """Return a predicate matching files that are unreadable or contain invalid records."""
    return ~col("readable") | (col("n_bad") > 0)


def staged_records(
    spark: SparkSession, data_dir: str, dataset: CsvDataset
) -> DataFrame:
    """Read the records of valid deliveries directly from the landing archive, without loading them into a table."""
    return CheckedFiles(dataset, read_input(spark, data_dir, "staged_files")).records()


def load_folder(
    dataset: CsvDataset, landing: FileStore, warehouse: Warehouse
) -> DataFrame:
    """Append new files from the landing directory to the dataset's table, and return the full table."""
    table = warehouse.declare(dataset.declaration)
    listing = list_files(warehouse.spark, landing).where(
        path_matches(dataset.path_pattern)
    )
    new_files = _filter_unloaded_files(
        listing.select("relative_path", "modified_at"), table
    )
    checked_files = CheckedFiles(dataset, read_files(new_files, landing))
    LoadLog(table).announce(checked_files.report())
    table.append(checked_files.records())
    return table.read()


def load_staged(
    spark: SparkSession, data_dir: str, output_dir: str | None, dataset: CsvDataset
) -> DataFrame:
    """Restore the dataset's files from the archive table to the landing directory, then load them."""
    warehouse = Warehouse(spark, output_dir)
    landing = warehouse.files("landing")
    write_files(
        repartition_small_scan(read_input(spark, data_dir, "staged_files")).where(
            path_matches(dataset.path_pattern)
        ),
        landing,
    )
    return load_folder(dataset, landing, warehouse)


def current_records(
    records: DataFrame, dataset: CsvDataset, counted: bool = False
) -> DataFrame:
    """Return the latest record per key by file modification time, breaking ties by greatest path, then field values.

    If ``counted`` is true, add ``n_files`` and ``n_records``, the number of files and records containing each key.
    """
    count_aggs = (
        {"n_files": count_distinct("relative_path"), "n_records": count("*")}
        if counted
        else {}
    )
    return latest_per_key(
        records.where(col(dataset.key).isNotNull()),
        [dataset.key],
        dataset.record_version,
        **count_aggs,
    )


def current_table(dataset: CsvDataset, warehouse: Warehouse) -> MergedTable:
    """Return the table holding the latest record per key. Counts are safe to sum because no file is merged twice."""

    def merge(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df,
            [dataset.key],
            dataset.record_version,
            **{name: F.sum(name) for name in ("n_files", "n_records")},
        )

    return warehouse.merged_table(f"{dataset.name}_current", merge)


def merge_deliveries(
    dataset: CsvDataset, files: DataFrame, warehouse: Warehouse, num_batches: int = 1
) -> None:
    """Upsert complete deliveries into the dataset's current table. The merge is idempotent and order-independent."""
    table = current_table(dataset, warehouse)
    checked_files = CheckedFiles(dataset, _filter_unloaded_files(files, table))
    delivery = extract_delivery_name(col("relative_path"))
    reports = split_into_batches(checked_files.report(), delivery, num_batches)
    for report, records in zip(
        reports, split_into_batches(checked_files.records(), delivery, num_batches)
    ):
        LoadLog(table).announce(report)
        table.upsert(current_records(records, dataset, counted=True))


def merge_staged(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dataset: CsvDataset,
    num_batches: int,
) -> DataFrame:
    """Upsert all archived deliveries in batches, then compact and return the current table."""
    warehouse = Warehouse(spark, output_dir)
    merge_deliveries(
        dataset, read_input(spark, data_dir, "staged_files"), warehouse, num_batches
    )
    return current_table(dataset, warehouse).compact()


def _filter_unloaded_files(files: DataFrame, table: Table) -> DataFrame:
    if not table.exists():
        return files
    return files.join(
        LoadLog(table).read().where(~col("load_aborts")), "relative_path", "left_anti"
    )
