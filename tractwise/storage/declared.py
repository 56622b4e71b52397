"""Tables whose schema, comments and primary key are declared in the Spark catalog."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tractwise.storage.folders import hadoop_path
from tractwise.storage.tables import Table


class Field(NamedTuple):
    name: str
    data_type: str
    comment: str
    max_length: int | None = None


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema and metadata. The primary key is informational and is not enforced on writes."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: str | None = None


class DeclaredTable(Table):
    """An external catalog table that publishes each committed write as one numbered partition."""

    def __init__(
        self, spark: SparkSession, path: str, database: str, definition: TableDefinition
    ):
        super().__init__(spark, path)
        self.catalog_name = f"`{database}`.`{definition.name}`"
        self._fields = definition.fields
        columns_ddl = ", ".join(
            f"`{f.name}` {f.data_type} COMMENT {_quote_sql_string(f.comment)}"
            for f in self._fields
        )
        properties_ddl = (
            f"TBLPROPERTIES ('primary_key' = {_quote_sql_string(definition.key)})"
            if definition.key
            else ""
        )
        file_system, folder = hadoop_path(spark, path)
        file_system.mkdirs(folder)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name} "
            f"({columns_ddl}, write_id int COMMENT 'Which write since the last replacement stored the row') "
            f"USING parquet PARTITIONED BY (write_id) LOCATION {_quote_sql_string(path)} "
            f"COMMENT {_quote_sql_string(definition.comment)} {properties_ddl}"
        )

    def _write(self, df: DataFrame, kind: str, version: int | None) -> DataFrame:
        columns = [
            col(field.name)
            .cast(field.data_type)
            .alias(field.name, metadata={"comment": field.comment})
            for field in self._fields
        ]
        written_df = super()._write(df.select(*columns), kind, version)
        self._publish()
        return written_df

    def _publish(self) -> None:
        """Sync the catalog partitions. Each is repointed atomically, so a crash never leaves the table empty."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.catalog_name}").collect()
        published_ids = {int(row[0].removeprefix("write_id=")) for row in partitions}
        folders = self.folders()
        for write_id, folder in enumerate(folders):
            partition = f"PARTITION (write_id = {write_id})"
            location = f"LOCATION {_quote_sql_string(folder)}"
            if write_id not in published_ids:
                self.spark.sql(
                    f"ALTER TABLE {self.catalog_name} ADD {partition} {location}"
                )
            elif len(folders) <= len(published_ids) or write_id == 0:
                self.spark.sql(
                    f"ALTER TABLE {self.catalog_name} {partition} SET {location}"
                )
        if stale_partitions := ", ".join(
            f"PARTITION (write_id = {write_id})"
            for write_id in published_ids
            if write_id >= len(folders)
        ):
            self.spark.sql(f"ALTER TABLE {self.catalog_name} DROP {stale_partitions}")


def check_key(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if the key column contains duplicates or nulls."""
    violation = (
        df.groupBy(key).count().where((col("count") > 1) | col(key).isNull()).first()
    )
    if violation:
        raise ValueError(
            f"{key} is no key: {violation['count']} rows have the value {violation[key]!r}."
        )


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(location)}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
