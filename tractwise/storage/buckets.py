"""Hash-bucketed tables, where an incremental update rewrites only the affected buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64

from tractwise.storage.tables import BUCKETS, Table

_MIN_BUCKETS = 16


class BucketedTable(Table):
    """A table hash-partitioned by ``bucket_key``. The bucket count is fixed at creation: one per shuffle partition."""

    def __init__(self, table: Table, *bucket_key: Column | str):
        super().__init__(table.spark, table.path)
        self._key = bucket_key
        self._count = max(
            _MIN_BUCKETS, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def touched_by(self, incoming_df: DataFrame, version: int) -> DataFrame:
        """Read the buckets affected by ``incoming_df`` as they were before ``version``.

        If none exist, return an empty DataFrame with the schema of ``incoming_df``.
        """
        existing_buckets = self._buckets(self._live_writes(before=version))
        affected_buckets = (
            incoming_df.select(self._bucket(existing_buckets)).distinct().collect()
            if existing_buckets
            else []
        )
        folders = [
            existing_buckets[name]
            for (name,) in affected_buckets
            if name in existing_buckets
        ]
        return self._read_folders(folders) if folders else incoming_df.limit(0)

    def rewrite(self, df: DataFrame, version: int) -> DataFrame:
        """Overwrite only the buckets that have rows in ``df``, and return those rows read back from storage."""
        existing_buckets = self._buckets(self._live_writes(before=version))
        bucketed_df = df.withColumn("bucket", self._bucket(existing_buckets)).hint(
            "rebalance", "bucket"
        )
        written_df = self._write(bucketed_df, BUCKETS, version)
        # If no bucket exists yet, write an empty file to preserve the schema.
        return written_df if self.folders() else self.replace(written_df, version)

    def _bucket(self, existing_buckets: dict[str, str]) -> Column:
        """Return each row's bucket name, such as ``3of16``."""
        n_buckets = (
            int(next(iter(existing_buckets)).partition("of")[2])
            if existing_buckets
            else self._count
        )
        return concat_ws(
            "of", pmod(xxhash64(*self._key), lit(n_buckets)), lit(n_buckets)
        )
