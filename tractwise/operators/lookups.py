"""Lookup joins and key membership filters that tolerate skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tractwise.storage.folders import materialize


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate so that adaptive query execution (AQE) can split skewed partitions.

    AQE splits a partition only if both sides of the join come directly from a shuffle. An aggregate that is
    already partitioned by the join key would skip its shuffle, leaving a hot key in a single task. Joining on
    a struct of the keys forces that extra shuffle of the small side. It also makes the join null-safe.
    """
    lookup_df = agg_df.select(struct(*keys).alias("_key"), *agg_df.drop(*keys).columns)
    return df.join(lookup_df, struct(*keys) == col("_key"), how).drop("_key")


class KeySet:
    """The distinct values of a non-null column, inlined as an IN list when small and materialized otherwise."""

    def __init__(self, keys_df: DataFrame, max_inline_keys: int = 1000):
        (self._column,) = keys_df.columns
        self._listed = [
            row[0] for row in keys_df.distinct().limit(max_inline_keys + 1).collect()
        ]
        self._stored = (
            materialize(keys_df.distinct())
            if len(self._listed) > max_inline_keys
            else None
        )

    def __bool__(self) -> bool:
        return bool(self._listed)

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        if self._stored is None:
            return df.withColumn(output_col, col(self._column).isin(self._listed))
        return df.join(
            self._stored.withColumn(output_col, lit(True)), self._column, "left"
        ).fillna({output_col: False})

    def exclude(self, df: DataFrame) -> DataFrame:
        return self.mark(df, "_listed").where(~col("_listed")).select(*df.columns)
