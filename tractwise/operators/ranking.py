"""Top-N rows per group. Groups are reduced map-side before the shuffle, so skewed keys add no extra cost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, struct, xxhash64


def top_per_group(
    rows: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).where(col(rank_col) <= limit)

    # Up to this threshold Spark applies the group limit map-side. Above it, salt the keys to mitigate skew.
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(rows, *keys, pmod(xxhash64(*rows.columns), lit(256)))
    return rank_and_limit(rows, *keys)


def first_per_group(
    rows: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    return top_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: list[str], version_cols: list[str], **aggregates: Column
) -> DataFrame:
    """Return the full row with the highest ``version_cols`` for each key, treating nulls as lowest.

    ``aggregates`` are computed over all rows of the key and replace any columns of the same name.
    """
    if not aggregates:
        return first_per_group(rows, keys, [desc(name) for name in version_cols])
    other_cols = [
        name for name in rows.columns if name not in (*keys, *version_cols, *aggregates)
    ]
    latest_record = F.max(struct(*version_cols, *other_cols)).alias("_newest")
    agg_df = rows.groupBy(*keys).agg(
        latest_record, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return agg_df.select(*keys, "_newest.*", *aggregates)
