"""Dense ranking by total, descending. Ties share a rank, and null totals rank first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe

# Totals have cent precision, so a band of this width holds at most 100,000 distinct values.
_BAND_WIDTH = 1000


def filter_latest_dates(df: DataFrame, date_column: str, num_dates: int) -> DataFrame:
    """Return the rows for the latest dates. Expects one row per date; null sorts as latest."""
    return df.orderBy(F.desc_nulls_first(date_column)).limit(num_dates)


def rank_top_n(df: DataFrame, partition_cols: Sequence[str], top_n: int) -> DataFrame:
    """Return the rows with the ``top_n`` highest ``total`` values per group, adding ``rnk``.

    Spark applies the limit in each task before the shuffle, so only the top-N candidates of a
    large group are sent to a single task.
    """
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc_nulls_first("total")
    )
    ranked = df.withColumn("rnk", F.dense_rank().over(rank_window)).filter(
        F.col("rnk") <= top_n
    )
    return ranked.withColumn("rnk", F.col("rnk").cast("bigint"))


def rank_all(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add the dense rank ``rnk`` to every row without sorting a whole group in one task.

    Distinct totals are bucketed into fixed-width bands and ranked within each band. Ranks are
    then offset by the number of distinct totals in higher bands.
    """
    totals = df.select(*partition_cols, "total").distinct()
    banded = totals.withColumn("band", F.floor(F.col("total") / _BAND_WIDTH))
    rank_window = Window.partitionBy(*partition_cols, "band").orderBy(
        F.desc_nulls_first("total")
    )
    offset_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc_nulls_first("band")
    )

    offset = F.sum("count").over(offset_window) - F.col("count")
    band_offsets = (
        banded.groupBy(*partition_cols, "band").count().withColumn("above", offset)
    )
    local_ranks = banded.withColumn("place", F.row_number().over(rank_window))
    rank_lookup = join_null_safe(
        local_ranks, band_offsets, [*partition_cols, "band"]
    ).select(*partition_cols, "total", (F.col("above") + F.col("place")).alias("rnk"))
    return join_null_safe(df, rank_lookup, [*partition_cols, "total"])
