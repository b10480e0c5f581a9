"""Aggregations used by the reports.

Most build on `aggregate_by_store_day`. Spark partially aggregates by store and day in each task
before the shuffle, so downstream joins and windows see one row per store and day, however skewed
sales are towards a single store.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money


def sale_day() -> Column:
    """Return the transaction date in the till's local time."""
    return F.col("transaction_time").cast("date")


def filter_dated(facts: DataFrame) -> DataFrame:
    """Keep fact rows with a non-null transaction time."""
    return facts.filter(F.col("transaction_time").isNotNull())


def filter_dated_and_priced(facts: DataFrame) -> DataFrame:
    """Keep fact rows with a non-null transaction time and amount."""
    return filter_dated(facts).filter(F.col("amount").isNotNull())


def join_stores(
    store_aggregates: DataFrame, stores: DataFrame, *columns: str
) -> DataFrame:
    """Join store dimension columns to per-store aggregates, dropping rows for unknown stores.

    There is no broadcast hint because the dimension grows with the business, so Spark picks the
    join strategy by size. Individual sales can be heavily skewed by store and are joined with
    `skew.skew_aware_join` instead.
    """
    return store_aggregates.join(stores.select("store_token", *columns), "store_token")


def aggregate_by_batch(ingestion_log: DataFrame) -> DataFrame:
    """Sum the processed, valid and ignored row counts per batch date."""
    return ingestion_log.groupBy("batch_date").agg(
        F.sum("total_rows").alias("total_processed"),
        F.sum("valid_rows").alias("valid_rows"),
        F.sum("invalid_rows").alias("ignored_rows"),
    )


def aggregate_by_store_day(facts: DataFrame) -> DataFrame:
    """Compute ``sale_count``, ``priced_count`` (non-null amounts) and ``total`` per store and day."""
    return facts.groupBy("store_token", sale_day().alias("t_date")).agg(
        F.count("*").alias("sale_count"),
        F.count("amount").alias("priced_count"),
        money.total("amount").alias("total"),
    )


def aggregate_by_day(store_day_totals: DataFrame) -> DataFrame:
    """Roll up `aggregate_by_store_day` to daily ``active_stores``, ``priced_count`` and ``total_sales``."""
    return store_day_totals.groupBy(F.col("t_date").alias("transaction_date")).agg(
        F.count("*").alias("active_stores"),
        F.sum("priced_count").alias("priced_count"),
        money.total("total").alias("total_sales"),
    )


def month_to_date(amount_col: str, date_col: str, *partition_cols: str) -> Column:
    """Return the month-to-date sum of daily totals. Each window partition has at most 31 rows."""
    month_window = Window.partitionBy(
        *partition_cols, F.trunc(date_col, "month")
    ).orderBy(date_col)
    return F.sum(amount_col).over(month_window).cast(money.RUNNING_TOTAL_TYPE)


def with_daily_metrics(daily_totals: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``avg_sales`` and ``mtd_sales_accumulated`` to the output of `aggregate_by_day`."""
    return daily_totals.withColumns(
        {
            "avg_sales": money.mean(F.col("total_sales"), F.col("priced_count")),
            "mtd_sales_accumulated": month_to_date(
                "total_sales", "transaction_date", *partition_cols
            ),
        }
    )
