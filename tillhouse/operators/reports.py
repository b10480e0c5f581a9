"""The batch, daily sales and top stores reports published by every run."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import clock
from tillhouse.operators import aggregates
from tillhouse.operators.ranking import filter_latest_dates, rank_top_n

# Default report limits: the number of most recent dates, and the number of ranks per day.
REPORT_DATES = 40
TOP_RANKS = 5

DAILY_METRICS = ("active_stores", "total_sales", "avg_sales", "mtd_sales_accumulated")


def with_snapshot_date(df: DataFrame, today: date) -> DataFrame:
    """Prepend a ``snapshot_date`` column containing the run date."""
    return df.select(clock.day(today).alias("snapshot_date"), "*")


def build_batches_report(
    file_log: DataFrame, today: date, num_dates: int = REPORT_DATES
) -> DataFrame:
    """Report processed, valid and ignored row counts for the latest batch dates."""
    return with_snapshot_date(
        filter_latest_dates(
            aggregates.aggregate_by_batch(file_log), "batch_date", num_dates
        ),
        today,
    )


def compute_all_daily_metrics(facts: DataFrame) -> DataFrame:
    """Compute metrics for every date in the facts, including sales from unknown stores."""
    return aggregates.with_daily_metrics(
        aggregates.aggregate_by_day(aggregates.aggregate_by_store_day(facts))
    )


def build_daily_sales_report(
    daily_metrics: DataFrame, today: date, num_dates: int = REPORT_DATES
) -> DataFrame:
    """Report the latest dates from `compute_all_daily_metrics`; MTD includes the omitted dates."""
    report_metrics = daily_metrics.select("transaction_date", *DAILY_METRICS)
    return with_snapshot_date(
        filter_latest_dates(report_metrics, "transaction_date", num_dates), today
    )


def rank_daily_top_stores(
    store_days: DataFrame, stores: DataFrame, top_n: int = TOP_RANKS
) -> DataFrame:
    """Return each day's top known stores by total from `aggregate_by_store_day`, including ties."""
    top_stores = rank_top_n(
        aggregates.join_stores(store_days, stores, "store_name"), ["t_date"], top_n
    )
    return top_stores.select("t_date", "rnk", "total", "store_token", "store_name")


def build_top_stores_report(
    facts: DataFrame, stores: DataFrame, today: date, top_n: int = TOP_RANKS
) -> DataFrame:
    """Report the top stores for every day, using their current names."""
    return with_snapshot_date(
        rank_daily_top_stores(aggregates.aggregate_by_store_day(facts), stores, top_n),
        today,
    )
