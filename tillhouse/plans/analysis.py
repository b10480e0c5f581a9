"""Analytics jobs on the stored sales, beyond the three standard reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import forecast, lateness, segments, sketches, trading
from tillhouse.operators.aggregates import aggregate_by_store_day
from tillhouse.operators.reports import (
    DAILY_METRICS,
    compute_all_daily_metrics,
    rank_daily_top_stores,
)
from tillhouse.plans.summaries import DAILY_SALES
from tillhouse.plans.workspace import open_warehouse
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.folders import Location
from tillhouse.sources.scratch import materialize
from tillhouse.tables import DIM_STORES, FACT_SALES, Table

DAILY_SNAPSHOTS = Table(
    "daily_snapshots",
    {"snapshot_date": "date"}
    | {
        name: DAILY_SALES.columns[name] for name in ("transaction_date", *DAILY_METRICS)
    },
    key=("snapshot_date", "transaction_date"),
)
STORE_SKETCHES = Table(
    "store_sketches",
    {"t_date": "date", "sale_count": "bigint", "stores": "binary"},
    key=("t_date",),
)


def join_sales_stores(spark: SparkSession, tables: Location) -> DataFrame:
    """Return the sales of known stores, enriched with each store's current name and group."""
    return trading.enrich_sales_with_stores(
        *read_tables(spark, tables, FACT_SALES, DIM_STORES)
    )


def daily_sales_history(spark: SparkSession, tables: Location) -> DataFrame:
    """Return the daily report metrics for all sales dates, not just the latest 40."""
    metrics_df = compute_all_daily_metrics(read_table(spark, tables, FACT_SALES))
    return metrics_df.select("transaction_date", *DAILY_METRICS)


def store_daily_ranks(spark: SparkSession, tables: Location) -> DataFrame:
    """Rank all known stores per day, including each store's rank on the previous day."""
    return trading.rank_stores_by_day(
        *read_tables(spark, tables, FACT_SALES, DIM_STORES)
    )


def store_month_to_date(spark: SparkSession, tables: Location) -> DataFrame:
    """Compare each store's month-to-date sales with the same period of the previous month."""
    return trading.compute_store_mtd_sales(read_table(spark, tables, FACT_SALES))


def group_monthly_totals(spark: SparkSession, tables: Location) -> DataFrame:
    """Aggregate sales by store group and month, with subtotals for each and a grand total."""
    return trading.aggregate_group_months(
        *read_tables(spark, tables, FACT_SALES, DIM_STORES)
    )


def top_stores_per_group(spark: SparkSession, tables: Location) -> DataFrame:
    """Return the stores with the five highest totals per group and month, including ties."""
    return trading.rank_top_stores_by_group(
        *read_tables(spark, tables, FACT_SALES, DIM_STORES)
    )


def top_five_streaks(spark: SparkSession, tables: Location) -> DataFrame:
    """Find each store's streaks of consecutive days in the daily top five."""
    facts_df, stores_df = read_tables(spark, tables, FACT_SALES, DIM_STORES)
    return trading.find_top_store_streaks(
        rank_daily_top_stores(aggregate_by_store_day(facts_df), stores_df)
    )


def rolling_active_stores(spark: SparkSession, tables: Location) -> DataFrame:
    """Return exact active store counts over 1-day, 7-day, 40-day and month-to-date windows."""
    return trading.count_trailing_active_stores(read_table(spark, tables, FACT_SALES))


def store_role_totals(spark: SparkSession, tables: Location) -> DataFrame:
    """Aggregate sales and refunds by store and operator role."""
    return trading.aggregate_sales_by_role(read_table(spark, tables, FACT_SALES))


def hourly_sales_profile(spark: SparkSession, tables: Location) -> DataFrame:
    """Aggregate sales by store group, weekday and hour, and identify the peak hours."""
    return trading.aggregate_hourly_sales(
        *read_tables(spark, tables, FACT_SALES, DIM_STORES)
    )


def backfill_daily_snapshots(
    spark: SparkSession, tables: Location, warehouse: Location | None = None
) -> DataFrame:
    """Backfill the daily report as of every past batch date, overwriting existing snapshots."""
    contributions_df = lateness.compute_batch_contributions(
        read_table(spark, tables, FACT_SALES)
    )
    target = open_warehouse(spark, tables, warehouse)
    with target.change() as txn:
        txn.replace(
            DAILY_SNAPSHOTS,
            lateness.reconstruct_daily_reports(txn.scratch.keep(contributions_df)),
        )
    return target.read(DAILY_SNAPSHOTS)


def approx_active_stores(
    spark: SparkSession, tables: Location, warehouse: Location | None = None
) -> DataFrame:
    """Store one small sketch per day and estimate active stores per period from the sketches."""
    sketches_df = sketches.build_daily_store_sketches(
        read_table(spark, tables, FACT_SALES)
    )
    target = open_warehouse(spark, tables, warehouse)
    with target.change() as txn:
        txn.replace(STORE_SKETCHES, sketches_df)
    return sketches.estimate_active_stores_by_period(target.read(STORE_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, tables: Location) -> DataFrame:
    """Estimate the median and upper quantiles of sale amounts per store group and month."""
    return sketches.estimate_amount_quantiles(
        *read_tables(spark, tables, FACT_SALES, DIM_STORES)
    )


def segment_stores(spark: SparkSession, tables: Location) -> DataFrame:
    """Cluster stores into five segments by trading hours and ticket size."""
    features_df = segments.store_features(read_table(spark, tables, FACT_SALES))
    return segments.assign_segments(features_df, materialize)


def forecast_store_sales(
    spark: SparkSession, tables: Location, start: date = date(2025, 9, 14)
) -> DataFrame:
    """Return forecast and actual sales per store for the two weeks beginning at ``start``."""
    return forecast.forecast_daily_sales(read_table(spark, tables, FACT_SALES), start)


def estimate_late_sales(
    spark: SparkSession, tables: Location, cut_off: date = date(2025, 8, 29)
) -> DataFrame:
    """Estimate final sale counts, including late arrivals, for the two weeks up to ``cut_off``."""
    facts_df = read_table(spark, tables, FACT_SALES)
    return lateness.estimate_final_sales(facts_df, cut_off, materialize)
