"""Audit jobs that check the stored tables for missing, duplicate and invalid data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import anomalies, lateness, linking, reconciliation
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.validation import SALES_RULES, STORE_RULES
from tillhouse.plans.workspace import EXPORT_CLOCK
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.folders import Location
from tillhouse.sources.scratch import ScratchFolder, materialize
from tillhouse.tables import BATCH_LOG, DIM_STORES, FACT_SALES, RAW_STORES


def check_stored_constraints(spark: SparkSession, tables: Location) -> DataFrame:
    """Count duplicate keys, malformed UUIDs, overlong strings and missing values per table."""
    rules = {DIM_STORES: STORE_RULES, FACT_SALES: SALES_RULES, BATCH_LOG: ()}
    return union_by_name(
        reconciliation.count_constraint_violations(df, table, rules[table])
        for table, df in zip(rules, read_tables(spark, tables, *rules), strict=True)
    )


def unknown_store_sales(spark: SparkSession, tables: Location) -> DataFrame:
    """Find stores with sales but no dimension row, and flag those present in the backlog."""
    input_dfs = read_tables(spark, tables, FACT_SALES, DIM_STORES, RAW_STORES)
    return reconciliation.find_unknown_stores(*input_dfs)


def reconcile_report_totals(spark: SparkSession, tables: Location) -> DataFrame:
    """Reconcile the daily and top stores reports: daily sales by top, other and unknown stores."""
    return reconciliation.split_daily_sales(
        *read_tables(spark, tables, FACT_SALES, DIM_STORES)
    )


def reconcile_log_with_facts(spark: SparkSession, tables: Location) -> DataFrame:
    """Reconcile the batch log with the fact table for each batch date."""
    return reconciliation.log_against_facts(
        *read_tables(spark, tables, BATCH_LOG, FACT_SALES)
    )


def silent_stores(
    spark: SparkSession, tables: Location, now: date = EXPORT_CLOCK
) -> DataFrame:
    """Find known stores with no sales on the latest 40 sales dates (closures or broken feeds)."""
    facts_df, stores_df = read_tables(spark, tables, FACT_SALES, DIM_STORES)
    return reconciliation.find_stores_without_sales(facts_df, stores_df, now)


def late_arrival_profile(spark: SparkSession, tables: Location) -> DataFrame:
    """Profile the delivery lag of each store's sales, in days."""
    return lateness.profile_delivery_lag(read_table(spark, tables, FACT_SALES))


def shared_transaction_ids(spark: SparkSession, tables: Location) -> DataFrame:
    """Find transaction IDs shared by multiple stores, which the reports count more than once."""
    return anomalies.find_cross_store_transaction_ids(
        read_table(spark, tables, FACT_SALES), materialize
    )


def double_charged_receipts(spark: SparkSession, tables: Location) -> DataFrame:
    """Find receipts charged again under a new transaction ID within two minutes."""
    return anomalies.find_repeated_charges(read_table(spark, tables, FACT_SALES))


def unusual_store_days(spark: SparkSession, tables: Location) -> DataFrame:
    """Find outliers in each store's daily totals, such as those caused by a mistyped amount."""
    return anomalies.find_outlier_store_days(read_table(spark, tables, FACT_SALES))


def link_store_tokens(spark: SparkSession, tables: Location) -> DataFrame:
    """Cluster store tokens that share transactions to find stores registered more than once."""
    return linking.cluster_store_tokens(
        read_table(spark, tables, FACT_SALES), ScratchFolder(spark).keep
    )
