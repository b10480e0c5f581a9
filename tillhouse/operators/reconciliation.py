"""Reconciliation checks across the warehouse tables and reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import clock, money
from tillhouse.operators.aggregates import (
    filter_dated,
    sale_day,
    aggregate_by_store_day,
)
from tillhouse.operators.ranking import filter_latest_dates, rank_top_n
from tillhouse.operators.reports import REPORT_DATES, TOP_RANKS
from tillhouse.operators.validation import (
    Rule,
    filter_accepted,
    apply_rules,
    validate_stores,
)
from tillhouse.tables import Table


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def find_unknown_stores(
    facts: DataFrame, stores: DataFrame, raw_stores: DataFrame
) -> DataFrame:
    """Find stores with sales but no dimension row, flagging those the backlog will add."""
    store_sales = facts.groupBy("store_token").agg(
        F.count("*").alias("sale_count"),
        money.total("amount").alias("total_amount"),
        F.min("transaction_time").alias("first_sale"),
        F.max("transaction_time").alias("last_sale"),
    )
    pending = (
        filter_accepted(validate_stores(raw_stores)).select("store_token").distinct()
    )
    return (
        store_sales.join(stores, "store_token", "left_anti")
        .join(pending.withColumn("announced", F.lit(True)), "store_token", "left")
        .fillna({"announced": False})
    )


def split_daily_sales(
    facts: DataFrame, stores: DataFrame, top_n: int = TOP_RANKS
) -> DataFrame:
    """Break down daily sales into top stores, other known stores and unknown stores."""
    # The inner join below implies this filter; making it explicit lets both branches share a scan.
    store_days = aggregate_by_store_day(facts.filter(F.col("store_token").isNotNull()))
    known_stores = stores.select("store_token", F.lit(True).alias("known"))
    is_unknown = F.col("known").isNull()
    daily_totals = (
        store_days.join(known_stores, "store_token", "left")
        .groupBy("t_date")
        .agg(
            money.total("total").alias("total_sales"),
            money.total(F.when(is_unknown, F.col("total"))).alias("unknown_sales"),
            F.count_if(is_unknown).alias("unknown_stores"),
        )
    )
    top_store_totals = (
        rank_top_n(store_days.join(known_stores, "store_token"), ["t_date"], top_n)
        .groupBy("t_date")
        .agg(money.total("total").alias("top_sales"), F.count("*").alias("top_stores"))
    )
    total, top, unknown = map(
        money.total_or_zero, ("total_sales", "top_sales", "unknown_sales")
    )
    return (
        daily_totals.unionByName(top_store_totals, allowMissingColumns=True)
        .groupBy("t_date")
        .agg(
            total.alias("total_sales"),
            top.alias("top_sales"),
            (total - top - unknown).cast(money.TOTAL_TYPE).alias("other_sales"),
            unknown.alias("unknown_sales"),
            _sum_or_zero("top_stores"),
            _sum_or_zero("unknown_stores"),
        )
    )


def log_against_facts(file_log: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile row counts in the file log against the fact table, per batch date.

    ``absorbed_rows`` counts valid rows that duplicated or updated an existing sale. A negative
    value means that some facts came from an unlogged file.
    """
    is_consistent = F.col("total_rows") == F.col("valid_rows") + F.col("invalid_rows")
    log_counts = file_log.groupBy("batch_date").agg(
        F.count("*").alias("logged_files"),
        F.sum("valid_rows").alias("logged_valid_rows"),
        (F.count("*") - F.count_if(is_consistent)).alias("inconsistent_files"),
    )
    fact_counts = facts.groupBy("batch_date").agg(F.count("*").alias("fact_rows"))
    combined = (
        log_counts.unionByName(fact_counts, allowMissingColumns=True)
        .groupBy("batch_date")
        .agg(
            _sum_or_zero("logged_files"),
            _sum_or_zero("logged_valid_rows"),
            _sum_or_zero("fact_rows"),
            (_sum_or_zero("logged_valid_rows") - _sum_or_zero("fact_rows")).alias(
                "absorbed_rows"
            ),
            _sum_or_zero("inconsistent_files"),
        )
    )
    status = (
        F.when(F.col("logged_files") == 0, "unlogged")
        .when(F.col("absorbed_rows") < 0, "excess_facts")
        .otherwise("ok")
    )
    return combined.withColumn("status", status)


def count_constraint_violations(
    df: DataFrame, table: Table, rules: Sequence[Rule]
) -> DataFrame:
    """Count stored rows that violate load-time constraints, which Parquet does not enforce.

    A value is a violation if its column's rule would reject or change it. For the unique key,
    every duplicate after the first row counts as a violation.
    """
    string_rules = [rule for rule in rules if table.columns[rule.column] == "string"]
    violations = {
        rule.column: F.col(f"broken_{rule.column}")
        | ~F.col(rule.column).eqNullSafe(F.col(f"clean_{rule.column}"))
        for rule in string_rules
    } | {
        rule.column: F.col(rule.column).isNull()
        for rule in rules
        if rule not in string_rules
    }
    counts_by_key = (
        apply_rules(df, string_rules)
        .groupBy(*table.key)
        .agg(
            F.count("*").alias("rows"),
            *(
                F.count_if(condition).alias(f"bad_{name}")
                for name, condition in violations.items()
            ),
        )
        .withColumn("bad_unique_key", F.col("rows") - 1)
    )
    checks = [
        F.struct(
            F.lit(name).alias("checked"),
            _sum_or_zero("rows").alias("total_rows"),
            _sum_or_zero(f"bad_{name}").alias("violating_rows"),
        )
        for name in ("unique_key", *violations)
    ]
    summary = counts_by_key.agg(F.array(checks).alias("checks"))
    return summary.select(F.lit(table.name).alias("table_name"), F.inline("checks"))


def compute_batch_control_totals(file_log: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute control totals per batch date, for comparison across warehouses or over time."""
    fact_totals = facts.groupBy("batch_date").agg(
        F.count("*").alias("fact_rows"), money.total("amount").alias("total_amount")
    )
    log_totals = file_log.groupBy("batch_date").agg(
        F.count("*").alias("logged_files"),
        F.sum("valid_rows").alias("logged_valid_rows"),
    )
    return (
        fact_totals.unionByName(log_totals, allowMissingColumns=True)
        .groupBy("batch_date")
        .agg(
            _sum_or_zero("fact_rows"),
            money.total_or_zero("total_amount").alias("total_amount"),
            _sum_or_zero("logged_files"),
            _sum_or_zero("logged_valid_rows"),
        )
    )


def find_stores_without_sales(
    facts: DataFrame, stores: DataFrame, today: date, num_dates: int = REPORT_DATES
) -> DataFrame:
    """Find known stores with no sales on the latest ``num_dates`` sale dates in the facts."""
    sales = filter_dated(facts).select("store_token", sale_day().alias("t_date"))
    recent_dates = filter_latest_dates(
        sales.select("t_date").distinct(), "t_date", num_dates
    )
    activity = sales.groupBy("store_token").agg(
        F.count("*").alias("sale_count"), F.max("t_date").alias("last_sale_date")
    )
    last_sale = F.col("last_sale_date")
    return (
        stores.select("store_token", "store_group", "store_name")
        .join(activity, "store_token", "left")
        .filter(
            last_sale.isNull()
            | (last_sale < recent_dates.agg(F.min("t_date")).scalar())
        )
        .fillna({"sale_count": 0})
        .withColumn(
            "silent_days", F.datediff(clock.day(today), last_sale).cast("bigint")
        )
    )
