"""Store and store group sales analytics: the report metrics at other grains.

Facts are pre-aggregated to a few rows per store. A per-store window therefore holds at most one
row per calendar day, and no window spans all the stores of a day or a group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.operators.aggregates import (
    filter_dated,
    filter_dated_and_priced,
    sale_day,
    aggregate_by_store_day,
    join_stores,
)
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ranking import rank_all, rank_top_n
from tillhouse.operators.reports import TOP_RANKS
from tillhouse.operators.skew import skew_aware_join

_TRAILING_DAYS = {"active_stores": 1, "active_7_days": 7, "active_40_days": 40}


def enrich_sales_with_stores(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Enrich sales with the current store group and name, dropping sales from unknown stores."""
    sales = facts.select(
        "store_token", "transaction_id", sale_day().alias("t_date"), "amount"
    )
    return skew_aware_join(
        sales,
        stores.select("store_token", "store_group", "store_name"),
        ["store_token"],
    )


def rank_stores_by_day(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each known store's daily total, rank and previous-day rank."""
    ranked = rank_all(
        join_stores(aggregate_by_store_day(facts), stores, "store_name"), ["t_date"]
    )
    store_window = Window.partitionBy("store_token").orderBy("t_date")
    is_consecutive_day = F.datediff("t_date", F.lag("t_date").over(store_window)) == 1
    previous_rank = F.when(is_consecutive_day, F.lag("rnk").over(store_window))
    return ranked.select(
        "t_date",
        "store_token",
        "store_name",
        "total",
        "rnk",
        previous_rank.alias("previous_rnk"),
    )


def compute_store_mtd_sales(facts: DataFrame) -> DataFrame:
    """Compute each store's month-to-date sales and those at the same day of the previous month."""
    month_no = F.year("t_date") * 12 + F.month("t_date")
    # Allocate 31 slots per month so the same day of the previous month is always at offset -31.
    store_days = aggregate_by_store_day(filter_dated_and_priced(facts)).withColumns(
        {"month_no": month_no, "slot": month_no * 31 + F.dayofmonth("t_date")}
    )

    def compute_running_total(order_col: str, offset: int) -> Column:
        store_window = Window.partitionBy("store_token").orderBy(order_col)
        running_total = F.sum("total").over(
            store_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.coalesce(running_total, F.lit(0))

    current_mtd = compute_running_total("slot", 0) - compute_running_total(
        "month_no", -1
    )
    previous_mtd = compute_running_total("slot", -31) - compute_running_total(
        "month_no", -2
    )
    return store_days.select(
        "store_token",
        F.col("t_date").alias("transaction_date"),
        F.col("total").alias("total_sales"),
        current_mtd.cast(money.RUNNING_TOTAL_TYPE).alias("mtd_sales"),
        previous_mtd.cast(money.RUNNING_TOTAL_TYPE).alias("previous_mtd_sales"),
    )


def _aggregate_store_months(facts: DataFrame) -> DataFrame:
    month = F.trunc(sale_day(), "month").alias("sales_month")
    return (
        filter_dated_and_priced(facts)
        .groupBy("store_token", month)
        .agg(F.count("*").alias("sale_count"), money.total("amount").alias("total"))
    )


def aggregate_group_months(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate by store group and month, with subtotals and grand total labelled by ``grain``."""
    # Counting each store only in its first month makes the distinct count additive across months.
    first_month = F.min("sales_month").over(Window.partitionBy("store_token"))
    store_months = join_stores(
        _aggregate_store_months(facts), stores, "store_group"
    ).withColumn("is_first", F.col("sales_month") == first_month)
    grains = F.lit(["group_month", "group", "month", "all"])
    is_all_months = F.grouping("sales_month") == 1
    totals = store_months.cube("store_group", "sales_month").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.when(is_all_months, F.count_if("is_first"))
        .otherwise(F.count("*"))
        .alias("stores"),
        F.sum("sale_count").alias("sale_count"),
        money.total("total").alias("total_sales"),
    )
    return totals.select(
        "grain",
        "store_group",
        "sales_month",
        F.col("stores").alias("active_stores"),
        "sale_count",
        "total_sales",
        money.mean(F.col("total_sales"), F.col("sale_count")).alias("avg_sales"),
    )


def rank_top_stores_by_group(
    facts: DataFrame, stores: DataFrame, top_n: int = TOP_RANKS
) -> DataFrame:
    """Return the top stores per store group and month, including ties, with the group total."""
    group_cols = ["store_group", "sales_month"]
    store_months = join_stores(
        _aggregate_store_months(facts), stores, "store_group", "store_name"
    )
    group_totals = store_months.groupBy(*group_cols).agg(
        F.sum("total").alias("group_total")
    )
    return join_null_safe(
        rank_top_n(store_months, group_cols, top_n), group_totals, group_cols
    ).select(
        "sales_month",
        "store_token",
        "store_group",
        "store_name",
        "rnk",
        "total",
        "group_total",
    )


def find_top_store_streaks(top_stores: DataFrame) -> DataFrame:
    """Find each store's streaks of consecutive calendar days among the daily top stores."""
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the ID.
    store_window = Window.partitionBy("store_token").orderBy("t_date")
    streak_id = F.unix_date("t_date") - F.row_number().over(store_window)
    return (
        top_stores.filter(F.col("t_date").isNotNull())
        .withColumn("run", streak_id)
        .groupBy("store_token", "run")
        .agg(
            F.min("t_date").alias("start_date"),
            F.max("t_date").alias("end_date"),
            F.count("*").alias("streak_days"),
            F.min("rnk").alias("best_rnk"),
            F.count_if(F.col("rnk") == 1).alias("days_first"),
        )
        .drop("run")
    )


def count_trailing_active_stores(facts: DataFrame) -> DataFrame:
    """Compute exact active store counts for each day, trailing 7 and 40 days, and month to date.

    On any date, a store is counted only through its latest sale date, which remains valid until
    its next one. This turns distinct counts into sums that are pre-aggregated before the explode.
    """
    max_window_days = max(31, *_TRAILING_DAYS.values())
    store_window = Window.partitionBy("store_token").orderBy("t_date")
    span_days = F.least(
        F.datediff(F.lead("t_date").over(store_window), "t_date"),
        F.lit(max_window_days),
    )
    spans = aggregate_by_store_day(filter_dated(facts)).select(
        "t_date", span_days.alias("span")
    )
    counts_by_age = (
        spans.groupBy("t_date", "span")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .withColumn("transaction_date", F.date_add("t_date", "age"))
    )
    periods = {name: F.col("age") < days for name, days in _TRAILING_DAYS.items()}
    periods["active_month_to_date"] = F.col("age") < F.dayofmonth("transaction_date")
    counts = [
        F.sum(F.when(in_period, F.col("count"))).alias(name)
        for name, in_period in periods.items()
    ]
    return (
        counts_by_age.groupBy("transaction_date")
        .agg(*counts)
        .filter("active_stores > 0")
    )


def aggregate_sales_by_role(facts: DataFrame) -> DataFrame:
    """Aggregate sales and refunds by store and user role, with each role's share of sale count."""
    amount = F.col("amount")
    totals = facts.groupBy("store_token", "user_role").agg(
        F.count("*").alias("sale_count"),
        money.total_or_zero(F.when(amount > 0, amount)).alias("gross_sales"),
        F.count_if(amount < 0).alias("refund_count"),
        money.total_or_zero(F.when(amount < 0, amount)).alias("refund_total"),
    )
    store_sale_count = F.sum("sale_count").over(Window.partitionBy("store_token"))
    return totals.withColumn("role_share", F.col("sale_count") / store_sale_count)


def aggregate_hourly_sales(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales by store group, weekday (Monday = 1) and hour, flagging daily peak hours."""
    weekday = (F.weekday(sale_day()) + 1).cast("bigint").alias("weekday_no")
    hour = F.hour("transaction_time").cast("bigint").alias("hour_no")
    store_hours = (
        filter_dated_and_priced(facts)
        .groupBy("store_token", weekday, hour)
        .agg(F.count("*").alias("sale_count"), money.total("amount").alias("total"))
    )
    group_hours = (
        join_stores(store_hours, stores, "store_group")
        .groupBy("store_group", "weekday_no", "hour_no")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            money.total("total").alias("total_sales"),
            F.count("*").alias("active_stores"),
        )
    )
    peak_sale_count = F.max("sale_count").over(
        Window.partitionBy("store_group", "weekday_no")
    )
    return group_hours.withColumn("is_peak", F.col("sale_count") == peak_sale_count)
