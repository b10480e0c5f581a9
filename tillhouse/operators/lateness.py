"""Measure delivery lag and the effect of late-arriving sales on the reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import clock, money
from tillhouse.operators import Keep
from tillhouse.operators.aggregates import (
    with_daily_metrics,
    filter_dated,
    filter_dated_and_priced,
    sale_day,
)
from tillhouse.operators.reports import DAILY_METRICS, REPORT_DATES

# Number of weeks in the same-weekday baseline.
_BASELINE_WEEKS = 5
# Decimal sums do not depend on row order, so the estimates are deterministic.
_WEIGHT_TYPE = "decimal(24,6)"


def _filter_delivered(facts: DataFrame) -> DataFrame:
    return filter_dated(facts).filter(F.col("batch_date").isNotNull())


def _lag_days() -> Column:
    return F.datediff("batch_date", sale_day()).cast("bigint")


def profile_delivery_lag(facts: DataFrame) -> DataFrame:
    """Compute each store's distribution of delivery lag in days.

    The quantiles are exact. They are computed from a per-store lag histogram, not individual facts.
    """
    lag, count = F.col("lag"), F.col("count")
    store_window = Window.partitionBy("store_token")
    histogram = (
        _filter_delivered(facts)
        .groupBy("store_token", _lag_days().alias("lag"))
        .count()
        .withColumn("so_far", F.sum(count).over(store_window.orderBy(lag)))
        .withColumn("overall", F.sum(count).over(store_window))
    )

    def count_sales(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    def compute_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("overall") * percent, lag))

    return histogram.groupBy("store_token").agg(
        F.sum(count).alias("sale_count"),
        count_sales(lag < 0).alias("early_sales"),
        count_sales(lag == 0).alias("same_day_sales"),
        count_sales(lag.between(1, 7)).alias("within_week_sales"),
        count_sales(lag > 7).alias("later_sales"),
        compute_percentile(50).alias("median_lag"),
        compute_percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
    )


def compute_batch_contributions(facts: DataFrame) -> DataFrame:
    """Compute the sale count, total and newly active stores that each batch adds to each sales day."""
    sales = _filter_delivered(filter_dated_and_priced(facts)).withColumn(
        "transaction_date", sale_day()
    )
    amounts = sales.groupBy("transaction_date", "batch_date").agg(
        F.count("*").alias("priced_count"), money.total("amount").alias("total_sales")
    )
    new_store_counts = (
        sales.groupBy("store_token", "transaction_date")
        .agg(F.min("batch_date").alias("batch_date"))
        .groupBy("transaction_date", "batch_date")
        .agg(F.count("*").alias("active_stores"))
    )
    return amounts.join(new_store_counts, ["transaction_date", "batch_date"], "left")


def reconstruct_daily_reports(
    contributions: DataFrame, max_dates: int = REPORT_DATES
) -> DataFrame:
    """Rebuild the daily report as of each batch date from `compute_batch_contributions` output.

    A day's metrics are valid from one of its batches until the next. They are expanded only into
    snapshots that still include their month, so cost is linear in the number of days, not quadratic.
    Both collected arrays hold at most one entry per calendar day.
    """
    batch_window = Window.partitionBy("transaction_date").orderBy("batch_date")
    versions = contributions.select(
        "transaction_date",
        F.last_day("transaction_date").alias("month_end"),
        F.col("batch_date").alias("since"),
        F.lead("batch_date").over(batch_window).alias("until"),
        F.sum("active_stores").over(batch_window).alias("active_stores"),
        F.sum("priced_count").over(batch_window).alias("priced_count"),
        F.sum("total_sales")
        .over(batch_window)
        .cast(money.TOTAL_TYPE)
        .alias("total_sales"),
    )
    valid_to = F.least("until", "retired")
    snapshot_dates = F.filter(
        "batch_dates",
        lambda day: (day >= F.col("since")) & (valid_to.isNull() | (day < valid_to)),
    )
    snapshots = (
        versions.join(
            _compute_month_expiry_dates(contributions, max_dates), "month_end"
        )
        .withColumn(
            "batch_dates", contributions.agg(F.collect_set("batch_date")).scalar()
        )
        .withColumn("snapshot_date", F.explode(snapshot_dates))
    )
    recency_window = Window.partitionBy("snapshot_date").orderBy(
        F.desc("transaction_date")
    )
    return (
        with_daily_metrics(snapshots, "snapshot_date")
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= max_dates)
        .select("snapshot_date", "transaction_date", *DAILY_METRICS)
    )


def _compute_month_expiry_dates(contributions: DataFrame, max_dates: int) -> DataFrame:
    """Find the batch date on which later days push each month out of the report; null if never."""
    days = contributions.groupBy("transaction_date").agg(
        F.min("batch_date").alias("first_seen")
    )
    calendar = days.agg(
        F.sort_array(F.collect_list(F.struct("first_seen", "transaction_date")))
    )
    later_days = F.filter(
        "calendar", lambda day: day["transaction_date"] > F.col("month_end")
    )
    return (
        contributions.select(F.last_day("transaction_date").alias("month_end"))
        .distinct()
        .withColumn("calendar", calendar.scalar())
        .select(
            "month_end", F.get(later_days, max_dates - 1)["first_seen"].alias("retired")
        )
    )


def estimate_final_sales(
    facts: DataFrame, cutoff: date, materialize: Keep, days: int = 14
) -> DataFrame:
    """Estimate the final sale count for each of the ``days`` days ending at ``cutoff``.

    The lag distribution is fitted on all facts delivered by the cutoff, and no later ones.
    ``final_sales`` counts all facts for the day, so a past cutoff can be used for backtesting.

    Benktander's method blends a day's observed count with a recent same-weekday baseline, weighted
    by completeness, so the latest day gets an estimate even if none of its sales have arrived.
    """
    age = F.col("age")
    lag = F.col("lag")
    count = F.col("count")
    sales = _filter_delivered(facts).select(
        F.datediff(clock.day(cutoff), sale_day()).alias("age"),
        F.greatest(_lag_days(), F.lit(0)).alias("lag"),
    )
    lookback_days = days + 7 * (_BASELINE_WEEKS - 1)
    day_spine = facts.sparkSession.range(lookback_days, numPartitions=1).selectExpr(
        "int(id)", "id", "0"
    )
    histogram = materialize(
        sales.filter(age >= 0).groupBy("age", "lag").count().union(day_spine)
    )

    observed = histogram.filter(lag <= age).withColumn(
        "seen", F.sum(count).over(Window.partitionBy("age"))
    )
    # Cap each day's weight so that a single outlier cannot dominate the fit.
    daily_counts = observed.filter("seen > 0").select("age", "seen").distinct()
    cap = F.lit(3 * (daily_counts.agg(F.median("seen")).first()[0] or 1))
    weight = count * cap / F.greatest("seen", cap)
    weighted = observed.withColumn("weight", weight.cast(_WEIGHT_TYPE))

    weekday_window = (
        Window.partitionBy(age % 7).orderBy("age").rowsBetween(0, _BASELINE_WEEKS - 1)
    )
    effective_days = F.greatest(F.sum("complete").over(weekday_window), F.lit(1))
    baseline = F.sum("weight").over(weekday_window) / effective_days
    missing_share = 1 - F.col("complete")
    return (
        weighted.groupBy("age", "seen")
        .agg(F.sum("weight").alias("weight"))
        .join(materialize(_estimate_completion_factors(weighted)), "age")
        .join(histogram.groupBy("age").agg(F.sum(count).alias("final_sales")), "age")
        .withColumn(
            "outstanding", missing_share * (F.col("seen") + missing_share * baseline)
        )
        .filter(age < days)
        .select(
            F.date_sub(clock.day(cutoff), age).alias("transaction_date"),
            F.col("seen").alias("seen_sales"),
            "final_sales",
            (F.col("seen") + F.col("outstanding")).alias("estimated_sales"),
        )
    )


def _estimate_completion_factors(weighted: DataFrame) -> DataFrame:
    """Estimate the ``complete`` share of a day's sales at each ``age`` by the chain-ladder method.

    A sale contributes exposure to every age from its lag to its day's age. The unpartitioned windows
    run over one row per distinct lag or age, so their size is bounded by the number of days.
    """
    arrivals = weighted.selectExpr(
        "lag AS age", "weight AS arriving", "weight AS evidence"
    )
    exits = weighted.selectExpr("age + 1", "0", "-weight")
    deltas = (
        arrivals.union(exits)
        .groupBy("age")
        .sum("arriving", "evidence")
        .toDF(*arrivals.columns)
    )
    # Floor the exposure: lags reached by only a few very old or misdated sales are unrepresentative.
    min_exposure = F.sum("arriving").over(Window.partitionBy()) / 10
    exposure = F.greatest(
        F.sum("evidence").over(Window.orderBy("age")), min_exposure, F.lit(1)
    )
    later_ages_window = Window.orderBy(F.desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return deltas.withColumn(
        "in_before", 1 - F.col("arriving").cast("double") / exposure
    ).select(
        "age",
        F.coalesce(F.product("in_before").over(later_ages_window), F.lit(1.0)).alias(
            "complete"
        ),
    )
