"""Detect facts that have valid keys but distort the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import clock, money
from tillhouse.operators import Keep
from tillhouse.operators.aggregates import (
    filter_dated,
    filter_dated_and_priced,
    aggregate_by_store_day,
)
from tillhouse.operators.skew import skew_aware_join


def find_duplicate_id_candidates(facts: DataFrame, materialize: Keep) -> DataFrame:
    """Return a superset of the facts whose transaction id occurs more than once.

    Nearly all ids are unique. Counting by hash filters those out cheaply.
    """
    hashed = facts.withColumn("id_hash", F.xxhash64("transaction_id"))
    duplicates = materialize(
        hashed.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    )
    return skew_aware_join(hashed, duplicates, ["id_hash"], "left_semi").drop("id_hash")


def find_cross_store_transaction_ids(facts: DataFrame, materialize: Keep) -> DataFrame:
    """Find transaction ids shared by several stores; ``is_copy`` marks those with matching content."""
    content = F.struct("receipt_token", "transaction_time", "amount")
    candidates = find_duplicate_id_candidates(facts, materialize)
    id_stats = candidates.groupBy("transaction_id").agg(
        F.count("*").alias("store_count"),
        F.min("store_token").alias("first_store"),
        money.total("amount").alias("total_amount"),
        (F.min(content) == F.max(content)).alias("is_copy"),
    )
    return id_stats.filter("store_count > 1")


def find_repeated_charges(facts: DataFrame, gap_seconds: int = 120) -> DataFrame:
    """Find bursts of equal charges to one receipt, each within ``gap_seconds`` of the previous one.

    Charges in one time bucket of that length always share a burst, so they are pre-aggregated.
    This limits a window to one row per bucket, however often a faulty till repeats a receipt.
    """
    charge_key = ["receipt_token", "store_token", "amount"]
    gap_micros = gap_seconds * 1_000_000
    epoch_micros = clock.to_epoch_micros("transaction_time")
    buckets = (
        filter_dated(facts)
        .filter(F.col("receipt_token").isNotNull() & (F.col("amount") > 0))
        .groupBy(
            *charge_key,
            (epoch_micros - F.pmod(epoch_micros, F.lit(gap_micros))).alias("slot"),
        )
        .agg(
            F.min("transaction_time").alias("first_time"),
            F.max("transaction_time").alias("last_time"),
            F.count("*").alias("charge_count"),
        )
    )
    window = Window.partitionBy(*charge_key).orderBy("slot")
    gap = clock.to_epoch_micros("first_time") - F.lag(
        clock.to_epoch_micros("last_time")
    ).over(window)
    is_only_bucket = (
        F.lag("slot").over(window).isNull() & F.lead("slot").over(window).isNull()
    )
    excess = F.col("amount") * (F.col("charge_count") - 1)
    return (
        buckets.withColumns(
            {"follows_pause": gap > gap_micros, "is_alone": is_only_bucket}
        )
        .filter("charge_count > 1 OR NOT is_alone")
        .withColumn("burst", F.count_if("follows_pause").over(window))
        .groupBy("store_token", "receipt_token", "amount", "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("charge_count").alias("charge_count"),
        )
        .filter("charge_count > 1")
        .withColumn("excess_amount", excess.cast(money.TOTAL_TYPE))
        .drop("burst")
    )


def find_outlier_store_days(
    facts: DataFrame, mad_threshold: int = 10, min_days: int = 10
) -> DataFrame:
    """Find daily totals over ``mad_threshold`` median absolute deviations (MAD) from the store median.

    Medians are robust to the outliers themselves. Stores with fewer than ``min_days``
    selling days, or with a MAD of zero, are skipped.
    """
    store_window = Window.partitionBy("store_token")
    abs_deviation = F.abs(F.col("total") - F.col("median_total"))
    store_days = (
        aggregate_by_store_day(filter_dated_and_priced(facts))
        .withColumn("selling_days", F.count("*").over(store_window))
        .filter(F.col("selling_days") >= min_days)
    )
    store_days = _with_store_median(store_days, "median_total", F.col("total"))
    store_days = _with_store_median(store_days, "median_deviation", abs_deviation)
    mad = F.col("median_deviation")
    return store_days.filter((mad > 0) & (abs_deviation > mad_threshold * mad)).select(
        "store_token",
        "t_date",
        "total",
        "median_total",
        "median_deviation",
        "selling_days",
    )


def _with_store_median(
    store_days: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add each store's lower median by rank; Spark's percentile functions lose decimal precision."""
    store_window = Window.partitionBy("store_token")
    median = F.when(F.col("place") == F.ceil(F.col("selling_days") / 2), value)
    ranked = store_days.withColumn(
        "place", F.row_number().over(store_window.orderBy(value))
    )
    return ranked.withColumn(
        output_col, F.max(median).over(store_window).cast(money.TOTAL_TYPE)
    )
