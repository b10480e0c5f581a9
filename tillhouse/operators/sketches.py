"""Approximate aggregates from fixed-size mergeable sketches: one scan, no shuffle of raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import with_pushdown_barrier
from tillhouse.functions.values import is_missing, normalize_uuid
from tillhouse.operators.aggregates import (
    filter_dated,
    filter_dated_and_priced,
    sale_day,
)
from tillhouse.operators.skew import skew_aware_join

# 2^14 HyperLogLog registers take 16 KB at most and have a standard error of 0.8 percent.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Frequent-item sketches are merged in this many groups to avoid a single-task bottleneck.
_SKETCH_GROUPS = 128


def build_daily_store_sketches(facts: DataFrame) -> DataFrame:
    """Compute the exact ``sale_count`` and a HyperLogLog sketch of active ``stores`` per day."""
    return (
        filter_dated(facts)
        .groupBy(sale_day().alias("t_date"))
        .agg(
            F.count("*").alias("sale_count"),
            F.hll_sketch_agg("store_token", _REGISTER_BITS).alias("stores"),
        )
    )


def estimate_active_stores_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate active stores per day, week, month and year from `build_daily_store_sketches`."""
    period_starts = {"day": F.col("t_date")} | {
        grain: F.trunc("t_date", grain) for grain in ("week", "month", "year")
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(periods)), "sale_count", "stores")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("active_stores"),
        )
    )


def estimate_amount_quantiles(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amounts per store group and month."""
    estimates = F.percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    month = F.trunc(sale_day(), "month").alias("sales_month")
    sales = filter_dated_and_priced(facts).select("store_token", month, "amount")
    return (
        skew_aware_join(
            sales, stores.select("store_token", "store_group"), ["store_token"]
        )
        .groupBy("store_group", "sales_month")
        .agg(
            F.count("*").alias("sale_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitter_stores(
    raw_sales: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find stores that account for at least ``min_share`` of the rows with a valid store token.

    The estimation error is below ``0.1 * min_share`` of those rows, so every qualifying store is
    returned, and no store below ``0.8 * min_share`` is.
    """
    top_k = round(25 / min_share)
    tokens = raw_sales.select(
        with_pushdown_barrier(normalize_uuid(F.col("store_token")).alias("token"))
    )
    frequent_items = F.call_function(
        "approx_top_k", F.col("token"), F.lit(top_k), F.lit(4 * top_k)
    )
    sketches = (
        tokens.filter(F.col("token").isNotNull())
        .groupBy((F.spark_partition_id() % _SKETCH_GROUPS).alias("sketch_no"))
        .agg(F.count("*").alias("rows"), frequent_items.alias("frequent"))
    )
    merged = sketches.agg(
        F.sum("rows").alias("total_rows"),
        F.flatten(F.collect_list("frequent")).alias("frequent"),
    )
    return (
        merged.select("total_rows", F.inline("frequent"))
        .groupBy(F.col("item").alias("store_token"), "total_rows")
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= 0.9 * min_share * F.col("total_rows"))
        .select("store_token", "estimated_rows", "total_rows")
    )


def profile_fields(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Profile each field per delivery date: missing count, max length and estimated cardinality."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(is_missing(F.col(name))).alias("missing_rows"),
            F.coalesce(F.max(F.length(name)), F.lit(0))
            .cast("bigint")
            .alias("max_length"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.when(F.col(name) != "", F.col(name)), _REGISTER_BITS)
            ).alias("distinct_values"),
        )
        for name in fields
    ]
    return (
        raw.groupBy(F.col("delivered_at").cast("date").alias("delivery_date"))
        .agg(F.array(profiles).alias("profiles"))
        .select("delivery_date", F.inline("profiles"))
    )
