"""Update aggregates and rankings incrementally, so cost scales with the changes, not the history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.operators import Keep, aggregates
from tillhouse.operators.ranking import rank_top_n
from tillhouse.operators.reports import TOP_RANKS, rank_daily_top_stores
from tillhouse.operators.sieve import build_key_filter
from tillhouse.operators.skew import is_broadcastable

_STORE_TOTAL_COLUMNS = ("store_token", "t_date", "total")
# Number of top totals per day to join to a large dimension first. Does not affect the results.
_CANDIDATE_RANKS = 10 * TOP_RANKS


def build_signed_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union superseded rows (``sign`` -1) with their replacements (``sign`` 1)."""
    return old.withColumn("sign", F.lit(-1)).unionByName(
        new.select(*old.columns, F.lit(1).alias("sign"))
    )


def compute_store_day_deltas(signed_facts: DataFrame) -> DataFrame:
    """Aggregate facts from `build_signed_changes` into non-zero deltas per store and day."""
    sign, amount = F.col("sign"), F.col("amount")
    return (
        signed_facts.groupBy("store_token", aggregates.sale_day().alias("t_date"))
        .agg(
            F.sum(sign).alias("sale_count"),
            F.sum(F.when(amount.isNotNull(), sign).otherwise(0)).alias("priced_count"),
            F.sum(F.when(sign > 0, amount).otherwise(-amount)).alias("total"),
        )
        .filter("sale_count != 0 OR priced_count != 0 OR total != 0")
    )


def move_store_days(days: DataFrame, movements: DataFrame) -> DataFrame:
    """Apply deltas from `compute_store_day_deltas` to the output of `aggregate_by_store_day`."""
    return _apply_deltas(
        days.unionByName(movements), ("store_token", "t_date"), "sale_count", "total"
    )


def open_store_days(movements: DataFrame) -> DataFrame:
    """Like `move_store_days`, for deltas that are the only row for their store and day."""
    total = F.when(F.col("priced_count") > 0, F.col("total").cast(money.TOTAL_TYPE))
    return movements.withColumn("total", total).filter("sale_count > 0")


def update_daily_metrics(metrics: DataFrame, signed_days: DataFrame) -> DataFrame:
    """Update the daily metrics with store-day changes from `build_signed_changes`."""
    deltas = signed_days.selectExpr(
        "t_date AS transaction_date",
        "sign AS active_stores",
        "sign * priced_count AS priced_count",
        "sign * total AS total_sales",
    )
    combined = metrics.select(*deltas.columns).unionByName(deltas)
    totals = _apply_deltas(
        combined, ("transaction_date",), "active_stores", "total_sales"
    )
    return aggregates.with_daily_metrics(totals)


def rank_stored_days(
    days: DataFrame, stores: DataFrame, materialize: Keep
) -> DataFrame:
    """Like `rank_daily_top_stores`, for store-day aggregates that can be scanned twice.

    A dimension too large to broadcast is joined to each date's top totals first. The other totals
    are shuffled only for dates where too few candidates match a known store to fill all ranks.
    """
    if is_broadcastable(stores):
        return rank_daily_top_stores(days, stores)
    candidates = materialize(
        rank_top_n(days.select(*_STORE_TOTAL_COLUMNS), ["t_date"], _CANDIDATE_RANKS)
    )
    ranked = materialize(rank_daily_top_stores(candidates, stores))
    dates_at_limit = candidates.filter(F.col("rnk") == _CANDIDATE_RANKS).select(
        "t_date"
    )
    complete_dates = ranked.filter(F.col("rnk") == TOP_RANKS).select("t_date")
    needs_fallback = _date_filter(dates_at_limit.subtract(complete_dates))
    final_ranks = ranked.filter(~needs_fallback.eqNullSafe(True))
    return final_ranks.union(rank_daily_top_stores(days.filter(needs_fallback), stores))


def update_top_stores(
    previous_ranking: DataFrame,
    days: DataFrame,
    changed_days: DataFrame,
    old_stores: DataFrame,
    stores: DataFrame,
    materialize: Keep,
) -> DataFrame:
    """Update a previous `rank_daily_top_stores` result for the new ``days`` and ``stores``.

    Only dates in ``changed_days`` and dates that may have sales from a newly added store are
    fully reranked. On all other dates, only the store names can change.
    """
    added_stores = stores.join(old_stores, "store_token", "left_anti")
    if is_broadcastable(stores):
        added_store_days = days.join(added_stores, "store_token", "left_semi")
    else:
        added_store_days = build_key_filter(
            added_stores, ["store_token"], materialize
        ).likely(days)
    is_stale = _date_filter(
        changed_days.select("t_date").union(added_store_days.select("t_date"))
    )
    unchanged = previous_ranking.filter(~is_stale.eqNullSafe(True)).select(
        *_STORE_TOTAL_COLUMNS
    )
    return rank_stored_days(
        days.filter(is_stale).select(*_STORE_TOTAL_COLUMNS).union(unchanged),
        stores,
        materialize,
    )


def _apply_deltas(
    df: DataFrame, key: tuple[str, ...], count_col: str, total_col: str
) -> DataFrame:
    """Sum aggregates and their deltas by key, dropping rows whose ``count_col`` falls to zero."""
    priced_count = F.sum("priced_count")
    sums = df.groupBy(*key).agg(
        F.sum(count_col).alias(count_col),
        priced_count.alias("priced_count"),
        F.when(priced_count > 0, money.total(total_col)).alias(total_col),
    )
    return sums.filter(F.col(count_col) > 0)


def _date_filter(dates: DataFrame) -> Column:
    """Collect the distinct dates, a small set, into a literal filter for Parquet predicate pushdown."""
    days = [
        day
        for (day,) in dates.distinct().select(F.col("t_date").cast("string")).collect()
    ]
    literals = ", ".join(f"DATE '{day}'" for day in days if day)
    predicate = F.expr(f"t_date IN ({literals})") if literals else F.lit(False)
    return predicate | F.col("t_date").isNull() if None in days else predicate
