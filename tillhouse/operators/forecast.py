"""Forecast each store's daily sales from its level and weekly seasonality.

Daily revenue is modelled as a Poisson number of tickets. The forecast is the median of that
distribution, not its mean, because the median minimises the absolute error: a store that sells
on fewer than half of its Mondays is best forecast to sell nothing on the next one. All stores
are fitted in one aggregation.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import clock, money
from tillhouse.operators.aggregates import (
    filter_dated_and_priced,
    aggregate_by_store_day,
)

# Half-life of the exponential weights used to estimate a store's level.
_HALF_LIFE_DAYS = 21
# This many of a store's busiest days are potential outliers, capped at the next highest count.
_SPIKE_DAYS = 2
# Pseudocount added to each weekday to smooth the seasonality of low-volume stores.
_WEEKDAY_PRIOR = 6
# The median of the compound Poisson total is about this many tickets below its mean.
_MEDIAN_SHIFT = 0.25


def forecast_daily_sales(facts: DataFrame, start: date, horizon: int = 14) -> DataFrame:
    """Forecast ``horizon`` days from ``start`` for every store with earlier sales.

    ``forecast_sales`` uses only facts before ``start``. For comparison, ``actual_sales`` is the
    observed revenue and ``baseline_sales`` that of the same weekday in the week before ``start``.
    """
    offset = F.col("offset")
    history = aggregate_by_store_day(filter_dated_and_priced(facts)).withColumn(
        "offset", F.datediff("t_date", clock.day(start))
    )
    models = _fit(_with_capped_sales(history.filter(offset < horizon)))

    def get_revenue(day_offset: Column) -> Column:
        return F.coalesce(F.try_element_at("recent", day_offset), F.lit(0)).cast(
            money.TOTAL_TYPE
        )

    mean_tickets = F.col("level") * F.get("rhythm", offset % 7)
    median_tickets = F.when(
        mean_tickets > math.log(2), mean_tickets - _MEDIAN_SHIFT
    ).otherwise(0.0)
    return models.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
    ).select(
        "store_token",
        F.date_add(clock.day(start), offset).alias("forecast_date"),
        get_revenue(offset).alias("actual_sales"),
        get_revenue(offset % 7 - 7).alias("baseline_sales"),
        (median_tickets * F.greatest("ticket", F.lit(0.0))).alias("forecast_sales"),
    )


def _with_capped_sales(history: DataFrame) -> DataFrame:
    """Add the training counts: past daily sale counts with each store's spikes capped."""
    past_count = F.when(F.col("offset") < 0, F.col("sale_count")).otherwise(0)
    store_window = (
        Window.partitionBy("store_token")
        .orderBy(past_count.desc())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cap = F.greatest(
        F.nth_value(past_count, _SPIKE_DAYS + 1).over(store_window), F.lit(1)
    )
    return history.withColumn("ordinary_sales", F.least(past_count, cap))


def _fit(history: DataFrame) -> DataFrame:
    """Fit each store's level, weekday factors and ticket size, and collect recent totals by offset."""
    offset = F.col("offset")
    is_past = offset < 0
    sales = F.col("ordinary_sales")

    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    # Decimal weights make the sum independent of row order.
    weight = F.pow(decay, F.greatest(-offset - 1, F.lit(0))).cast("decimal(10,9)")
    days_open = F.greatest(-F.min(offset), F.lit(7))
    level = F.sum(weight * sales) / ((1 - F.pow(decay, days_open)) / (1 - decay))

    weekday_counts = [
        F.sum(F.when(F.pmod(offset, 7) == day, sales).otherwise(0)) for day in range(7)
    ]
    seasonality = [
        (n + _WEEKDAY_PRIOR) / (F.sum(sales) / 7 + _WEEKDAY_PRIOR)
        for n in weekday_counts
    ]
    ticket_size = F.median(
        F.when(is_past, F.col("total").cast("double") / F.col("sale_count"))
    )
    recent_totals = F.collect_list(F.when(offset >= -7, F.struct(offset, "total")))
    models = history.groupBy("store_token").agg(
        level.alias("level"),
        F.array(seasonality).alias("rhythm"),
        ticket_size.alias("ticket"),
        F.map_from_entries(recent_totals).alias("recent"),
    )
    return models.filter(F.col("ticket").isNotNull())
