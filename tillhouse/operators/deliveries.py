"""Audit metrics for deliveries: groups of backlog rows with the same file name and delivery time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import clock
from tillhouse.functions.file_names import SALES, batch_date
from tillhouse.operators import Keep
from tillhouse.operators.merge import earliest, latest
from tillhouse.operators.skew import skew_aware_join
from tillhouse.operators.validation import (
    SALES_RULES,
    is_accepted,
    fails_strict_load,
    validate,
)
from tillhouse.tables import BATCH_LOG, FACT_SALES, SALE_KEY

DELIVERY_KEY = ["file_name", "delivered_at"]

# The batch log plus each row's delivery time, which is null for rows finalised by a batch load.
STREAMING_BATCH_LOG = BATCH_LOG.extended({"delivered_at": "timestamp_ntz"})
_COUNTERS = ("total_rows", "valid_rows", "invalid_rows")


def count_rows_per_delivery(validated: DataFrame) -> DataFrame:
    """Count total and valid rows per delivery. Duplicates and corrections count as valid."""
    return validated.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("total_rows"), F.count_if(is_accepted()).alias("valid_rows")
    )


def build_batch_log_entries(counts: DataFrame, now: datetime) -> DataFrame:
    """Build batch log entries from the row counts of sales files."""
    return counts.withColumns(
        {
            "batch_date": batch_date(F.col("file_name"), now),
            "file_type": F.lit(SALES),
            "processed_at": clock.timestamp_ntz_literal(now),
            "invalid_rows": F.col("total_rows") - F.col("valid_rows"),
        }
    )


def accumulate_log(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge partial delivery counts into `STREAMING_BATCH_LOG`, regardless of arrival order.

    Counts are summed per delivery. Each file name keeps its finalised row or earliest delivery.
    """
    metadata_cols = [name for name in BATCH_LOG.kept if name not in _COUNTERS]
    summed = (
        log.unionByName(entries.select(*STREAMING_BATCH_LOG.columns))
        .groupBy(*DELIVERY_KEY)
        .agg(
            *(F.min(name).alias(name) for name in metadata_cols),
            *(F.sum(name).alias(name) for name in _COUNTERS),
        )
    )
    first_entry = earliest(STREAMING_BATCH_LOG.kept, F.struct("delivered_at")).alias(
        "first"
    )
    return summed.groupBy("file_name").agg(first_entry).select("file_name", "first.*")


def summarize_deliveries(raw_sales: DataFrame, log: DataFrame) -> DataFrame:
    """Count rows and distinct sales per delivery, and flag redelivered file names."""
    # Rejected rows have null keys, so they form one extra group in each delivery.
    sales = validate(raw_sales, SALES_RULES).groupBy(*DELIVERY_KEY, *SALE_KEY).count()
    is_valid = F.col("store_token").isNotNull()
    row_count = F.col("count")
    counts = sales.groupBy(*DELIVERY_KEY).agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(F.when(is_valid, row_count).otherwise(0)).alias("valid_rows"),
        F.sum(F.when(is_valid, 0).otherwise(row_count)).alias("invalid_rows"),
        F.count_if(is_valid).alias("distinct_sales"),
    )
    logged = log.select("file_name", F.lit(True).alias("logged"))
    first_delivered_at = F.min("delivered_at").over(Window.partitionBy("file_name"))
    redelivered = F.col("logged").isNotNull() | (
        F.col("delivered_at") > first_delivered_at
    )
    return (
        counts.join(logged, "file_name", "left")
        .withColumn("redelivered", redelivered)
        .drop("logged")
    )


def diff_redeliveries(raw_sales: DataFrame, materialize: Keep) -> DataFrame:
    """Count added, dropped, changed and unchanged sales between consecutive deliveries of a file.

    Only rows from files delivered more than once are validated and shuffled.
    """
    file_window = Window.partitionBy("file_name").orderBy("delivered_at")
    pairs = (
        raw_sales.select(*DELIVERY_KEY)
        .distinct()
        .select(
            "file_name",
            F.col("delivered_at").alias("newer"),
            F.lag("delivered_at").over(file_window).alias("older"),
        )
        .filter(F.col("older").isNotNull())
    )
    exploded_pairs = materialize(
        pairs.withColumn("delivered_at", F.explode(F.array("older", "newer")))
    )
    validated = validate(
        skew_aware_join(raw_sales, exploded_pairs, DELIVERY_KEY), SALES_RULES
    )

    def get_latest_values(side: str) -> Column:
        is_eligible = is_accepted() & (F.col("delivered_at") == F.col(side))
        return latest(FACT_SALES.replaced, F.when(is_eligible, F.col("arrival_no")))

    # Rejected rows remain as a null group, so pairs with no accepted rows still appear.
    sales = validated.groupBy(*SALE_KEY, *pairs.columns).agg(
        get_latest_values("older").alias("old"), get_latest_values("newer").alias("new")
    )
    old, new = F.col("old"), F.col("new")
    return sales.groupBy(
        "file_name",
        F.col("newer").alias("delivered_at"),
        F.col("older").alias("previous_delivered_at"),
    ).agg(
        F.count_if(old.isNull() & new.isNotNull()).alias("added_sales"),
        F.count_if(old.isNotNull() & new.isNull()).alias("dropped_sales"),
        F.count_if(old != new).alias("changed_sales"),
        F.count_if(old == new).alias("same_sales"),
    )


def check_deliveries_strict(validated: DataFrame) -> DataFrame:
    """Count rows per delivery and add ``first_bad_row``, the first row to fail the whole delivery."""
    failing_arrival_no = F.when(fails_strict_load(), F.col("arrival_no"))
    return validated.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_accepted()).alias("valid_rows"),
        F.min(failing_arrival_no).alias("first_bad_row"),
    )


def count_new_facts(facts: DataFrame, applied: DataFrame) -> DataFrame:
    """Count the sales first inserted by each delivery, as ``new_facts``."""
    first_seen = applied.groupBy(*SALE_KEY).agg(
        earliest(DELIVERY_KEY, F.col("arrival_no")).alias("first")
    )
    inserts = first_seen.join(facts.select(*SALE_KEY), list(SALE_KEY), "left_anti")
    return (
        inserts.select("first.*")
        .groupBy(*DELIVERY_KEY)
        .agg(F.count("*").alias("new_facts"))
    )
