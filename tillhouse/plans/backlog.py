"""Jobs that merge a backlog into the stored tables or preview the resulting changes."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import deliveries, history, increments, reports
from tillhouse.operators.aggregates import aggregate_by_store_day
from tillhouse.operators.deliveries import DELIVERY_KEY
from tillhouse.operators.joins import diff_tables, filter_by_key_hash
from tillhouse.operators.merge import deduplicate_by_key, upsert
from tillhouse.operators.sieve import build_key_filter
from tillhouse.operators.skew import skew_aware_join
from tillhouse.operators.validation import (
    filter_accepted,
    validate_sales,
    validate_stores,
)
from tillhouse.plans import loading
from tillhouse.plans.summaries import DAILY_SALES, ensure_summaries
from tillhouse.plans.workspace import EXPORT_CLOCK, open_warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.datasets import read_sales_backlog, read_table, read_tables
from tillhouse.sources.folders import Location
from tillhouse.sources.scratch import ScratchFolder, materialize
from tillhouse.tables import (
    BATCH_LOG,
    DIM_STORES,
    FACT_SALES,
    RAW_SALES,
    RAW_STORES,
    SALES_FIELDS,
)

_ARRIVAL_ORDER = ["arrival_no"]


def _read_accepted_sales(spark: SparkSession, tables: Location, now: date) -> DataFrame:
    return filter_accepted(validate_sales(read_sales_backlog(spark, tables), now))


def _read_accepted_stores(spark: SparkSession, tables: Location) -> DataFrame:
    return filter_accepted(validate_stores(read_table(spark, tables, RAW_STORES)))


def _read_affected_facts(spark: SparkSession, tables: Location) -> DataFrame:
    return history.filter_affected_facts(
        *read_tables(spark, tables, FACT_SALES, RAW_SALES)
    )


def deduplicate_sales(
    spark: SparkSession, tables: Location, now: date = EXPORT_CLOCK
) -> DataFrame:
    """Deduplicate the backlog to one row per sale, with a count of its source rows."""
    deduped_df = deduplicate_by_key(
        _read_accepted_sales(spark, tables, now), FACT_SALES, F.col("arrival_no")
    )
    return deduped_df.select(*SALES_FIELDS, "batch_date", "row_count")


def upsert_stores(
    spark: SparkSession,
    tables: Location,
    warehouse: Location | None = None,
    now: datetime = EXPORT_CLOCK,
) -> DataFrame:
    """Upsert the store backlog into the dimension, updating names but never groups."""
    target = open_warehouse(spark, tables, warehouse, DIM_STORES)
    with loading.load(target) as txn:
        loading.apply_stores(
            txn, _read_accepted_stores(spark, tables), _ARRIVAL_ORDER, now
        )
    return target.read(DIM_STORES)


def upsert_sales(
    spark: SparkSession,
    tables: Location,
    warehouse: Location | None = None,
    now: datetime = EXPORT_CLOCK,
) -> DataFrame:
    """Upsert the sales backlog into the fact table, updating only amount and time on a match."""
    target = open_warehouse(spark, tables, warehouse, FACT_SALES)
    with loading.load(target) as txn:
        loading.apply_sales(
            txn, _read_accepted_sales(spark, tables, now), _ARRIVAL_ORDER, now
        )
    return target.read(FACT_SALES)


def append_batch_log(
    spark: SparkSession,
    tables: Location,
    warehouse: Location | None = None,
    now: datetime = EXPORT_CLOCK,
) -> DataFrame:
    """Append the first delivery of each new file name to the batch log."""
    counts_df = deliveries.count_rows_per_delivery(
        validate_sales(read_sales_backlog(spark, tables), now)
    )
    target = open_warehouse(spark, tables, warehouse, BATCH_LOG)
    with loading.load(target) as txn:
        loading.log_files(txn, counts_df, ["delivered_at"], now)
    return target.read(BATCH_LOG)


def load_whole_files_or_none(
    spark: SparkSession,
    tables: Location,
    warehouse: Location | None = None,
    now: datetime = EXPORT_CLOCK,
) -> DataFrame:
    """Load in strict mode, rejecting any delivery with an invalid key or time, or overlong text.

    Fact and batch log rows for the remaining deliveries are committed atomically. Returns each
    delivery's outcome, first invalid row, and counts of loaded rows and inserted facts.
    """
    target = open_warehouse(spark, tables, warehouse, FACT_SALES, BATCH_LOG)
    is_loaded = F.col("first_bad_row").isNull()
    with loading.load(target) as txn:
        validated_df = txn.scratch.keep(
            validate_sales(read_sales_backlog(spark, tables), now)
        )
        status_df = txn.scratch.keep(deliveries.check_deliveries_strict(validated_df))
        accepted_df = skew_aware_join(
            filter_accepted(validated_df),
            status_df.filter(~is_loaded),
            DELIVERY_KEY,
            "left_anti",
        )

        existing_df = history.filter_affected_facts(txn.read(FACT_SALES), validated_df)
        insert_counts_df = deliveries.count_new_facts(existing_df, accepted_df)
        outcomes_df = status_df.join(insert_counts_df, DELIVERY_KEY, "left").select(
            *DELIVERY_KEY,
            F.when(is_loaded, "loaded").otherwise("failed").alias("outcome"),
            "first_bad_row",
            F.when(is_loaded, F.col("valid_rows")).otherwise(0).alias("loaded_rows"),
            F.coalesce("new_facts", F.lit(0)).alias("new_facts"),
        )
        result_df, *_ = run_concurrently(
            spark,
            partial(materialize, outcomes_df),
            partial(loading.apply_sales, txn, accepted_df, _ARRIVAL_ORDER, now),
            partial(
                loading.log_files,
                txn,
                status_df.filter(is_loaded),
                ["delivered_at"],
                now,
            ),
        )
    return result_df


def back_out_deliveries(
    spark: SparkSession,
    tables: Location,
    warehouse: Location | None = None,
    now: datetime = EXPORT_CLOCK,
    first_day: date = date(2025, 10, 20),
    last_day: date = date(2025, 10, 26),
) -> DataFrame:
    """Roll back the deliveries in a date range from the fact table and return the changes.

    ``tables`` must hold the facts from before the backlog was loaded, and ``warehouse`` the
    result of `upsert_sales`, with no later loads. If the warehouse has no facts, it is first
    initialized to that state.
    """
    target = open_warehouse(spark, tables, warehouse)
    with ScratchFolder(spark) as scratch:
        sales_df = scratch.keep(_read_accepted_sales(spark, tables, now))
        if not target.snapshot().folders_of(FACT_SALES):
            open_warehouse(spark, tables, target.root.path, FACT_SALES)
            with loading.load(target) as txn:
                loading.apply_sales(txn, sales_df, _ARRIVAL_ORDER, now, is_kept=True)
        in_rollback_range = history.delivered_between(first_day, last_day)
        key_filter = build_key_filter(
            sales_df.filter(in_rollback_range), FACT_SALES.key, scratch.keep
        )
        facts_df = key_filter.likely(read_table(spark, tables, FACT_SALES))
        rollback_df = materialize(
            history.compute_rollback_changes(
                facts_df, key_filter.likely(sales_df), in_rollback_range
            )
        )
    with loading.load(target) as txn:
        txn.merge(FACT_SALES, rollback_df, history.apply_repairs, is_kept=True)
    return rollback_df


def preview_sales_changes(spark: SparkSession, tables: Location) -> DataFrame:
    """Dry-run `upsert_sales`: list inserts, updates and unchanged sales with old and new values."""
    facts_df = _read_affected_facts(spark, tables)
    return history.preview_changes(facts_df, read_sales_backlog(spark, tables))


def sale_correction_history(spark: SparkSession, tables: Location) -> DataFrame:
    """Return an audit trail of every amount or time overwritten by loading the backlog."""
    facts_df = _read_affected_facts(spark, tables)
    return history.find_corrections(
        facts_df, read_sales_backlog(spark, tables), materialize
    )


def store_name_history(spark: SparkSession, tables: Location) -> DataFrame:
    """Build an SCD Type 2 history of the store names that the dimension overwrites."""
    return history.build_store_name_history(
        *read_tables(spark, tables, DIM_STORES, RAW_STORES), materialize
    )


def ignored_group_changes(spark: SparkSession, tables: Location) -> DataFrame:
    """Return the incoming store group changes that `upsert_stores` ignores."""
    return history.find_ignored_group_changes(
        *read_tables(spark, tables, DIM_STORES, RAW_STORES), materialize
    )


def refresh_daily_sales(
    spark: SparkSession,
    tables: Location,
    warehouse: Location | None = None,
    now: datetime = EXPORT_CLOCK,
) -> DataFrame:
    """Load the sales backlog, refresh the daily summary and return the days that changed."""
    target = open_warehouse(spark, tables, warehouse, FACT_SALES)
    ensure_summaries(target, DAILY_SALES)
    before_df = target.read(DAILY_SALES)
    with loading.load(target) as txn:
        loading.apply_sales(
            txn, _read_accepted_sales(spark, tables, now), _ARRIVAL_ORDER, now
        )
    diff_df = diff_tables(
        before_df, target.read(DAILY_SALES), DAILY_SALES.key, reports.DAILY_METRICS
    )
    return diff_df.select(
        "transaction_date",
        _change_kind("added", "removed", "restated"),
        F.col("old.total_sales").alias("old_total_sales"),
        "new.*",
    )


def refresh_top_stores(
    spark: SparkSession, tables: Location, now: datetime = EXPORT_CLOCK
) -> DataFrame:
    """Return the top stores that enter, leave or change when both backlogs are applied."""
    facts_df, stores_df = read_tables(spark, tables, FACT_SALES, DIM_STORES)
    checkpoint = ScratchFolder(spark).keep
    sales_df = loading.with_loaded_at(_read_accepted_sales(spark, tables, now), now)
    store_updates_df = loading.with_updated_at(
        _read_accepted_stores(spark, tables), now
    )
    input_dfs = (
        sales_df,
        aggregate_by_store_day(facts_df),
        upsert(stores_df, store_updates_df, DIM_STORES, _ARRIVAL_ORDER),
    )
    sales_df, store_days_df, new_stores_df = run_concurrently(
        spark, *(partial(checkpoint, df) for df in input_dfs)
    )

    existing_df = checkpoint(
        filter_by_key_hash(facts_df, sales_df, FACT_SALES.key, "left_semi")
    )
    changes_df = increments.build_signed_changes(
        existing_df, upsert(existing_df, sales_df, FACT_SALES, _ARRIVAL_ORDER)
    )
    deltas_df = checkpoint(increments.compute_store_day_deltas(changes_df))
    new_store_days_df = increments.move_store_days(store_days_df, deltas_df)
    before_df = checkpoint(
        increments.rank_stored_days(store_days_df, stores_df, checkpoint)
    )
    after_df = increments.update_top_stores(
        before_df, new_store_days_df, deltas_df, stores_df, new_stores_df, checkpoint
    )
    column_aliases = {"rnk": "rnk", "total": "total", "store_name": "name"}
    return diff_tables(
        before_df, after_df, ["t_date", "store_token"], list(column_aliases)
    ).select(
        "t_date",
        "store_token",
        _change_kind("entered", "left", "changed"),
        *(
            F.col(side)[column].alias(f"{side}_{alias}")
            for column, alias in column_aliases.items()
            for side in ("old", "new")
        ),
    )


def _change_kind(added_label: str, removed_label: str, updated_label: str) -> Column:
    kind = F.when(F.col("old").isNull(), added_label).when(
        F.col("new").isNull(), removed_label
    )
    return kind.otherwise(updated_label).alias("change_kind")
