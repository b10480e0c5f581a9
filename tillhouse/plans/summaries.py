"""Report summary tables, refreshed incrementally so that cost scales with the load, not history.

Enable them for a warehouse with `ensure_summaries`. Every subsequent load refreshes them in the
same commit, so they are always consistent with the fact table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators import aggregates, increments
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.tables import DIM_STORES, FACT_SALES, Table

STORE_DAYS = Table(
    "store_days",
    {
        "store_token": "string",
        "t_date": "date",
        "sale_count": "bigint",
        "priced_count": "bigint",
        "total": "decimal(22,2)",
    },
    key=("store_token", "t_date"),
    partitioned_by="t_date",
)
DAILY_SALES = Table(
    "daily_sales",
    {
        "transaction_date": "date",
        "active_stores": "bigint",
        "priced_count": "bigint",
        "total_sales": "decimal(22,2)",
        "avg_sales": "decimal(16,6)",
        "mtd_sales_accumulated": "decimal(32,2)",
    },
    key=("transaction_date",),
)
TOP_STORES = Table(
    "top_stores",
    {
        "t_date": "date",
        "rnk": "bigint",
        "total": "decimal(22,2)",
        "store_token": "string",
        "store_name": "string",
    },
    key=("t_date", "store_token"),
)


def ensure_summaries(warehouse: Warehouse, *summary_tables: Table) -> None:
    """Build `DAILY_SALES`, `TOP_STORES` or both from the facts, unless they already exist."""
    with warehouse.change() as change:
        for summary in _SUMMARIES:
            if summary.table in (STORE_DAYS, *summary_tables) and not change.has(
                summary.table
            ):
                summary.rebuild(change)


def refresh_summaries(change: Transaction) -> None:
    """Propagate a transaction's fact and store changes to the existing summary tables.

    A summary is fully rebuilt if any of its sources was overwritten rather than merged into.
    """
    for summary in _SUMMARIES:
        changed_sources = {
            source.name
            for source in summary.sources
            if change.folders_of(source) != change.base.folders_of(source)
        }
        if changed_sources and change.has(summary.table):
            (
                summary.refresh
                if changed_sources <= change.merged.keys()
                else summary.rebuild
            )(change)


@dataclass(frozen=True)
class _Summary:
    """A derived table with its sources and its full build and incremental refresh functions."""

    table: Table
    sources: tuple[Table, ...]
    build: Callable[[Transaction], DataFrame]
    refresh: Callable[[Transaction], None]

    def rebuild(self, change: Transaction) -> None:
        change.replace(self.table, self.build(change))


def _build_store_days(change: Transaction) -> DataFrame:
    return aggregates.aggregate_by_store_day(change.read(FACT_SALES))


def _build_daily_sales(change: Transaction) -> DataFrame:
    return aggregates.with_daily_metrics(
        aggregates.aggregate_by_day(change.read(STORE_DAYS))
    )


def _build_top_stores(change: Transaction) -> DataFrame:
    store_days_df = change.read(STORE_DAYS)
    stores_df = change.read(DIM_STORES)
    return increments.rank_stored_days(store_days_df, stores_df, change.scratch.keep)


def _refresh_store_days(change: Transaction) -> None:
    changes_df = increments.build_signed_changes(*change.merged[FACT_SALES.name])
    deltas_df = increments.compute_store_day_deltas(changes_df)
    change.merge(
        STORE_DAYS, deltas_df, increments.move_store_days, increments.open_store_days
    )


def _refresh_daily_sales(change: Transaction) -> None:
    changes_df = increments.build_signed_changes(*change.merged[STORE_DAYS.name])
    change.replace(
        DAILY_SALES,
        increments.update_daily_metrics(change.read(DAILY_SALES), changes_df),
    )


def _refresh_top_stores(change: Transaction) -> None:
    store_days_df = change.read(STORE_DAYS)
    merge_result = change.merged.get(STORE_DAYS.name)
    changes_df = (
        increments.build_signed_changes(*merge_result)
        if merge_result
        else store_days_df.limit(0)
    )
    store_snapshots = change.base.read(DIM_STORES), change.read(DIM_STORES)
    top_stores_df = increments.update_top_stores(
        change.read(TOP_STORES),
        store_days_df,
        changes_df,
        *store_snapshots,
        change.scratch.keep
    )
    change.replace(TOP_STORES, top_stores_df)


_SUMMARIES = (
    _Summary(STORE_DAYS, (FACT_SALES,), _build_store_days, _refresh_store_days),
    _Summary(DAILY_SALES, (STORE_DAYS,), _build_daily_sales, _refresh_daily_sales),
    _Summary(
        TOP_STORES, (STORE_DAYS, DIM_STORES), _build_top_stores, _refresh_top_stores
    ),
)
