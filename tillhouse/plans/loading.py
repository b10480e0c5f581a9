"""Load steps shared by file, table and streaming ingestion."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions import clock
from tillhouse.operators.deliveries import build_batch_log_entries
from tillhouse.operators.merge import upsert
from tillhouse.plans.summaries import refresh_summaries
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.tables import BATCH_LOG, DIM_STORES, FACT_SALES, Table


@contextmanager
def load(warehouse: Warehouse) -> Iterator[Transaction]:
    """Open a transaction that commits its writes and the affected summaries atomically."""
    with warehouse.change() as change:
        yield change
        refresh_summaries(change)


def with_updated_at(rows: DataFrame, now: datetime) -> DataFrame:
    return rows.withColumn("updated_at", clock.timestamp_ntz_literal(now))


def with_loaded_at(rows: DataFrame, now: datetime) -> DataFrame:
    return rows.withColumn("loaded_at", clock.timestamp_ntz_literal(now))


def apply_stores(
    change: Transaction, rows: DataFrame, order: Sequence[str], now: datetime
) -> None:
    """Insert new stores and update the names of existing ones. Store groups are never updated."""
    _merge(change, DIM_STORES, with_updated_at(rows, now), order)


def apply_sales(
    change: Transaction,
    rows: DataFrame,
    order: Sequence[str],
    now: datetime,
    is_kept: bool = False,
) -> None:
    """Insert new sales and update existing ones with the last amount and time received.

    Set ``is_kept`` if the rows are already materialized in a scratch table, to avoid a second copy.
    """
    _merge(change, FACT_SALES, with_loaded_at(rows, now), order, is_kept)


def log_files(
    change: Transaction, counts: DataFrame, order: Sequence[str], now: datetime
) -> None:
    """Log the row counts of sales files. The first entry for a file name is never overwritten."""
    _merge(change, BATCH_LOG, build_batch_log_entries(counts, now), order)


def _merge(
    change: Transaction,
    table: Table,
    rows: DataFrame,
    order: Sequence[str],
    is_kept: bool = False,
) -> None:
    source_df = rows.select(*table.columns, *order)
    merge_fn = partial(upsert, table=table, order=order)
    change.merge(table, source_df, merge_fn, lambda df: df.drop(*order), is_kept)
