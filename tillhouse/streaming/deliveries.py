"""Incrementally update tables and report aggregates from delivery streams.

A correction may arrive months after its sale, so there is no watermark, and state is kept in the
warehouse tables instead of a state store that could never evict it. The result matches a batch
load of all rows, regardless of micro-batch boundaries, ordering, interleaving or restarts.
"""

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.file_names import SALES, STORES
from tillhouse.operators.deliveries import (
    STREAMING_BATCH_LOG,
    accumulate_log,
    build_batch_log_entries,
    count_rows_per_delivery,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import (
    as_only_arrivals,
    upsert_unordered,
    with_arrival_columns,
)
from tillhouse.operators.validation import (
    filter_accepted,
    validate_sales,
    validate_stores,
)
from tillhouse.plans import loading
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder, Location, escape_glob
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.queries import NO_FILE_AGE_LIMIT, start_query
from tillhouse.tables import BATCH_LOG, DIM_STORES, FACT_SALES, STORED_TABLES, Table


def read_delivery_stream(
    spark: SparkSession, folder: Location, table: Table, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders in size-limited micro-batches."""
    return (
        spark.readStream.schema(table.schema)
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=max_batch_bytes,
            **NO_FILE_AGE_LIMIT,
        )
        .parquet(escape_glob(Folder(spark, folder).path))
    )


def stream_deliveries(
    warehouse: Warehouse,
    sales: DataFrame | None = None,
    stores: DataFrame | None = None,
    *,
    targets: Collection[Table] = STORED_TABLES,
    name: str = "deliveries",
    trigger_interval: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Start a query that loads streams with the ``raw_sales`` and ``raw_stores`` schemas.

    Each micro-batch updates the ``targets`` fed by the given streams, and any summaries that the
    warehouse maintains, in one commit. The commit records the batch ID, so a micro-batch that
    Spark replays after a restart is skipped.
    """
    streams = {
        kind: df for kind, df in ((SALES, sales), (STORES, stores)) if df is not None
    }
    steps = [
        (kind, step)
        for table, kind, step in _STEPS
        if table in targets and kind in streams
    ]
    if not steps:
        raise ValueError("none of the target tables is fed by the given streams")
    spark = warehouse.spark

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        now = clock()
        dfs_by_kind = {
            kind: batch_df.filter(F.col("kind") == kind).select(*stream.columns)
            for kind, stream in streams.items()
        }
        with loading.load(warehouse) as change:
            if batch_id > change.progress.get(query_id, -1):
                writes = [
                    partial(step, change, dfs_by_kind[kind], now)
                    for kind, step in steps
                ]
                run_concurrently(spark, *writes)
                change.progress[query_id] = batch_id

    tagged_stream = union_by_name(
        stream.withColumn("kind", F.lit(kind)) for kind, stream in streams.items()
    )
    return start_query(tagged_stream, warehouse, name, commit_batch, trigger_interval)


def _merge_sales(change: Transaction, raw: DataFrame, now: datetime) -> None:
    _merge(
        change,
        FACT_SALES,
        loading.with_loaded_at(filter_accepted(validate_sales(raw, now)), now),
    )


def _merge_stores(change: Transaction, raw: DataFrame, now: datetime) -> None:
    _merge(
        change,
        DIM_STORES,
        loading.with_updated_at(filter_accepted(validate_stores(raw)), now),
    )


def _merge(change: Transaction, table: Table, source_df: DataFrame) -> None:
    tracked_table = with_arrival_columns(table)
    change.merge(
        tracked_table,
        source_df,
        partial(upsert_unordered, table=tracked_table),
        as_only_arrivals,
    )


def _merge_batch_log(change: Transaction, raw: DataFrame, now: datetime) -> None:
    entries_df = build_batch_log_entries(
        count_rows_per_delivery(validate_sales(raw, now)), now
    )
    change.merge(STREAMING_BATCH_LOG, entries_df, accumulate_log)


_STEPS = (
    (FACT_SALES, SALES, _merge_sales),
    (BATCH_LOG, SALES, _merge_batch_log),
    (DIM_STORES, STORES, _merge_stores),
)
