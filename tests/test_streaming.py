"""Check that streaming matches a batch load regardless of batching, order, restarts or replays."""

import random
import time
from pathlib import Path

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import NOW, assert_same_rows, run_duckdb_query, write_tables
from tillhouse.plans import publishing
from tillhouse.plans.sql import render_sql
from tillhouse.plans.summaries import DAILY_SALES, TOP_STORES, ensure_summaries
from tillhouse.plans.workspace import open_warehouse
from tillhouse.streaming.deliveries import read_delivery_stream, stream_deliveries
from tillhouse.tables import (
    BATCH_LOG,
    DIM_STORES,
    FACT_SALES,
    RAW_SALES,
    RAW_STORES,
    STORED_TABLES,
)

SECONDS_PER_YEAR = 365 * 24 * 3600


def simulate_crash_before_checkpoint_commit(checkpoint_dir: Path):
    """Delete the latest checkpoint commit to simulate a crash right after the warehouse commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    (checkpoint_dir / "commits" / str(last_batch_id)).unlink()
    (checkpoint_dir / "commits" / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_stream_matches_batch_with_out_of_order_data_restarts_and_replays(
    spark, awkward_dir, tmp_path, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    configure({"spark.sql.files.maxRecordsPerFile": 200})
    warehouse = open_warehouse(
        spark, awkward_dir, tmp_path / "warehouse", *STORED_TABLES
    )
    ensure_summaries(warehouse, DAILY_SALES, TOP_STORES)
    sales, stores = (
        make_edge_case_tables(seed=7)[table] for table in (RAW_SALES, RAW_STORES)
    )
    random.Random(1).shuffle(sales)
    # Stores arrive after all their sales, and every delivery is split across micro-batches.
    batches = [
        (sales[::3], []),
        (sales[1::3], []),
        (sales[2::3], stores[:9]),
        ([], stores[9:]),
    ]

    for batch_index, batch in enumerate(batches):
        streams = []
        for table, rows in zip((RAW_SALES, RAW_STORES), batch, strict=True):
            landing_dir = tmp_path / table.name / str(batch_index)
            landing_dir.mkdir(parents=True)
            if rows:
                write_tables(landing_dir, {table: rows})
            streams.append(read_delivery_stream(spark, landing_dir.parent, table))
        stream_deliveries(warehouse, *streams, clock=lambda: NOW).awaitTermination()
        if batch_index == 0:
            simulate_crash_before_checkpoint_commit(
                tmp_path / "warehouse/streams/deliveries"
            )

    snapshot = warehouse.snapshot()
    assert list(snapshot.progress.values()) == [len(batches) - 1]
    for actual_df, query_name in [
        (snapshot.read(FACT_SALES), "upsert_sales"),
        (snapshot.read(DIM_STORES), "upsert_stores"),
        (snapshot.read(BATCH_LOG), "append_batch_log"),
        (publishing.current_daily_sales(snapshot, NOW), "daily_sales_after_load"),
        (publishing.current_top_stores(snapshot, NOW), "top_stores_after_load"),
    ]:
        assert_same_rows(
            actual_df, run_duckdb_query(awkward_dir, render_sql(query_name))
        )
