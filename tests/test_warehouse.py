"""Check that commits are atomic and merges rewrite only the affected partitions."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    assert_same_rows,
    fact,
    create_df,
    key,
    collect_dicts,
    values,
)
from tillhouse.operators import aggregates, reports
from tillhouse.plans import backlog, loading
from tillhouse.plans.summaries import (
    DAILY_SALES,
    STORE_DAYS,
    TOP_STORES,
    ensure_summaries,
)
from tillhouse.plans.workspace import open_warehouse
from tillhouse.sources.datasets import read_table
from tillhouse.sources.scratch import ScratchFolder, get_checkpoint_dir
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BATCH_LOG, DIM_STORES, FACT_SALES, STORED_TABLES


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house [1]+%")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure):
    if request.param == "shuffled":
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def load_sales(warehouse, *rows):
    incoming_df = create_df(warehouse.spark, FACT_SALES, rows).withColumn(
        "arrival_no", F.lit(1)
    )
    with loading.load(warehouse) as txn:
        loading.apply_sales(txn, incoming_df, ["arrival_no"], NOW)
    return set(warehouse.snapshot().folders_of(FACT_SALES).items())


def assert_summaries_are_current(warehouse):
    facts_df = warehouse.read(FACT_SALES)
    stores_df = warehouse.read(DIM_STORES)
    store_days_df = aggregates.aggregate_by_store_day(facts_df)
    assert_same_rows(warehouse.read(STORE_DAYS), collect_dicts(store_days_df))
    assert_same_rows(
        warehouse.read(DAILY_SALES),
        collect_dicts(reports.compute_all_daily_metrics(facts_df)),
    )
    assert_same_rows(
        warehouse.read(TOP_STORES),
        collect_dicts(reports.rank_daily_top_stores(store_days_df, stores_df)),
    )


def test_new_warehouse_has_empty_tables_with_expected_schemas(warehouse):
    for table in STORED_TABLES:
        assert dict(warehouse.read(table).dtypes) == table.columns
        assert warehouse.read(table).isEmpty()


def test_failed_write_rolls_back_all_tables(spark, warehouse):
    load_sales(warehouse, fact(1, 1))
    failing_df = create_df(spark, FACT_SALES, [fact(1, 2)]).repartition(2)
    failing_df = failing_df.withColumn(
        "user_role", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"), warehouse.change() as txn:
        txn.append(BATCH_LOG, create_df(spark, BATCH_LOG, [{"file_name": "sales.csv"}]))
        assert txn.read(BATCH_LOG).count() == 1
        assert warehouse.read(BATCH_LOG).isEmpty()
        txn.replace(FACT_SALES, failing_df)
    assert warehouse.read(BATCH_LOG).isEmpty()
    assert values(warehouse.read(FACT_SALES), "transaction_id") == [(key(1),)]


def test_snapshot_is_isolated_from_later_loads(warehouse):
    load_sales(warehouse, fact(1, 1, amount="1"))
    snapshot = warehouse.snapshot()
    load_sales(warehouse, fact(1, 1, amount="2"))
    assert values(snapshot.read(FACT_SALES), "amount") == [(1,)]
    assert values(warehouse.read(FACT_SALES), "amount") == [(2,)]


def test_warehouse_can_be_moved(spark, tmp_path):
    load_sales(Warehouse(spark, tmp_path / "here"), fact(1, 1))
    (tmp_path / "here").rename(tmp_path / "there")
    assert Warehouse(spark, tmp_path / "there").read(FACT_SALES).count() == 1


def test_concurrent_writer_cannot_overwrite_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as stale_txn:
        stale_txn.replace(FACT_SALES, create_df(spark, FACT_SALES, [fact(1, 1)]))
        load_sales(warehouse, fact(2, 2))
    assert values(warehouse.read(FACT_SALES), "store_token") == [(key(2),)]


@pytest.mark.usefixtures("either_join")
def test_upsert_rewrites_only_affected_partitions(warehouse):
    dates = [None, *(date(2025, 11, day) for day in (1, 2, 3))]
    partitions_v1 = load_sales(
        warehouse, *(fact(1, n, batch_date=dates[n % 4]) for n in range(8))
    )
    assert set(dict(partitions_v1)) == {
        "none",
        "2025-11-01",
        "2025-11-02",
        "2025-11-03",
    }

    partitions_v2 = load_sales(warehouse, fact(1, 1, amount="9", batch_date=dates[3]))
    assert set(dict(partitions_v1 ^ partitions_v2)) == {"2025-11-01"}
    partitions_v3 = load_sales(
        warehouse, fact(1, 4, amount="7"), fact(1, 8, batch_date=dates[2])
    )
    assert set(dict(partitions_v2 ^ partitions_v3)) == {"none", "2025-11-02"}
    assert values(
        warehouse.read(FACT_SALES), "transaction_id", "amount", "batch_date"
    ) == [
        *((key(n), {1: 9, 4: 7}.get(n, 1), dates[n % 4]) for n in range(8)),
        (key(8), 1, dates[2]),
    ]


@pytest.mark.usefixtures("either_join")
def test_summaries_stay_current_after_edge_case_loads(
    spark, configure, awkward_dir, tmp_path
):
    configure({"spark.sql.files.maxRecordsPerFile": 100})
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.change() as txn:
        txn.replace(FACT_SALES, read_table(spark, awkward_dir, FACT_SALES))
    ensure_summaries(warehouse, DAILY_SALES, TOP_STORES)
    for job in (
        backlog.upsert_stores,
        backlog.upsert_sales,
        backlog.back_out_deliveries,
    ):
        job(spark, awkward_dir, tmp_path)
        assert_summaries_are_current(warehouse)


@pytest.mark.usefixtures("either_join")
def test_small_corrections_update_summaries_incrementally(spark, configure, warehouse):
    configure({"spark.sql.files.maxRecordsPerFile": 1})
    same_day_sales = [
        fact(store, 9, "2025-11-04", amount=store) for store in range(1, 7)
    ]
    with warehouse.change() as txn:
        stores = [{"store_token": key(store)} for store in range(1, 7)]
        txn.replace(DIM_STORES, create_df(spark, DIM_STORES, stores))
    null_time = fact(1, 3, None)
    null_amount = fact(1, 2, "2025-11-03", None)
    load_sales(
        warehouse,
        fact(1, 1, "2025-11-01", "5"),
        null_time,
        null_amount,
        *same_day_sales
    )
    ensure_summaries(warehouse, DAILY_SALES, TOP_STORES)
    initial_partitions = set(warehouse.snapshot().folders_of(STORE_DAYS).items())

    # Two dates lose all their sales; on another, the top store drops out and the sixth moves up.
    redated_sales = fact(1, 1, "2025-11-02", "7"), fact(1, 3, "2025-11-02", "1")
    load_sales(warehouse, *redated_sales, fact(6, 9, "2025-11-04", "0"))

    assert initial_partitions & set(warehouse.snapshot().folders_of(STORE_DAYS).items())
    assert_summaries_are_current(warehouse)
    columns = ("transaction_date", "total_sales", "mtd_sales_accumulated")
    assert values(warehouse.read(DAILY_SALES), *columns) == [
        (date(2025, 11, 2), 8, 8),
        (date(2025, 11, 3), None, 8),
        (date(2025, 11, 4), 15, 23),
    ]


def test_warehouse_initializes_from_export_once_without_copying(
    spark, awkward_dir, tmp_path
):
    warehouse = open_warehouse(spark, awkward_dir, tmp_path, FACT_SALES)
    exported_count = warehouse.read(FACT_SALES).count()
    assert not (tmp_path / "data").exists()
    load_sales(warehouse, fact(999, 1))
    assert (
        open_warehouse(spark, awkward_dir, tmp_path, FACT_SALES).snapshot().version == 2
    )
    assert read_table(spark, tmp_path, FACT_SALES).count() == exported_count + 1
    assert read_table(spark, awkward_dir, FACT_SALES).count() == exported_count


def test_partitioned_export_preserves_partition_column(spark, tmp_path):
    df = create_df(spark, FACT_SALES, [fact(1, 1), fact(1, 2, batch_date=None)])
    df.write.partitionBy("batch_date").parquet(str(tmp_path / "fact_sales.parquet"))
    warehouse = open_warehouse(spark, tmp_path, tmp_path / "warehouse", FACT_SALES)
    assert_same_rows(warehouse.read(FACT_SALES), collect_dicts(df))


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with ScratchFolder(spark) as scratch:
        (file_path,) = scratch.keep(spark.range(3, numPartitions=1)).inputFiles()
        assert get_checkpoint_dir(spark).removeprefix("file:") in file_path
    assert not scratch.exists()
    assert Path(get_checkpoint_dir(spark).removeprefix("file:")).exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
