"""Test the business rules and CSV output of the three reports."""

import csv
from datetime import date, datetime, timedelta

import pytest

from tests.awkward import SAMPLE_STORE_NAMES
from tests.support import (
    NOW,
    assert_same_rows,
    fact,
    create_df,
    key,
    run_duckdb_query,
    values,
    write_tables,
)
from tillhouse.operators import reports
from tillhouse.plans import publishing
from tillhouse.plans.sql import render_sql
from tillhouse.sources.datasets import Dataset
from tillhouse.sources.folders import Folder
from tillhouse.tables import BATCH_LOG, DIM_STORES, FACT_SALES


def run_daily_sales_report(spark, facts, *columns):
    daily_metrics = reports.compute_all_daily_metrics(
        create_df(spark, FACT_SALES, facts)
    )
    return dict(
        values(
            reports.build_daily_sales_report(daily_metrics, NOW),
            "transaction_date",
            *columns,
        )
    )


def run_top_stores_report(spark, facts, known_stores):
    stores = [
        {"store_token": key(store), "store_name": "Same name"} for store in known_stores
    ]
    input_dfs = create_df(spark, FACT_SALES, facts), create_df(
        spark, DIM_STORES, stores
    )
    return values(reports.build_top_stores_report(*input_dfs, NOW), "rnk", "total")


def test_top_stores_uses_dense_rank_and_keeps_ties(spark):
    totals = [90, 90, 80, 70, 60, 50, 50, 40]
    facts = [fact(store, 1, amount=total) for store, total in enumerate(totals)]
    assert run_top_stores_report(spark, facts, range(8)) == list(
        zip([1, 1, 2, 3, 4, 5, 5], totals[:7], strict=True)
    )


def test_unknown_stores_count_in_daily_report_but_are_not_ranked(spark):
    facts = [fact(1, 1, amount="5"), fact(2, 1, amount="100")]
    assert run_daily_sales_report(spark, facts, "total_sales") == {
        date(2025, 11, 1): 105
    }
    assert run_top_stores_report(spark, facts, [1]) == [(1, 5)]


def test_month_to_date_includes_days_before_report_window(spark):
    facts = [
        fact(1, day, datetime(2025, 10, 1) + timedelta(days=day)) for day in range(45)
    ]
    mtd_sales = run_daily_sales_report(spark, facts, "mtd_sales_accumulated")
    assert len(mtd_sales) == 40 and min(mtd_sales) == date(2025, 10, 6)
    assert [mtd_sales[date(2025, *day)] for day in [(10, 6), (11, 1), (11, 14)]] == [
        6,
        1,
        14,
    ]


def test_month_to_date_separates_years_and_null_dates(spark):
    facts = [fact(1, 1, "2024-11-01"), fact(1, 2, "2025-11-02"), fact(1, 3, None)]
    assert list(
        run_daily_sales_report(spark, facts, "mtd_sales_accumulated").values()
    ) == [1, 1, 1]


def test_csv_round_trip_preserves_store_names_and_order(spark, tmp_path):
    stores = [
        {"store_token": key(n), "store_name": name}
        for n, name in enumerate(SAMPLE_STORE_NAMES)
    ]
    facts = [fact(store, 1) for store in range(len(SAMPLE_STORE_NAMES))]
    write_tables(tmp_path, {DIM_STORES: stores, FACT_SALES: facts, BATCH_LOG: []})
    output_dir = Folder(spark, tmp_path / "out")
    published_reports, _ = publishing.publish_reports(
        Dataset(spark, tmp_path), output_dir, NOW
    )

    with open(
        tmp_path / "out/output_3_top_stores.csv", newline="", encoding="utf-8"
    ) as file:
        assert [row["store_name"] for row in csv.DictReader(file)] == [
            n or "" for n in SAMPLE_STORE_NAMES
        ]
    result_df = publishing.union_published_reports(published_reports).filter("rnk = 1")
    assert "" in SAMPLE_STORE_NAMES
    assert sorted(values(result_df, "row_no", "store_name")) == list(
        enumerate(SAMPLE_STORE_NAMES, 1)
    )


def test_multi_partition_reports_are_read_back_exactly(spark, awkward_dir, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    exported_df = publishing.export_reports(spark, awkward_dir)
    assert_same_rows(
        exported_df, run_duckdb_query(awkward_dir, render_sql("export_reports"))
    )


def test_failed_report_keeps_previous_file_and_does_not_block_others(spark, tmp_path):
    write_tables(tmp_path, {FACT_SALES: [fact(1, 1)], BATCH_LOG: []})
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    for name in [
        *(f"{report.name}.csv" for report in publishing.REPORTS),
        "unrelated.txt",
    ]:
        (output_dir / name).write_text("previous")

    with pytest.raises(publishing.PublishError) as exc_info:
        publishing.export_reports(spark, tmp_path, output_dir)

    assert list(exc_info.value.failures) == ["output_3_top_stores"]
    assert {
        path.name: path.read_text() == "previous" for path in output_dir.iterdir()
    } == {
        "output_1_batches.csv": False,
        "output_2_daily_sales.csv": False,
        "output_3_top_stores.csv": True,
        "unrelated.txt": True,
    }
