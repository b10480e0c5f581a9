"""Tests for the data that table jobs persist, beyond the DataFrames they return."""

import pytest

from tests.support import (
    assert_same_rows,
    fact,
    key,
    run_duckdb_query,
    collect_dicts,
    values,
    write_tables,
)
from tillhouse.plans import analysis, audits, backlog, cleaning
from tillhouse.plans.sql import render_sql
from tillhouse.plans.summaries import DAILY_SALES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BATCH_LOG, DIM_STORES, FACT_SALES


def build_filtered_backlog_sql(condition, job_name):
    """Return a job's SQL with ``raw_sales`` filtered by the given condition."""
    return f"""WITH chosen AS (FROM raw_sales WHERE {condition})
               FROM (WITH raw_sales AS (FROM chosen) FROM ({render_sql(job_name)}))"""


@pytest.mark.parametrize(
    "job",
    [
        backlog.upsert_sales,
        backlog.upsert_stores,
        backlog.append_batch_log,
        analysis.backfill_daily_snapshots,
        analysis.approx_active_stores,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = collect_dicts(job(spark, awkward_dir, tmp_path))
    assert_same_rows(job(spark, awkward_dir, tmp_path), first_run_rows)


@pytest.mark.parametrize(
    ("job", "raw"),
    [
        (cleaning.validate_sales_rows, "raw_sales"),
        (cleaning.validate_store_rows, "raw_stores"),
    ],
)
def test_rejected_rows_are_quarantined_with_raw_values(
    spark, awkward_dir, tmp_path, job, raw
):
    result_df = job(spark, awkward_dir, tmp_path / "out")
    (run_dir,) = (tmp_path / "out").iterdir()
    assert_same_rows(
        job(spark, awkward_dir, tmp_path / "out"), collect_dicts(result_df)
    )
    assert len(list((tmp_path / "out").iterdir())) == 2
    quarantined_df = spark.read.parquet(str(run_dir / "verdict=quarantined")).select(
        "arrival_no", "file_name", "delivered_at", "original.*", "reject_reason"
    )
    rejected_sql = f"""SELECT r.*, reject_reason
                   FROM {raw} r JOIN ({render_sql(job.__name__)}) USING (arrival_no)
                   WHERE reject_reason IS NOT NULL"""
    assert_same_rows(quarantined_df, run_duckdb_query(awkward_dir, rejected_sql))
    accepted_df = spark.read.parquet(str(run_dir / "verdict=accepted"))
    assert_same_rows(
        accepted_df.select(*result_df.columns),
        collect_dicts(result_df.filter("reject_reason IS NULL")),
    )


def test_failed_deliveries_are_not_persisted(spark, awkward_dir, tmp_path):
    outcomes_df = backlog.load_whole_files_or_none(spark, awkward_dir, tmp_path)
    assert set(values(outcomes_df, "outcome")) == {("failed",), ("loaded",)}
    loaded_filter = f"""(file_name, delivered_at) IN (
        SELECT (file_name, delivered_at) FROM ({render_sql("load_whole_files_or_none")})
        WHERE outcome = 'loaded')"""
    for table, job_name in [
        (FACT_SALES, "upsert_sales"),
        (BATCH_LOG, "append_batch_log"),
    ]:
        stored_df = Warehouse(spark, tmp_path).read(table)
        assert_same_rows(
            stored_df,
            run_duckdb_query(
                awkward_dir, build_filtered_backlog_sql(loaded_filter, job_name)
            ),
        )


def test_rollback_matches_load_without_backed_out_deliveries(
    spark, awkward_dir, tmp_path
):
    repairs_df = backlog.back_out_deliveries(spark, awkward_dir, tmp_path)
    assert set(values(repairs_df, "repair_kind")) == {("delete",), ("restore",)}
    date_filter = "delivered_at::DATE NOT BETWEEN '2025-10-20' AND '2025-10-26'"
    stored_df = Warehouse(spark, tmp_path).read(FACT_SALES)
    assert_same_rows(
        stored_df,
        run_duckdb_query(
            awkward_dir, build_filtered_backlog_sql(date_filter, "upsert_sales")
        ),
    )


def test_daily_sales_refresh_matches_full_recompute(spark, awkward_dir, tmp_path):
    backlog.refresh_daily_sales(spark, awkward_dir, tmp_path)
    stored_df = Warehouse(spark, tmp_path).read(DAILY_SALES).drop("priced_count")
    assert_same_rows(
        stored_df, collect_dicts(analysis.daily_sales_history(spark, tmp_path))
    )
    assert backlog.refresh_daily_sales(spark, awkward_dir, tmp_path).isEmpty()


def test_constraint_check_detects_invalid_stored_rows(spark, tmp_path):
    malformed_row = fact(1, 2) | {
        "transaction_id": key(0xAB).upper(),
        "user_role": "r" * 51,
    }
    facts = [fact(1, 1), fact(1, 1), fact(1, 1, amount=None), malformed_row]
    write_tables(tmp_path, {FACT_SALES: facts, DIM_STORES: [{}], BATCH_LOG: []})
    result_df = audits.check_stored_constraints(spark, tmp_path)
    assert values(result_df.filter("violating_rows > 0"), "*") == [
        ("dim_stores", "store_token", 1, 1),
        ("fact_sales", "amount", 4, 1),
        ("fact_sales", "transaction_id", 4, 1),
        ("fact_sales", "unique_key", 4, 2),
        ("fact_sales", "user_role", 4, 1),
    ]
