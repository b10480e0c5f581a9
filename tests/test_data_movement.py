"""Test that large loads shuffle full rows only for matching keys, and at most a hash otherwise."""

import random
from contextlib import contextmanager
from datetime import date
from types import SimpleNamespace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    fact,
    key,
    run_duckdb_query,
    values,
    write_tables,
)
from tillhouse.operators import sieve
from tillhouse.plans import backlog
from tillhouse.plans.sql import render_sql
from tillhouse.sources.scratch import materialize
from tillhouse.tables import FACT_SALES

UNTOUCHED_FACT_COUNT = 60_000
# Bytes needed to shuffle just the transaction IDs of the untouched facts once.
UNTOUCHED_ID_BYTES = 36 * UNTOUCHED_FACT_COUNT


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Write the edge-case tables plus many synthetic facts that no delivery references."""
    tables = make_edge_case_tables(seed=7)
    rng = random.Random(5)
    tables[FACT_SALES] += [
        fact(999, rng.getrandbits(128)) for _ in range(UNTOUCHED_FACT_COUNT)
    ]
    return write_tables(tmp_path_factory.mktemp("export"), tables)


@contextmanager
def traffic(spark):
    """Yield shuffle and output metrics for the block's jobs in all threads, populated on exit."""
    sc = spark.sparkContext
    metrics = SimpleNamespace()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()

    def run_marker_stage():
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid4().hex)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(group_id)[0]).stageIds[0]

    first_stage_id = run_marker_stage()
    yield metrics
    stage_ids = filter(tracker.getStageInfo, range(first_stage_id, run_marker_stage()))
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.written_rows = sum(stage.outputRecords() for stage in stages)


@pytest.mark.parametrize(("words", "most_likely"), [(1 << 21, 1_500), (1, 20_000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_likely
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", words)
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS k")
    keys_df = df.filter("id % 20 = 0")
    key_filter = sieve.build_key_filter(keys_df, ["k"], materialize)
    assert key_filter.likely(df).count() <= most_likely
    assert values(
        key_filter.likely(df).union(key_filter.unrelated(df)), "id"
    ) == values(df, "id")
    assert values(key_filter.checked(df, ["id"], "met").filter("met"), "id") == values(
        keys_df, "id"
    )


def test_load_and_rollback_do_not_shuffle_untouched_facts(spark, export):
    with traffic(spark) as metrics:
        result_df = backlog.back_out_deliveries(spark, export)
    assert_same_rows(
        result_df, run_duckdb_query(export, render_sql("back_out_deliveries"))
    )
    assert 0 < metrics.shuffled_bytes < 2 * UNTOUCHED_ID_BYTES


def test_daily_sales_refresh_does_not_shuffle_untouched_facts(spark, export):
    with traffic(spark) as metrics:
        result_df = backlog.refresh_daily_sales(spark, export)
    assert_same_rows(
        result_df, run_duckdb_query(export, render_sql("refresh_daily_sales"))
    )
    assert 0 < metrics.shuffled_bytes < UNTOUCHED_ID_BYTES


def test_upsert_writes_untouched_facts_compactly_without_shuffling_them(
    spark, export, tmp_path
):
    with traffic(spark) as metrics:
        result_df = backlog.upsert_sales(spark, export, tmp_path)
    assert_same_rows(result_df, run_duckdb_query(export, render_sql("upsert_sales")))
    assert 0 < metrics.shuffled_bytes < UNTOUCHED_ID_BYTES
    largest_file = max(
        tmp_path.rglob("*.parquet"), key=lambda path: path.stat().st_size
    )
    assert largest_file.stat().st_size < 24 * pq.read_metadata(largest_file).num_rows
