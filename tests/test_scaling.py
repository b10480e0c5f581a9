"""Test the physical plan properties that jobs need to scale on a large cluster."""

import inspect
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.awkward import make_edge_case_tables
from tests.support import (
    NOW,
    assert_same_rows,
    fact,
    run_duckdb_query,
    collect_dicts,
    values,
    write_tables,
)
from tillhouse.cli import JOBS
from tillhouse.operators import history, reports
from tillhouse.operators.sequences import build_version_history
from tillhouse.operators.skew import skew_aware_join
from tillhouse.operators.validation import filter_accepted, validate_sales
from tillhouse.plans.sql import render_sql
from tillhouse.sources.datasets import read_tables
from tillhouse.sources.scratch import materialize
from tillhouse.tables import DIM_STORES, FACT_SALES, RAW_SALES, SALE_KEY

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if not {"warehouse", "output"} & set(inspect.signature(job).parameters)
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df):
    partition_sizes = Counter(
        values(df.withColumn("task", F.spark_partition_id()), "task")
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_udfs_cross_joins_forced_broadcasts_or_global_windows(
    spark, data_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, data_dir / "sf0.001"))
    assert not re.search("Python|Pandas|CartesianProduct|Broadcast", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    )


def test_top_stores_reads_three_columns_and_prunes_before_the_ranking_shuffle(
    spark, data_dir
):
    facts_df, stores_df = read_tables(
        spark, data_dir / "sf0.001", FACT_SALES, DIM_STORES
    )
    plan = get_physical_plan(reports.build_top_stores_report(facts_df, stores_df, NOW))
    assert (
        "struct<store_token:string,transaction_time:timestamp_ntz,amount:decimal(12,2)>"
        in plan
    )
    assert re.search(r"(?s)WindowGroupLimit[^\n]*Partial.*Join.*partial_sum", plan)


def test_filters_and_joins_do_not_repeat_parsing(spark, data_dir):
    facts_df, raw_df = read_tables(spark, data_dir / "sf0.001", FACT_SALES, RAW_SALES)
    validated_df = validate_sales(raw_df, NOW)
    joined_df = filter_accepted(validated_df).join(
        facts_df.select(*SALE_KEY), list(SALE_KEY)
    )
    assert (
        get_physical_plan(joined_df).count("RLIKE")
        == get_physical_plan(validated_df).count("RLIKE")
        > 0
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_distributes_hot_keys_and_matches_plain_join(
    spark, configure, how
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    # Two hot keys each cover a third of the rows; only one exists in the lookup table.
    skewed_df = spark.range(30_000, numPartitions=32).selectExpr(
        "id", "if(id % 3 < 2, id % 3, id) AS k"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS k", "-id AS value")
    joined_df = skew_aware_join(skewed_df, lookup_df, ["k"], how)
    assert_same_rows(joined_df, collect_dicts(skewed_df.join(lookup_df, "k", how)))
    assert largest_task_share(joined_df) < 0.15


def test_version_history_distributes_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    renames_df = spark.range(30_000).selectExpr(
        "1 AS store", "id AS arrival_no", "id div 2 AS name"
    )
    existing_df = renames_df.drop("arrival_no").limit(0)
    history_df = build_version_history(
        existing_df, renames_df, lambda df: df, ["store"], ["name"], materialize
    )
    assert sorted(values(history_df, "version_no", "name")) == [
        (n + 1, n) for n in range(15_000)
    ]
    assert largest_task_share(history_df) < 0.15


@pytest.mark.parametrize(
    "name",
    [
        "preview_sales_changes",
        "sale_correction_history",
        "back_out_deliveries",
        "load_whole_files_or_none",
        "refresh_top_stores",
    ],
)
def test_small_backlog_joins_only_affected_facts(spark, tmp_path, name):
    tables = make_edge_case_tables(seed=7)
    tables[FACT_SALES] += [fact(999, i**7) for i in range(30_000)]
    write_tables(tmp_path, tables)
    affected_df = history.filter_affected_facts(
        *read_tables(spark, tmp_path, FACT_SALES, RAW_SALES)
    )
    assert 0 < affected_df.count() < len(tables[RAW_SALES])
    assert_same_rows(
        JOBS[name](spark, tmp_path), run_duckdb_query(tmp_path, render_sql(name))
    )


@pytest.mark.parametrize(
    "name", ["sale_correction_history", "refresh_top_stores", "repairs"]
)
def test_small_backlog_does_not_shuffle_untouched_facts(
    spark, configure, tmp_path, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    tables = make_edge_case_tables(seed=7)
    tables[FACT_SALES] += [fact(999, i**7) for i in range(30_000)]
    write_tables(tmp_path, tables)
    sc = spark.sparkContext

    sc.setJobGroup(name, name)
    if name == "repairs":
        facts_df, raw_df = read_tables(spark, tmp_path, FACT_SALES, RAW_SALES)
        accepted_df = filter_accepted(validate_sales(raw_df, NOW))
        history.compute_rollback_changes(
            facts_df, accepted_df, F.col("arrival_no") % 2 == 0
        ).collect()
    else:
        JOBS[name](spark, tmp_path).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    assert (
        0
        < max(status_store.lastStageAttempt(s).shuffleWriteRecords() for s in stage_ids)
        < 10_000
    )
