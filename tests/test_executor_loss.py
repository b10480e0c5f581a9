"""Test that job results stay correct when simulated executor loss keeps dropping shuffle output."""

import threading

import pytest
from tests.support import assert_same_rows, run_duckdb_query
from tillhouse.cli import JOBS
from tillhouse.plans.sql import render_sql


@pytest.fixture(autouse=True)
def vanishing_shuffles(spark, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss():
        # Back off exponentially so that jobs can finish even on slow machines.
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.2

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.mark.parametrize(
    "name", ["upsert_sales", "store_name_history", "join_sales_stores"]
)
def test_table_jobs_recover_from_executor_loss(spark, awkward_dir, name):
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_duckdb_query(awkward_dir, render_sql(name))
    )
