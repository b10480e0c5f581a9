"""Test that every job with an exact result matches its reference SQL query in DuckDB."""

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from tillhouse.cli import JOBS
from tillhouse.plans import sql

EXACT_JOBS = [name for name in JOBS if (sql.SQL_FOLDER / f"{name}.sql").exists()]


def assert_job_matches_sql(spark, name, input_dir):
    assert_same_rows(
        JOBS[name](spark, input_dir), run_duckdb_query(input_dir, sql.render_sql(name))
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_sample_tables(spark, data_dir, name):
    assert_job_matches_sql(spark, name, data_dir / "sf0.01")


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_edge_case_tables_with_many_partitions(spark, configure, awkward_dir, name):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)
