"""Test segments, forecasts and late-sale estimates for holdout accuracy and data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    fact,
    create_df,
    run_duckdb_query,
    collect_dicts,
    values,
)
from tillhouse.operators import forecast, lateness, segments
from tillhouse.plans import analysis
from tillhouse.plans.sql import render_sql
from tillhouse.sources.datasets import read_table
from tillhouse.sources.scratch import materialize
from tillhouse.tables import FACT_SALES


def absolute_error(rows, predicted_col, actual_col):
    return sum(
        abs(float(row.get(predicted_col, 0)) - float(row[actual_col])) for row in rows
    )


def squared_distances(points, labels):
    """Return the squared Euclidean distance from each point to each segment centroid."""
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_converge_and_outperform_ticket_size_quantiles(spark, data_dir, scale):
    rows = collect_dicts(analysis.segment_stores(spark, data_dir / scale))
    rows.sort(key=lambda row: (row["log_amount"], row["store_token"]))
    points = np.array([[row[name] for name in segments.FEATURES] for row in rows])
    labels = np.array([row["segment"] for row in rows])
    indices = np.arange(len(rows))
    baseline_labels = np.repeat(
        range(5), [len(bucket) for bucket in np.array_split(indices, 5)]
    )

    distances = squared_distances(points, labels)
    baseline_distances = squared_distances(points, baseline_labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        distances[indices, labels].sum()
        < baseline_distances[indices, baseline_labels].sum()
    )

    features = run_duckdb_query(data_dir / scale, render_sql("store_features"))
    expected = {row.pop("store_token"): row for row in features}
    assert len(rows) == len(expected)
    for row in rows:
        actual = {name: row[name] for name in segments.FEATURES}
        assert actual == pytest.approx(expected[row["store_token"]])


def test_segments_do_not_depend_on_partitioning(spark, configure, data_dir):
    expected = collect_dicts(analysis.segment_stores(spark, data_dir / "sf0.01"))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(analysis.segment_stores(spark, data_dir / "sf0.01"), expected)


@pytest.mark.parametrize("stores", [0, 2, 12])
def test_segmentation_handles_zero_few_or_identical_stores(spark, stores):
    facts = [fact(store, sale) for store in range(stores) for sale in range(20)]
    below_threshold_facts = [fact(99, sale) for sale in range(19)]
    below_threshold_facts += [fact(99, 20, None), fact(99, 21, amount="0")]
    features_df = segments.store_features(
        create_df(spark, FACT_SALES, facts + below_threshold_facts)
    )
    labels = values(segments.assign_segments(features_df, materialize), "segment")
    assert labels == [(0,)] * stores


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_outperform_last_week_and_zero_baselines(spark, data_dir, scale):
    result_df = analysis.forecast_store_sales(spark, data_dir / scale)
    rows = collect_dicts(result_df)
    error = absolute_error(rows, "forecast_sales", "actual_sales")
    assert error < absolute_error(rows, "baseline_sales", "actual_sales")
    assert error < absolute_error(rows, "nothing", "actual_sales")
    expected = run_duckdb_query(data_dir / scale, render_sql("forecast_yardsticks"))
    assert_same_rows(result_df.drop("forecast_sales"), expected)


@pytest.mark.parametrize("spike", [0, 1000])
def test_forecasts_learn_weekly_seasonality_despite_outlier_day(spark, spike):
    saturdays = [
        datetime(2025, 9, 13, 12) - timedelta(weeks=week) for week in range(20)
    ]
    times = saturdays * 30 + [datetime(2025, 9, 9)] * spike
    facts = [fact(1, sale_id, time, "10") for sale_id, time in enumerate(times)]
    result_df = forecast.forecast_daily_sales(
        create_df(spark, FACT_SALES, facts), date(2025, 9, 14)
    )
    for day, amount in values(result_df, "forecast_date", "forecast_sales"):
        if spike and day.weekday() in (1, 5):
            assert amount < (30 if day.weekday() == 1 else 400)
        else:
            assert amount == (pytest.approx(300, rel=0.1) if day.weekday() == 5 else 0)


def test_forecasts_are_in_valid_range_and_ignore_future_facts(spark, awkward_dir):
    facts_df = read_table(spark, awkward_dir, FACT_SALES)
    start_date = date(2025, 3, 1)
    columns = ("store_token", "forecast_date", "forecast_sales")
    full_data_forecasts = values(
        forecast.forecast_daily_sales(facts_df, start_date), *columns
    )
    history_df = facts_df.filter("transaction_time < '2025-03-01'").repartition(5)
    assert (
        values(forecast.forecast_daily_sales(history_df, start_date), *columns)
        == full_data_forecasts
    )
    assert all(0 <= amount < float("inf") for *_, amount in full_data_forecasts)


@pytest.mark.parametrize("cut_off", [date(2025, 7, 20), date(2025, 8, 29)])
def test_late_sale_estimates_correct_most_of_the_undercount(spark, data_dir, cut_off):
    rows = collect_dicts(
        analysis.estimate_late_sales(spark, data_dir / "sf0.1", cut_off)
    )
    baseline_error = absolute_error(rows, "seen_sales", "final_sales")
    assert absolute_error(rows, "estimated_sales", "final_sales") < 0.5 * baseline_error


def test_late_sale_counts_are_exact(spark, data_dir):
    counts_df = analysis.estimate_late_sales(spark, data_dir / "sf0.01").drop(
        "estimated_sales"
    )
    assert_same_rows(
        counts_df,
        run_duckdb_query(data_dir / "sf0.01", render_sql("seen_and_final_sales")),
    )


def run_estimation(spark, sales_by_age_and_lag):
    """Return (observed, estimated) sale counts for the latest 14 days, most recent first."""
    cut_off = date(2025, 8, 29)
    sales = [pair for pair, count in sales_by_age_and_lag.items() for _ in range(count)]
    facts = [
        fact(
            1,
            sale_id,
            str(cut_off - timedelta(age)),
            batch_date=cut_off - timedelta(age - lag),
        )
        for sale_id, (age, lag) in enumerate(sales)
    ]
    result_df = lateness.estimate_final_sales(
        create_df(spark, FACT_SALES, facts), cut_off, materialize
    )
    rows = sorted(
        values(result_df, "transaction_date", "seen_sales", "estimated_sales")
    )
    return [row[1:] for row in reversed(rows)]


def test_learns_fixed_lag_even_for_days_with_no_observed_sales(spark):
    assert (
        run_estimation(spark, {(age, 2): 10 for age in range(60)})
        == [(0, 10)] * 2 + [(10, 10)] * 12
    )


def test_learns_hundred_day_lag(spark):
    sales = {(age, lag): 20 for age in range(150) for lag in (0, 100)}
    assert run_estimation(spark, sales) == [(20, 40)] * 14


def test_volume_and_lag_outliers_do_not_distort_other_estimates(spark):
    sales = {
        (age, lag): count for age in range(60) for lag, count in enumerate((70, 30))
    }
    sales |= {(40, 0): 0, (40, 1): 100_000, (9000, 8990): 1}
    outstanding = [
        estimate - observed for observed, estimate in run_estimation(spark, sales)
    ]
    assert outstanding[:2] == pytest.approx([30, 0], rel=0.2, abs=0.5)


def test_late_sale_estimates_are_in_valid_range_and_ignore_future_batches(
    spark, awkward_dir, empty_dir
):
    facts_df = read_table(spark, awkward_dir, FACT_SALES)
    cut_off = date(2025, 3, 1)
    columns = ("transaction_date", "seen_sales", "estimated_sales")
    full_data_estimates = values(
        lateness.estimate_final_sales(facts_df, cut_off, materialize), *columns
    )
    observed_df = facts_df.filter(F.col("batch_date") <= cut_off)
    assert (
        values(
            lateness.estimate_final_sales(observed_df, cut_off, materialize), *columns
        )
        == full_data_estimates
    )
    assert all(
        count <= estimate < float("inf") for _, count, estimate in full_data_estimates
    )
    assert (
        values(analysis.estimate_late_sales(spark, empty_dir), *columns[1:])
        == [(0, 0.0)] * 14
    )
