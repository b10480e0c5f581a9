"""Test jobs on small synthetic datasets against hand-computed results.

Each expected table starts with a header row. UUID keys are written as integers, midnight
timestamps as dates, nulls as ``-`` and empty strings as ``''``.
"""

from contextlib import suppress
from datetime import date, datetime, timedelta
from decimal import Decimal
from uuid import UUID

import pytest

from tests.support import fact, key, values, write_tables
from tillhouse.cli import JOBS
from tillhouse.tables import (
    BATCH_LOG,
    DIM_STORES,
    FACT_SALES,
    INBOX_FILES,
    RAW_SALES,
    RAW_STORES,
)

YEAR_END = date(2024, 12, 31)
FIRST = datetime(2025, 2, 2)
SECOND = datetime(2025, 2, 3)


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_delivered_sale(arrival_no, delivered_at, store_id, sale_id, time, amount):
    return (
        arrival_no,
        "sales_20250201.csv",
        delivered_at,
        key(store_id),
        key(sale_id),
        time,
        amount,
    )


# Store 4 has no sales, and store 9 is in the backlog but not in dim_stores.
TABLES = {
    DIM_STORES: make_rows(
        "store_token store_group store_name",
        (key(1), "A", "One"),
        (key(2), "A", "Two"),
        (key(3), None, None),
        (key(4), "B", "Idle"),
    ),
    FACT_SALES: [
        fact(1, 1, "2024-12-31 23:59:59", 10, batch_date=YEAR_END),
        fact(9, 1, "2024-12-31 23:59:59", 10, batch_date=YEAR_END),
        fact(2, 2, "2024-12-31 09:00", 10, batch_date=date(2025, 1, 7)),
        fact(3, 2, None, 5, batch_date=date(2025, 1, 7)),
        fact(1, 3, "2025-01-01", 4, batch_date=date(2025, 1, 9)),
        fact(2, 4, "2025-01-01 00:30", 7, batch_date=YEAR_END),
        fact(3, 5, "2025-01-01", None, batch_date=None),
        fact(1, 6, "2025-01-31", -1, batch_date=date(2025, 1, 31)),
    ],
    BATCH_LOG: make_rows(
        "file_name batch_date total_rows valid_rows invalid_rows",
        ("a", YEAR_END, 5, 4, 1),
        ("b", YEAR_END, None, None, None),
        ("c", date(2025, 1, 7), 3, 1, 1),
        ("d", None, None, None, None),
    ),
    RAW_SALES: make_rows(
        "arrival_no file_name delivered_at store_token transaction_id transaction_time amount",
        make_delivered_sale(1, FIRST, 1, 1, "2024-12-31 23:59:59", "$10.00"),
        make_delivered_sale(2, FIRST, 1, 3, "2025-01-01", "8"),
        make_delivered_sale(3, FIRST, 2, 7, "2025-01-31", "2"),
        make_delivered_sale(4, FIRST, 2, 8, "", "free"),
        make_delivered_sale(5, SECOND, 1, 3, "2025-01-01", "9"),
        make_delivered_sale(6, SECOND, 2, 7, "2025-01-31 00:00:00", "2.00"),
        make_delivered_sale(7, SECOND, 2, 9, "2025-01-31", "x"),
        make_delivered_sale(8, SECOND, 3, 5, "2025-01-01", "1"),
    ),
    RAW_STORES: make_rows(
        "arrival_no file_name delivered_at store_token store_group store_name",
        (1, "stores.csv", FIRST, key(1), "A", "One"),
        (2, "stores.csv", FIRST, key(1), "B", "Uno"),
        (3, "stores.csv", SECOND, key(1), "B", "One"),
        (4, "stores.csv", SECOND, key(9), "C", "Nine"),
        (5, "stores.csv", SECOND, key(9), None, "Nine"),
    ),
    INBOX_FILES: make_rows(
        "file_name header_line",
        ("stores_b.csv", "store_token,store_name,store_group"),
        ("stores_a.csv", '\ufeff"store_token",store_name,store_group\r'),
        ("stores_c.csv", "store_token,STORE_NAME,store_token"),
        ("stores_d.csv", None),
        ("other.csv", "x"),
    ),
}

EXPECTED = {
    "report_batches": """
        snapshot_date batch_date total_processed valid_rows ignored_rows
        2025-11-29 - - - -
        2025-11-29 2025-01-07 3 1 1
        2025-11-29 2024-12-31 5 4 1""",
    "join_sales_stores": """
        store_token transaction_id t_date amount store_group store_name
        1 1 2024-12-31 10 A One
        1 3 2025-01-01 4 A One
        1 6 2025-01-31 -1 A One
        2 2 2024-12-31 10 A Two
        2 4 2025-01-01 7 A Two
        3 2 - 5 - -
        3 5 2025-01-01 - - -""",
    "store_daily_ranks": """
        t_date store_token total rnk previous_rnk
        2024-12-31 1 10 1 -
        2024-12-31 2 10 1 -
        2025-01-01 3 - 1 -
        2025-01-01 2 7 2 1
        2025-01-01 1 4 3 1
        2025-01-31 1 -1 1 -
        - 3 5 1 -""",
    "store_month_to_date": """
        store_token transaction_date total_sales mtd_sales previous_mtd_sales
        1 2024-12-31 10 10 0
        1 2025-01-01 4 4 0
        1 2025-01-31 -1 3 10
        2 2024-12-31 10 10 0
        2 2025-01-01 7 7 0
        9 2024-12-31 10 10 0""",
    "group_monthly_totals": """
        grain store_group sales_month active_stores sale_count total_sales avg_sales
        group_month A 2024-12-01 2 2 20 10
        group_month A 2025-01-01 2 3 10 3.333333
        group A - 2 5 30 6
        month - 2024-12-01 2 2 20 10
        month - 2025-01-01 2 3 10 3.333333
        all - - 2 5 30 6""",
    "top_stores_per_group": """
        sales_month store_token store_group rnk total group_total
        2024-12-01 1 A 1 10 20
        2024-12-01 2 A 1 10 20
        2025-01-01 2 A 1 7 10
        2025-01-01 1 A 2 3 10""",
    "top_five_streaks": """
        store_token start_date end_date streak_days best_rnk days_first
        1 2024-12-31 2025-01-01 2 1 1
        1 2025-01-31 2025-01-31 1 1 1
        2 2024-12-31 2025-01-01 2 1 1
        3 2025-01-01 2025-01-01 1 1 1""",
    "rolling_active_stores": """
        transaction_date active_stores active_7_days active_40_days active_month_to_date
        2024-12-31 3 3 3 3
        2025-01-01 3 4 4 3
        2025-01-31 1 1 4 3""",
    "hourly_sales_profile": """
        store_group weekday_no hour_no sale_count total_sales active_stores is_peak
        A 2 9 1 10 1 True
        A 2 23 1 10 1 True
        A 3 0 2 11 2 True
        A 5 0 1 -1 1 True""",
    "backfill_daily_snapshots": """
        snapshot_date transaction_date active_stores total_sales avg_sales mtd_sales_accumulated
        2024-12-31 2024-12-31 2 20 10 20
        2024-12-31 2025-01-01 1 7 7 7
        2025-01-07 2024-12-31 3 30 10 30
        2025-01-07 2025-01-01 1 7 7 7
        2025-01-09 2024-12-31 3 30 10 30
        2025-01-09 2025-01-01 2 11 5.5 11
        2025-01-31 2024-12-31 3 30 10 30
        2025-01-31 2025-01-01 2 11 5.5 11
        2025-01-31 2025-01-31 1 -1 -1 10""",
    "unknown_store_sales": """
        store_token sale_count total_amount first_sale last_sale announced
        9 1 10 2024-12-31T23:59:59 2024-12-31T23:59:59 True""",
    "reconcile_report_totals": """
        t_date total_sales top_sales other_sales unknown_sales top_stores unknown_stores
        2024-12-31 30 20 0 10 2 1
        2025-01-01 11 11 0 0 3 0
        2025-01-31 -1 -1 0 0 1 0
        - 5 5 0 0 1 0""",
    "reconcile_log_with_facts": """
        batch_date logged_files logged_valid_rows fact_rows absorbed_rows inconsistent_files status
        2024-12-31 2 4 3 1 1 ok
        2025-01-07 1 1 2 -1 1 excess_facts
        2025-01-09 0 0 1 -1 0 unlogged
        2025-01-31 0 0 1 -1 0 unlogged
        - 1 0 1 -1 1 excess_facts""",
    "late_arrival_profile": """
        store_token early_sales same_day_sales within_week_sales later_sales median_lag p95_lag
        1 0 2 0 1 0 8
        2 1 0 1 0 -1 7
        9 0 1 0 0 0 0""",
    "shared_transaction_ids": """
        transaction_id store_count first_store total_amount is_copy
        1 2 1 20 True
        2 2 2 15 False""",
    "silent_stores": """
        store_token store_name sale_count last_sale_date silent_days
        4 Idle 0 - -""",
    "preview_sales_changes": """
        store_token transaction_id change_kind old_amount new_amount old_time
        1 1 unchanged 10 10 2024-12-31T23:59:59
        1 3 update 4 9 2025-01-01
        2 7 insert - 2 -
        3 5 update - 1 2025-01-01""",
    "sale_correction_history": """
        arrival_no store_token transaction_id correction_no old_amount new_amount
        2 1 3 1 4 8
        5 1 3 2 8 9
        8 3 5 1 - 1""",
    "refresh_top_stores": """
        t_date store_token change_kind old_rnk new_rnk old_total new_total old_name new_name
        2024-12-31 9 entered - 1 - 10 - Nine
        2025-01-01 1 changed 3 1 4 9 One One
        2025-01-01 3 changed 1 3 - 1 - -
        2025-01-31 1 changed 1 2 -1 -1 One One
        2025-01-31 2 entered - 1 - 2 - Two""",
    "store_name_history": """
        store_token version_no store_name valid_from valid_to
        1 1 One - 2025-02-02
        1 2 Uno 2025-02-02 2025-02-03
        1 3 One 2025-02-03 -
        2 1 Two - -
        3 1 - - -
        4 1 Idle - -
        9 1 Nine 2025-02-03 -""",
    "ignored_group_changes": """
        store_token offered_group kept_group offer_count first_arrival_no is_latest
        1 B A 2 2 True
        9 - C 1 5 True""",
    "diff_redelivered_files": """
        delivered_at previous_delivered_at added_sales dropped_sales changed_sales same_sales
        2025-02-03 2025-02-02 1 1 1 1""",
    "count_delivery_rows": """
        delivered_at total_rows valid_rows invalid_rows distinct_sales redelivered
        2025-02-02 4 3 1 3 False
        2025-02-03 4 3 1 3 True""",
    "count_rule_violations": """
        batch_date column_name total_rows missing_rows failing_rows sole_failures
        2025-02-01 store_token 8 0 0 0
        2025-02-01 transaction_id 8 0 0 0
        2025-02-01 receipt_token 8 8 0 0
        2025-02-01 transaction_time 8 1 1 0
        2025-02-01 amount 8 0 2 1
        2025-02-01 user_role 8 8 0 0""",
    "audit_header_layouts": """
        layout missing_columns extra_columns file_count
        store_token,store_name,store_group '' '' 2
        store_token,STORE_NAME,store_token store_group,store_name STORE_NAME,store_token 1""",
}


def spell(value):
    if isinstance(value, Decimal):
        return f"{value.normalize():f}"
    if isinstance(value, datetime):
        return value.isoformat().removesuffix("T00:00:00")
    if isinstance(value, str):
        with suppress(ValueError):
            return str(UUID(value).int)
    return "-" if value is None else str(value) or "''"


def assert_table(result_df, expected):
    columns, *rows = [line.split() for line in expected.strip().splitlines()]
    assert sorted(
        list(map(spell, row)) for row in values(result_df, *columns)
    ) == sorted(rows)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, table_overrides=None):
        return JOBS[name](
            spark, write_tables(tmp_path, TABLES | (table_overrides or {}))
        )

    return run_job


@pytest.mark.parametrize("name", EXPECTED)
def test_handles_nulls_and_ties_across_year_boundary(run, name):
    assert_table(run(name), EXPECTED[name])


def test_duplicate_charges_use_120_second_gap_and_ignore_dst(run):
    # DST starts on this date in the session time zone, skipping from 02:00 to 03:00.
    times = (
        "01:59:30 02:00:30 02:30:00 03:30:10 05:00:00 05:02:00 05:04:00.000001".split()
    )
    facts = [
        fact(1, n, f"2025-03-09 {time}", 3, receipt_token="R")
        for n, time in enumerate(times)
    ]
    expected = """
        first_time last_time charge_count excess_amount
        2025-03-09T01:59:30 2025-03-09T02:00:30 2 3
        2025-03-09T05:00:00 2025-03-09T05:02:00 2 3"""
    assert_table(run("double_charged_receipts", {FACT_SALES: facts}), expected)


def test_outlier_requires_over_ten_deviations_and_at_least_ten_selling_days(run):
    totals = [90, 99, 99, 100, 100, 100, 101, 101, 101, "110.01"]
    facts = [
        fact(store, day, f"2025-01-{day + 10}", total)
        for store in (1, 2)
        for day, total in enumerate(totals[store - 1 :])
    ]
    expected = """
        store_token t_date total median_total median_deviation selling_days
        1 2025-01-19 110.01 100 1 10"""
    assert_table(run("unusual_store_days", {FACT_SALES: facts}), expected)


def test_rolling_7_and_40_day_windows_have_inclusive_bounds(run):
    end = datetime(2025, 3, 1)
    facts = [fact(age, 1, end - timedelta(age)) for age in (0, 6, 7, 39, 40)]
    result_df = run("rolling_active_stores", {FACT_SALES: facts})
    latest_df = result_df.filter("transaction_date = '2025-03-01'")
    assert_table(
        latest_df, "active_7_days active_40_days active_month_to_date \n 2 4 1"
    )


def test_store_is_inactive_without_sales_in_latest_40_selling_days(run):
    end = datetime(2025, 11, 29)
    facts = [
        fact({39: 1, 40: 2}.get(age, 9), age, end - timedelta(2 * age))
        for age in range(41)
    ]
    result_df = run("silent_stores", {FACT_SALES: facts})
    assert_table(result_df, "store_token silent_days \n 2 80 \n 3 - \n 4 -")
