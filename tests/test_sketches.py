"""Check that sketch estimates stay within their error bounds of exact DuckDB results."""

import pytest

from tests.support import create_df, key, run_duckdb_query, collect_dicts, values
from tillhouse.operators import sketches
from tillhouse.plans import analysis, cleaning
from tillhouse.plans.sql import render_sql
from tillhouse.tables import RAW_SALES, SALES_FIELDS


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request, data_dir):
    if request.param == "sample":
        return data_dir / "sf0.1"
    return request.getfixturevalue(f"{request.param}_dir")


def pair_rows_by_key(estimates_df, exact_rows, *key_columns):
    """Pair estimated and exact rows by key, asserting that both have the same keys."""
    actual = {
        tuple(row[name] for name in key_columns): row
        for row in collect_dicts(estimates_df)
    }
    expected = {tuple(row[name] for name in key_columns): row for row in exact_rows}
    assert actual.keys() == expected.keys()
    return [(actual[row_key], expected[row_key]) for row_key in expected]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_active_stores(spark, tables):
    exact_rows = run_duckdb_query(
        tables,
        """SELECT grain, date_trunc(grain, transaction_time)::DATE AS period_start,
                  count(*) AS sale_count, count(DISTINCT store_token) AS active_stores
           FROM fact_sales, unnest(['day', 'week', 'month', 'year']) grains (grain)
           WHERE transaction_time IS NOT NULL GROUP BY ALL""",
    )
    estimates_df = analysis.approx_active_stores(spark, tables)
    for actual, expected in pair_rows_by_key(
        estimates_df, exact_rows, "grain", "period_start"
    ):
        assert actual["sale_count"] == expected["sale_count"]
        assert is_close(actual["active_stores"], expected["active_stores"])


def test_approx_amount_quantiles(spark, tables):
    exact_rows = run_duckdb_query(
        tables,
        f"""SELECT store_group, sales_month, list(amount) AS amounts
            FROM ({render_sql("priced_sales")}) JOIN dim_stores USING (store_token) GROUP BY ALL""",
    )
    estimates_df = analysis.approx_amount_quantiles(spark, tables)
    for actual, expected in pair_rows_by_key(
        estimates_df, exact_rows, "store_group", "sales_month"
    ):
        amounts = expected["amounts"]
        assert actual["sale_count"] == len(amounts)
        for percent in (50, 90, 99):
            estimate = actual[f"p{percent}"]
            assert estimate in amounts
            assert 100 * sum(a <= estimate for a in amounts) >= (percent - 0.1) * len(
                amounts
            )
            assert 100 * sum(a < estimate for a in amounts) <= (percent + 0.1) * len(
                amounts
            )


def test_approx_heavy_stores(spark, tables):
    exact_rows = run_duckdb_query(
        tables,
        f"""SELECT store_token, count(*) AS n FROM ({render_sql("normalize_uuid_keys")})
            WHERE store_token IS NOT NULL GROUP BY ALL""",
    )
    exact = {row["store_token"]: row["n"] for row in exact_rows}
    total = sum(exact.values())
    estimates = collect_dicts(cleaning.approx_heavy_stores(spark, tables))
    actual = {row["store_token"]: row for row in estimates}
    assert {
        token for token, count in exact.items() if count >= 0.005 * total
    } <= actual.keys()
    for token, row in actual.items():
        assert exact[token] >= 0.004 * total and row["total_rows"] == total
        assert abs(row["estimated_rows"] - exact[token]) <= 0.0005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    tokens = [1] * 500 + [2] * 399 + list(range(10, 99_111))
    df = create_df(
        spark, RAW_SALES, [{"store_token": key(token)} for token in tokens]
    ).coalesce(1)
    ((token, estimate, total),) = values(sketches.find_heavy_hitter_stores(df), "*")
    assert (token, total) == (key(1), 100_000) and abs(estimate - 500) <= 50


def test_approx_raw_profile(spark, tables):
    exact_rows = run_duckdb_query(
        tables,
        f"""SELECT delivered_at::DATE AS delivery_date, column_name, count(*) AS total_rows,
                   count(*) - count(nullif(field, '')) AS missing_rows,
                   coalesce(max(length(field)), 0) AS max_length,
                   count(DISTINCT nullif(field, '')) AS distinct_values
            FROM raw_sales
            UNPIVOT INCLUDE NULLS (field FOR column_name IN ({", ".join(SALES_FIELDS)}))
            GROUP BY ALL""",
    )
    profile_df = cleaning.approx_raw_profile(spark, tables)
    for actual, expected in pair_rows_by_key(
        profile_df, exact_rows, "delivery_date", "column_name"
    ):
        assert is_close(actual.pop("distinct_values"), expected.pop("distinct_values"))
        assert actual == expected
