"""Test upserts against a reference that applies rows sequentially to a dictionary."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, fact, create_df
from tillhouse.operators.merge import upsert, upsert_unordered, with_arrival_columns
from tillhouse.tables import FACT_SALES

INCOMING_SALES = FACT_SALES.extended({"arrival_no": "bigint"})
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

sales = st.builds(
    fact,
    store=st.integers(0, 1),
    sale=st.integers(0, 2),
    time=st.sampled_from([None, "2025-11-01", "2025-10-01"]),
    amount=st.sampled_from([None, "1.00", "-2.50"]),
    user_role=st.sampled_from([None, "Clerk", "Lead"]),
    loaded_at=st.sampled_from([None, datetime(2025, 11, 2)]),
)


def merge_sequentially(rows):
    rows_by_key = {}
    for row in rows:
        new_row = {name: row.get(name) for name in FACT_SALES.columns}
        target_row = rows_by_key.setdefault(
            (row["store_token"], row["transaction_id"]), new_row
        )
        target_row.update(
            amount=row["amount"], transaction_time=row["transaction_time"]
        )
    return list(rows_by_key.values())


def add_arrival_numbers(rows):
    return [row | {"arrival_no": arrival_no} for arrival_no, row in enumerate(rows, -5)]


@few_examples
@given(
    st.lists(sales, max_size=4),
    st.lists(sales, min_size=8, max_size=20),
    st.integers(0, 20),
)
def test_upsert_matches_reference_for_single_or_consecutive_batches(
    spark, initial_rows, incoming_rows, split_index
):
    existing_rows = merge_sequentially(initial_rows)
    arrivals = add_arrival_numbers(incoming_rows)
    target_df = create_df(spark, FACT_SALES, existing_rows)
    for batch in (arrivals[:split_index], arrivals[split_index:]):
        target_df = upsert(
            target_df,
            create_df(spark, INCOMING_SALES, batch[::-1]),
            FACT_SALES,
            ["arrival_no"],
        )
    assert_same_rows(target_df, merge_sequentially(existing_rows + incoming_rows))


@few_examples
@given(
    st.lists(sales, max_size=4), st.lists(sales, min_size=8, max_size=20), st.randoms()
)
def test_unordered_upsert_is_order_independent_and_idempotent(
    spark, initial_rows, incoming_rows, rng
):
    existing_rows = merge_sequentially(initial_rows)
    arrivals = add_arrival_numbers(incoming_rows)
    tracked_table = with_arrival_columns(FACT_SALES)
    rng.shuffle(arrivals)
    target_df = create_df(spark, tracked_table, existing_rows)
    for batch in (arrivals[::2], arrivals[1::2], arrivals[::2]):
        target_df = upsert_unordered(
            target_df, create_df(spark, INCOMING_SALES, batch), tracked_table
        )
    assert_same_rows(
        target_df.select(*FACT_SALES.columns),
        merge_sequentially(existing_rows + incoming_rows),
    )
