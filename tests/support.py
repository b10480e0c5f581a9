"""Helpers for building small test tables and comparing results with DuckDB."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import UUID

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.frames import create_local_dataframe

NOW = datetime(2025, 11, 29)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def key(number):
    """Convert an integer to a synthetic UUID string, preserving sort order."""
    return str(UUID(int=number))


def fact(store, sale, time="2025-11-01 10:00", amount="1.00", **others):
    """Build a fact table row from integer store and sale keys."""
    return {
        "store_token": key(store),
        "transaction_id": key(sale),
        "transaction_time": (
            datetime.fromisoformat(time) if isinstance(time, str) else time
        ),
        "amount": None if amount is None else Decimal(amount),
        "batch_date": date(2025, 11, 1),
        **others,
    }


def create_df(spark, table, rows):
    """Create a DataFrame from dictionaries using the table's schema; missing columns are null."""
    values = [[row.get(name) for name in table.columns] for row in rows]
    return create_local_dataframe(spark, values, table.schema)


def write_tables(output_dir, tables):
    """Write each table's rows to a Parquet file with small row groups."""
    for table, rows in tables.items():
        schema = pa.schema(
            {name: _ARROW_TYPES[type_] for name, type_ in table.columns.items()}
        )
        path = output_dir / f"{table.name}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=200)
    return output_dir


def collect_dicts(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the selected columns as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns))), key=repr
    )


def to_multiset(rows):
    return Counter(tuple(sorted(row.items())) for row in rows)


def run_duckdb_query(input_dir, sql):
    """Run SQL in DuckDB over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(actual_df, expected_rows):
    actual_counts = to_multiset(collect_dicts(actual_df))
    expected_counts = to_multiset(expected_rows)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
