"""Keyed merges that compute the result of row-by-row upserts in a single aggregation.

A merged row takes its updatable columns from the key's latest record and all others from the
earliest. Unlike ranking in a window, this allows partial aggregation within each task before
the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.tables import Table


def earliest(columns: Sequence[str], order: Column) -> Column:
    """Return the columns of a group's first row as a struct, which preserves null values."""
    return F.min_by(F.struct(*columns), order)


def latest(columns: Sequence[str], order: Column) -> Column:
    """Return the columns of a group's last row as a struct, ignoring rows with a null ``order``."""
    return F.max_by(F.struct(*columns), order)


def deduplicate_by_key(
    df: DataFrame, table: Table, first_by: Column, last_by: Column | None = None
) -> DataFrame:
    """Deduplicate to one row per key of ``table``, adding the number of input rows as ``row_count``.

    ``table.kept`` columns come from the row with the smallest ``first_by``, and ``table.replaced``
    columns from the row with the largest ``last_by``, which defaults to ``first_by``. Columns
    missing from ``df`` are skipped.
    """
    input_cols = df.columns
    insert_only_cols = [name for name in table.kept if name in input_cols]
    update_cols = [name for name in table.replaced if name in input_cols]
    aggregated = df.groupBy(*table.key).agg(
        earliest(insert_only_cols, first_by).alias("first"),
        latest(update_cols, first_by if last_by is None else last_by).alias("last"),
        F.count("*").alias("row_count"),
    )
    return aggregated.select(*table.key, "first.*", "last.*", "row_count")


def upsert(
    stored: DataFrame, incoming: DataFrame, table: Table, order: Sequence[str]
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, sequenced by the ``order`` columns.

    Stored rows have null in these columns, so they sort before incoming rows.
    """
    combined = stored.unionByName(
        incoming.select(*table.columns, *order), allowMissingColumns=True
    )
    return deduplicate_by_key(combined, table, F.struct(*order)).select(*table.columns)


def with_arrival_columns(table: Table) -> Table:
    """Extend the schema with the arrival numbers of each row's insert-only and updatable values."""
    arrival_cols = {"first_arrival_no": "bigint", "last_arrival_no": "bigint"}
    return table.extended(arrival_cols, replaced=("last_arrival_no",))


def as_only_arrivals(incoming: DataFrame) -> DataFrame:
    """Populate the columns of `with_arrival_columns`, treating each row as its key's only record."""
    arrival_no = F.col("arrival_no")
    return incoming.withColumns(
        {"first_arrival_no": arrival_no, "last_arrival_no": arrival_no}
    )


def upsert_unordered(stored: DataFrame, incoming: DataFrame, table: Table) -> DataFrame:
    """Upsert idempotently by ``arrival_no``, allowing out-of-order or replayed batches.

    ``table`` must come from `with_arrival_columns`, so a late-arriving row can be ordered before
    or between rows that are already merged.
    """
    combined = stored.unionByName(as_only_arrivals(incoming).select(*table.columns))
    merged = deduplicate_by_key(
        combined, table, F.struct("first_arrival_no"), F.struct("last_arrival_no")
    )
    return merged.select(*table.columns)
