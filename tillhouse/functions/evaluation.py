"""Helpers for naming temporary columns and avoiding repeated expression evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Project expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a projection's expressions into filters, including the null checks
    Spark infers from joins. For parsing, this triples the work. Emitting the columns from a
    single-row generator blocks the pushdown.
    """
    return F.inline(F.array(F.struct(*columns)))


def make_unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
