"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(22,2)"
RUNNING_TOTAL_TYPE = "decimal(32,2)"
MEAN_TYPE = "decimal(16,6)"


def total(amounts: Column | str) -> Column:
    """Sum amounts or subtotals, returning null if there are no non-null values."""
    return F.sum(amounts).cast(TOTAL_TYPE)


def total_or_zero(amounts: Column | str) -> Column:
    """Sum amounts or subtotals, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast(TOTAL_TYPE)


def mean(total_amount: Column, count: Column) -> Column:
    """Divide a total by its count, rounding half away from zero to six decimal places."""
    return F.try_divide(total_amount.cast(TOTAL_TYPE), count).cast(MEAN_TYPE)
