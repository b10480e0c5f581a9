"""Union, join and diff helpers with null-safe key matching."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions).drop(
        *aliases.values()
    )


def filter_by_key_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``left`` to keys present in (``left_semi``) or absent from (``left_anti``) ``right``.

    Keys are compared by hash, so a rare collision counts as a match for both join types.
    Spark broadcasts the hashes if the set is small enough.
    """
    hashes = right.select(F.xxhash64(*keys).alias("_wanted")).distinct()
    return left.join(hashes, F.xxhash64(*keys) == F.col("_wanted"), how)


def diff_tables(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two tables, with ``old`` and ``new`` structs.

    Each struct holds ``compare_cols``, and is null where that table lacks the key.
    """
    before = old.select(
        F.struct(*keys).alias("key"), F.struct(*compare_cols).alias("old")
    )
    after = new.select(
        F.struct(*keys).alias("key"), F.struct(*compare_cols).alias("new")
    )
    changed = before.join(after, "key", "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed.select("key.*", "old", "new")
