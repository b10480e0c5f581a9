"""Hot key detection and skew-aware joins.

As in Spark's range partitioning, a bounded sample determines how work is distributed.
Sampling never affects the results.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import make_unique_column_name

_SAMPLE_ROWS_PER_TASK = 100
# Salting replicates a key's lookup row once per shuffle partition. Keys beyond this limit each
# hold under 1% of the rows and are left to adaptive query execution's skew handling.
_MAX_SALTED_KEYS = 100


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's rough size estimate, based on input sizes, without triggering a job."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the `estimated_bytes` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_for_planning(df: DataFrame) -> DataFrame:
    """Sample about 100 rows per shuffle partition. The input should be cheap to scan twice."""
    sample_size = _SAMPLE_ROWS_PER_TASK * get_shuffle_partitions(df)
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)


def find_hot_keys(sampled_hashes: Sequence[int], num_partitions: int) -> list[int]:
    """Return sampled hashes with over half the average rows per partition, most frequent first."""
    counts = Counter(sampled_hashes).most_common()
    return [
        key_hash
        for key_hash, count in counts
        if 2 * num_partitions * count > len(sampled_hashes)
    ]


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per join key.

    A table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Otherwise both sides
    are shuffled, and hot keys are salted by input partition so their rows stay as distributed as
    they were in storage. ``how`` may be any join type that does not preserve unmatched ``table``
    rows. If ``df`` is expensive to compute, pass a stored DataFrame with the same keys as
    ``like`` to sample it instead.
    """
    if is_broadcastable(table):
        return df.join(F.broadcast(table), list(key), how)

    num_partitions = get_shuffle_partitions(df)
    key_hash = F.xxhash64(*key)
    sample = sample_for_planning(df if like is None else like)
    sampled_hashes = [row[0] for row in sample.select(key_hash).collect()]
    if not (
        hot_keys := find_hot_keys(sampled_hashes, num_partitions)[:_MAX_SALTED_KEYS]
    ):
        return df.join(table, list(key), how)

    salt_col = make_unique_column_name("salt", df, table)
    num_salts = F.when(key_hash.isin(hot_keys), num_partitions).otherwise(1)
    salted = df.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*key, salt_col], how).drop(salt_col)
