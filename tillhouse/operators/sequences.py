"""Per-key change detection in arrival order, with hot keys split across tasks."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators import Keep, skew


def build_version_history(
    existing: DataFrame,
    raw: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    tracked_cols: Sequence[str],
    materialize: Keep,
) -> DataFrame:
    """Return one record per version of each key's ``tracked_cols``.

    A key's records are its row in ``existing``, if any, followed by its rows in ``prepare(raw)``
    ordered by ``arrival_no``. The first record and each record that differs from its predecessor
    start a new version. Adds a one-based ``version_no`` and ``previous``, a struct of the prior
    tracked values.

    Regular keys use a single window. Hot keys, with more than half the average rows per task,
    are split into blocks that are processed in parallel and then chained together.
    """
    incoming = prepare(raw)
    num_partitions = skew.get_shuffle_partitions(raw)
    hot_keys, splits = _plan_blocks(raw, prepare, key, num_partitions)
    if not hot_keys:
        return _detect_changes(
            existing.unionByName(incoming, allowMissingColumns=True), key, tracked_cols
        )

    records = existing.unionByName(materialize(incoming), allowMissingColumns=True)
    is_hot_key = F.xxhash64(*key).isin(hot_keys)
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="place", outputCol="block"
    )
    arrival_order = F.coalesce(F.col("arrival_no").cast("double"), F.lit(-math.inf))
    hot_records = bucketizer.transform(
        records.filter(is_hot_key).withColumn("place", arrival_order)
    )
    block_changes = _detect_changes(
        hot_records.repartition(num_partitions, *key, "block"),
        [*key, "block"],
        tracked_cols,
    )
    hot_versions = _chain_blocks(block_changes, key, tracked_cols)
    regular_versions = _detect_changes(records.filter(~is_hot_key), key, tracked_cols)
    return regular_versions.unionByName(hot_versions.select(*regular_versions.columns))


def _plan_blocks(
    raw: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    num_partitions: int,
) -> tuple[list[int], list[float]]:
    """Return the hot key hashes and ``arrival_no`` split points for roughly equal-sized blocks."""
    sample = (
        prepare(skew.sample_for_planning(raw))
        .select(F.xxhash64(*key), "arrival_no")
        .collect()
    )
    hot_keys = set(
        skew.find_hot_keys([key_hash for key_hash, _ in sample], num_partitions)
    )
    arrival_nos = sorted(
        float(number) for key_hash, number in sample if key_hash in hot_keys
    )
    return sorted(hot_keys), sorted(
        set(arrival_nos[:: len(arrival_nos) // (4 * num_partitions) + 1])
    )


def _detect_changes(
    records: DataFrame, partition_cols: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build each group's version history. An existing row has no ``arrival_no``, so sorts first."""
    arrival_window = Window.partitionBy(*partition_cols).orderBy("arrival_no")
    tracked_values = F.struct(*tracked_cols)
    return (
        records.withColumn("previous", F.lag(tracked_values).over(arrival_window))
        .filter(~tracked_values.eqNullSafe(F.col("previous")))
        .withColumn("version_no", F.row_number().over(arrival_window).cast("bigint"))
    )


def _chain_blocks(
    changes: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's per-block histories by carrying forward the last value and version count."""
    tracked_values = F.struct(*tracked_cols)
    block_window = Window.partitionBy(*key).orderBy("block")
    block_summaries = changes.groupBy(*key, "block").agg(
        F.min_by(tracked_values, "version_no").alias("opening"),
        F.max_by(tracked_values, "version_no").alias("closing"),
        F.count("*").alias("versions"),
    )
    matches_previous = F.col("opening").eqNullSafe(F.col("carried")).cast("bigint")
    offset = F.sum(F.col("versions") - matches_previous).over(block_window) - F.col(
        "versions"
    )
    block_state = block_summaries.withColumn(
        "carried", F.lag("closing").over(block_window)
    ).select(*key, "block", "carried", offset.alias("offset"))
    return (
        changes.join(block_state, [*key, "block"])
        .withColumn("previous", F.coalesce("previous", "carried"))
        .filter(~tracked_values.eqNullSafe(F.col("previous")))
        .withColumn("version_no", F.col("offset") + F.col("version_no"))
    )
