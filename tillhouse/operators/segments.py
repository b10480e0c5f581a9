"""K-means segmentation of stores by trading hours and average transaction amount."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import Keep
from tillhouse.operators.aggregates import filter_dated, sale_day

FEATURES = ("morning_share", "evening_share", "weekend_share", "log_amount")

# Stop iterating once at most this fraction of stores would be reassigned.
_CONVERGENCE_THRESHOLD = 0.01
# Decimal sums are independent of row order, which keeps the centroids deterministic.
_DECIMAL_TYPE = "decimal(18,14)"

type Centres = dict[int, list[float]]


def store_features(facts: DataFrame, min_sales: int = 20) -> DataFrame:
    """Compute `FEATURES` for stores with at least ``min_sales`` dated, positive-amount sales."""
    hour = F.hour("transaction_time")
    sale_count = F.count("*")
    return (
        filter_dated(facts)
        .filter("amount > 0")
        .groupBy("store_token")
        .agg(
            (F.count_if(hour < 12) / sale_count).alias("morning_share"),
            (F.count_if(hour >= 18) / sale_count).alias("evening_share"),
            (F.count_if(F.weekday(sale_day()) >= 5) / sale_count).alias(
                "weekend_share"
            ),
            F.log10(F.sum("amount").cast("double") / sale_count).alias("log_amount"),
            sale_count.alias("sales"),
        )
        .filter(F.col("sales") >= min_sales)
        .drop("sales")
    )


def assign_segments(
    features: DataFrame, materialize: Keep, num_segments: int = 5
) -> DataFrame:
    """Add a zero-based ``segment`` to the output of `store_features`.

    Lower-numbered segments tend to have smaller transaction amounts. Lloyd's algorithm is
    initialized from equal-frequency buckets of ``log_amount`` rather than randomly as in MLlib,
    so results are deterministic. Each iteration lowers the cost, so it converges to a result no
    worse than the initial buckets. An iteration is one aggregation returning a row per segment.
    """
    sorted_features = features.orderBy("log_amount", "store_token")
    points = materialize(
        sorted_features.withColumns(
            {
                "part": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    labels = _distributed_ntile(points, num_segments)
    centroids, _ = _update_centroids(points, labels, labels)
    while centroids:
        new_labels = _nearest_centroid(centroids)
        new_centroids, reassigned_fraction = _update_centroids(
            points, new_labels, labels
        )
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            break
        labels = new_labels
        centroids = centroids | new_centroids
    return points.select(*features.columns, labels.cast("bigint").alias("segment"))


def _distributed_ntile(points: DataFrame, num_buckets: int) -> Column:
    """Compute a zero-based ``ntile`` from the sorted partitions' sizes, without a global window."""
    partition_stats = points.groupBy("part").agg(
        F.min("position").alias("start"), F.count("*").alias("size")
    )
    partitions = sorted(partition_stats.collect())
    bucket_size, remainder = divmod(
        sum(partition.size for partition in partitions), num_buckets
    )
    splits = list(
        accumulate(bucket_size + (i < remainder) for i in range(num_buckets - 1))
    )

    bucket, row_offset = F.lit(0), 0
    for partition in partitions:
        for split in splits:
            if row_offset <= split < row_offset + partition.size:
                bucket += (
                    F.col("position") >= partition.start + split - row_offset
                ).cast("int")
        row_offset += partition.size
    return bucket


def _nearest_centroid(centroids: Centres) -> Column:
    candidates = []
    for label, centroid in centroids.items():
        deltas = [
            F.col(name) - value for name, value in zip(FEATURES, centroid, strict=True)
        ]
        squared_distance = sum(delta * delta for delta in deltas)
        candidates.append(
            F.struct(squared_distance.alias("distance"), F.lit(label).alias("label"))
        )
    return F.array_min(F.array(candidates))["label"]


def _update_centroids(
    points: DataFrame, labels: Column, previous_labels: Column
) -> tuple[Centres, float]:
    """Return each segment's centroid and the fraction of stores whose label changed."""
    labelled = points.withColumns({"label": labels, "earlier": previous_labels})
    segment_stats = labelled.groupBy("label").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("label") != F.col("earlier")).alias("moved"),
        F.array([F.sum(F.col(name).cast(_DECIMAL_TYPE)) for name in FEATURES]).alias(
            "sums"
        ),
    )
    rows = segment_stats.collect()
    centroids = {
        row.label: [float(total / row.size) for total in row.sums] for row in rows
    }
    return centroids, sum(row.moved for row in rows) / max(
        sum(row.size for row in rows), 1
    )
