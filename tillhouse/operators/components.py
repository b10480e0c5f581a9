"""Distributed connected components, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import Keep
from tillhouse.operators.skew import skew_aware_join


def connected_components(input_edges: DataFrame, materialize: Keep) -> DataFrame:
    """Label each ``node`` of the ``left``-``right`` edges with its component's minimum as ``root``.

    Roots are omitted from the output. In each iteration a node takes its smallest neighbour as
    parent. Its parent edge is shortcut to the grandparent, and its other edges move to the parents
    of both endpoints (after Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components", 2019). The edge count never grows and each iteration halves the tree depth, so
    even a long chain converges quickly. Iteration stops when every component is a star.
    """
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("root")
    edges = materialize(
        input_edges.filter(F.col("left") != F.col("right"))
        .select(*endpoints)
        .distinct()
    )
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges = materialize(_propagate_min_labels(edges, parents))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _propagate_min_labels(edges: DataFrame, parents: DataFrame) -> DataFrame:
    with_parent = skew_aware_join(edges, parents, ["node"])
    joined = skew_aware_join(
        with_parent, parents.toDF("root", "beyond"), ["root"], "left", like=edges
    )
    is_parent_edge = F.col("root") == F.col("parent")
    src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
    dst = F.coalesce("beyond", "root")
    return (
        joined.groupBy(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        )
        .agg(F.max(~is_parent_edge | F.col("beyond").isNotNull()).alias("moved"))
        .filter(F.col("node") != F.col("root"))
    )
