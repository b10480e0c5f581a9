"""Entity resolution for stores registered under several tokens, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import Keep
from tillhouse.operators.anomalies import find_duplicate_id_candidates
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import skew_aware_join

# Faulty tills send this id for unrelated sales.
NIL_ID = "00000000-0000-0000-0000-000000000000"


def cluster_store_tokens(facts: DataFrame, materialize: Keep) -> DataFrame:
    """Label each store token with its cluster's smallest token and size.

    Tokens that share a transaction id are linked, and each connected component is a cluster.
    """
    members = connected_components(_build_edges(facts, materialize), materialize).toDF(
        "store_token", "family_token"
    )
    clusters = materialize(
        members.groupBy("family_token").agg((F.count("*") + 1).alias("family_size"))
    )
    roots = clusters.withColumn("store_token", F.col("family_token"))
    linked = skew_aware_join(members, clusters, ["family_token"]).unionByName(roots)
    tokens = facts.select("store_token").distinct()
    return tokens.join(linked, "store_token", "left").select(
        "store_token",
        F.coalesce("family_token", "store_token").alias("family_token"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def _build_edges(facts: DataFrame, materialize: Keep) -> DataFrame:
    """Link each token to the smallest token with the same transaction id, avoiding all-pairs edges."""
    sales = facts.filter(F.col("transaction_id") != NIL_ID).select(
        "transaction_id", "store_token"
    )
    shared = materialize(find_duplicate_id_candidates(sales, materialize))
    min_tokens = shared.groupBy("transaction_id").agg(
        F.min("store_token").alias("left")
    )
    return skew_aware_join(shared, min_tokens, ["transaction_id"]).withColumnRenamed(
        "store_token", "right"
    )
