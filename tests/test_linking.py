"""Test that store token clustering finds complete connected components for any graph topology."""

import random

from tests.support import fact, create_df, key, values
from tillhouse.operators import linking
from tillhouse.operators.components import connected_components
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.tables import FACT_SALES


def test_clustering_handles_long_chain_hot_key_and_nil_uuid(spark):
    chained_stores = list(range(1, 1001))
    hot_key_stores = range(2000, 2500)
    isolated_stores = range(3000, 3003)
    random.Random(5).shuffle(chained_stores)
    facts = [
        fact(store, 10 + index + offset)
        for index, store in enumerate(chained_stores)
        for offset in (0, 1)
    ]
    facts += [fact(store, 5, None, None) for store in hot_key_stores]
    facts += [fact(store, 0) for store in (*isolated_stores, 1, 2000)]
    materialized_dfs = []

    with ScratchFolder(spark) as scratch:

        def materialize_and_track(df):
            materialized_dfs.append(scratch.keep(df))
            return materialized_dfs[-1]

        clusters = values(
            linking.cluster_store_tokens(
                create_df(spark, FACT_SALES, facts), materialize_and_track
            ),
            "*",
        )

    assert clusters == [
        *((key(store), key(1), 1000) for store in sorted(chained_stores)),
        *((key(store), key(2000), 500) for store in hot_key_stores),
        *((key(store), key(store), 1) for store in isolated_stores),
    ]
    assert len(materialized_dfs) < 40


def test_connected_components_of_random_graph_without_broadcasts(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(8)
    edges = [
        (subgraph_start + rng.randrange(12), subgraph_start + rng.randrange(12))
        for subgraph_start in range(0, 2400, 12)
        for _ in range(rng.randrange(20))
    ]
    roots = {node: node for edge in edges for node in edge}
    for left, right in edges * 12:
        roots[left] = roots[right] = min(roots[left], roots[right])

    with ScratchFolder(spark) as scratch:
        components_df = connected_components(
            create_local_dataframe(spark, edges, "left long, right long"), scratch.keep
        )
        assert sorted(values(components_df, "node", "root")) == sorted(
            (node, root) for node, root in roots.items() if node != root
        )
