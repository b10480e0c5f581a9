"""Test SimHash fingerprints and anchor-based grouping against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    assert_preserves_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm.anchors import assign_anchors, find_near_duplicate_edges
from tillhouse.llm.simhash import drop_near_duplicates, find_near_duplicates
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialize


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_reachable_nodes(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return components


def reference_groups(fingerprints, distance=3):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    return find_reachable_nodes(fingerprints, edges)


def reference_components(rows):
    """Yield (doc_id, unsigned fingerprint, minimum doc_id in the group) for each row."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({fp for _, fp in fingerprints})
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in groups[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


def corpus():
    words = generate_text("base", 900).split()
    overlapping_docs = [
        (100 - n, " ".join(words[3 * n : 700 + 3 * n])) for n in range(60)
    ]
    duplicates = [
        (200 + n, generate_text("copied").upper() if n else generate_text("copied"))
        for n in range(150)
    ]
    return (
        overlapping_docs
        + duplicates
        + [(400 + n, generate_text(n, n + 1)) for n in range(40)]
        + make_edge_case_documents()
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 1024), (3, 1024), (3, 8), (4, 50)]
)
def test_edge_connectivity_matches_brute_force(spark, configure, distance, tile_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng, fingerprints = random.Random(distance), {0, -1, -(2**63), 2**63 - 1}

    def flip_random_bits(fp, positions, count):
        return fp ^ sum(
            -(2**63) if bit == 63 else 1 << bit for bit in rng.sample(positions, count)
        )

    for _ in range(250):
        base_fp = rng.getrandbits(64) - 2**63
        fingerprints |= {
            base_fp,
            flip_random_bits(base_fp, range(64), rng.randint(1, 5)),
        }
    fingerprints |= {
        flip_random_bits(base_fp, range(28, 64), rng.randint(2, 9)) for _ in range(300)
    }

    fingerprints_df = create_local_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, distance, materialize, tile_rows
    ).collect()
    assert find_reachable_nodes(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_skewed_anchor_with_estimated_grid_matches_brute_force(spark):
    rng = random.Random(0)
    fingerprints = {rng.getrandbits(21) << 32 | 0x5EED for _ in range(1200)}
    fingerprints_df = create_local_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, 3, materialize, tile_rows=256
    ).collect()
    assert find_reachable_nodes(fingerprints, edges) == reference_groups(fingerprints)


def test_each_fingerprint_half_has_one_primary_among_up_to_sixteen_anchors(spark):
    fingerprints_df = spark.range(1000).selectExpr("xxhash64(id) as fingerprint")
    assignments_df = assign_anchors(fingerprints_df, 3)
    assert set(
        collect_row_counts(assignments_df.filter("at_home"), "fingerprint").values()
    ) == {2}
    assert set(collect_row_counts(assignments_df, "fingerprint").values()) <= {
        2,
        17,
        32,
    }


def test_groups_match_reference_for_chains_duplicates_and_edge_cases(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    actual = find_near_duplicates(create_documents_df(spark, corpus())).collect()
    assert Counter(
        (doc_id, fp % 2**64, group) for doc_id, fp, group in actual
    ) == Counter(reference_components(corpus()))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = (
        corpus()
        + [(7000, generate_text("repeated"))] * 3
        + [(None, generate_text("repeated"))]
    )
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)

    assert_preserves_columns(deduplicated_df, docs_df)
    groups = zip(rows, reference_components(rows), strict=True)
    expected = {row for row, (doc_id, _, group) in groups if doc_id == group}
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_deduplication_prefers_non_null_ids(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = (
        [(None, generate_text("copied"))] * 300
        + [(9, generate_text("copied"))]
        + [(None, generate_text("other"))] * 2
    )
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(9, generate_text("copied")), (None, generate_text("other"))]
    )
