"""Test that packing preserves all tokens, respects sequence capacity and wastes little space."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
)
from tillhouse.llm.bin_slack import find_fullest_combination, plan_bins
from tillhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillhouse.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path

PIECES_SCHEMA = "doc_id long, piece int, length long"
LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=5)


def total(histogram):
    return sum(length * count for length, count in histogram.items())


def reference_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(BYTE_TOKENIZER, rows), strict=True
    ):
        ids = (*ids, 0)
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            yield doc_id, piece, max(end - capacity, 0), ids[
                max(end - capacity, 0) : end
            ]


def collect_validated_sequences(packed_rows, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 90))
def test_fullest_combination_is_optimal(histogram, capacity):
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    combination = find_fullest_combination(histogram, capacity)
    assert combination <= Counter(histogram)
    assert total(combination) == max(
        size for size in map(sum, candidates) if size <= capacity
    )


@given(LENGTH_HISTOGRAMS)
def test_plan_assigns_each_item_exactly_once(histogram):
    assigned_counts = Counter()
    for contents, n_bins in plan_bins(histogram, 40):
        assert 0 < total(contents) <= 40
        assigned_counts.update(
            {length: count * n_bins for length, count in contents.items()}
        )
    assert assigned_counts == histogram


def test_plan_beats_greedy_packing_on_billions_of_items():
    scale = 10**10
    assert plan_bins({4: 2 * scale, 3: 4 * scale}, 10) == [({4: 1, 3: 2}, 2 * scale)]


def test_documents_round_trip_through_packing(spark):
    rows = [(n, generate_text(n, n)) for n in range(150)] + make_edge_case_documents(
        long_words=3000
    )
    rows += [(200 + n, " the" * n) for n in (126, 127, 128, 255)]
    pieces_df = tokenize_and_split(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        0,
        capacity=128,
    )
    packed_df = pack_pieces(pieces_df, capacity=128)
    packed_rows = packed_df.collect()

    assert Counter(
        (row.doc_id, row.piece, row.start, tuple(np.frombuffer(row.ids, "<u4")))
        for row in packed_rows
    ) == Counter(reference_pieces(rows, 128))
    assert all(len(row.ids) == 4 * row.length for row in packed_rows)
    assert {
        row.sequence_id: tuple(row)[1:]
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            b"".join(p.ids for p in pieces),
            [p.doc_id for p in pieces],
            [p.offset for p in pieces],
        )
        for sequence_id, pieces in collect_validated_sequences(packed_rows, 128).items()
    }


def test_packs_skewed_lengths_tightly_and_independently_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(n, 0, rng.choice([7, 100, rng.randint(1, 70)])) for n in range(5000)]
    pieces_df = create_documents_df(spark, rows, PIECES_SCHEMA)
    packed_df = pack_pieces(pieces_df.withColumn("offset", pieces_df.row), 100)
    packed_rows = packed_df.collect()

    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert sorted(row[:3] for row in packed_rows) == rows
    assert (
        len(collect_validated_sequences(packed_rows, 100))
        <= 1.002 * sum(row[2] for row in rows) / 100 + 1
    )
    assert sorted(pack_pieces(pieces_df.repartition(7), 100).collect()) == sorted(
        packed_rows
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(
            create_documents_df(spark, [(1, 0, 5), (2, 0, length)], PIECES_SCHEMA), 100
        )
