"""Test that suffix array search finds exactly the same matches as a brute-force comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_preserves_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tillhouse.llm.suffix_array import SuffixArray

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text("question", 30).split()
ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[15:]) + " and more"),
    (3, "Short, item!"),
    (4, "la " * 25),
    (5, " ".join(generate_text("long", 40_000).split()[-12:])),
    (None, "nul byte"),
    (6, None),
    (7, "?!"),
    (8, " ".join(random.Random(1).choices("yz", k=40))),
]
DOCS = [
    (
        1,
        f"{generate_text(1)} {'-'.join(QUESTION).replace('a', 'A')}\n{generate_text(2)}",
    ),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:19])),
    (4, "short"),
    (5, "item SHORT ITEM shorts item short_item"),
    (6, "la " * 300),
    (7, " ".join(random.Random(2).choices("yz", k=400))),
    *make_edge_case_documents(),
]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_matches(text, window):
    words = split_words(text)
    positions_by_word = defaultdict(list)
    matches = set()
    for position, word in enumerate(words):
        positions_by_word[word].append(position)
    for item_id, item_words in (
        (str(item_id or ""), split_words(text)) for item_id, text in ITEMS
    ):
        for item_start, word in enumerate(item_words):
            for start in positions_by_word[word]:
                if (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                ):
                    continue
                pairs = zip(
                    words[start : start + len(item_words)],
                    item_words[item_start:],
                    strict=False,
                )
                length = [
                    *(doc_word == item_word for doc_word, item_word in pairs),
                    False,
                ].index(False)
                if length >= min(window, len(item_words)):
                    matches.add((start, length, item_id, item_start))
    return tuple(sorted(matches))


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_matches_and_hit_counts_equal_reference(spark, block_bytes):
    docs = create_documents_df(spark, DOCS)
    benchmark_df = create_documents_df(spark, ITEMS, BENCHMARK_SCHEMA)
    rows = find_contamination(
        docs, benchmark_df, item_block_bytes=block_bytes
    ).collect()

    def build_expected_row(doc_id, text):
        matches = reference_matches(text, 10)
        matched_positions = {
            start + offset for start, length, *_ in matches for offset in range(length)
        }
        return doc_id, len(split_words(text)), matches, len(matched_positions)

    actual = [
        (row.doc_id, row.n_words, tuple(map(tuple, row.matches)), row.n_hit)
        for row in rows
    ]
    assert Counter(actual) == Counter(build_expected_row(*row) for row in DOCS)
    hit_counts = {row.doc_id: row.n_hit for row in rows}
    assert [hit_counts[doc_id] for doc_id in (1, 2, 3, 4, 5, 6, 9008)] == [
        30,
        0,
        10,
        0,
        4,
        300,
        12,
    ]


@pytest.mark.parametrize("items", [ITEMS, []])
def test_drops_only_contaminated_documents(spark, items):
    docs = create_documents_df(spark, DOCS)
    filtered_df = drop_contaminated(
        docs, create_documents_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert_preserves_columns(filtered_df, docs)
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(
        row for row in DOCS if not (items and reference_matches(row[1], 10))
    )


def test_finds_longest_match_per_item(spark):
    rows = [row for row in DOCS if row[0] not in (None, 1, 9008)]
    longest_by_item = {}
    for doc_id, text in rows:
        for start, length, item_id, item_start in reference_matches(text, 1):
            match = (-length, doc_id, start, item_start)
            longest_by_item[item_id] = min(longest_by_item.get(item_id, match), match)
    matches_df = find_longest_matches(
        create_documents_df(spark, rows),
        create_documents_df(spark, ITEMS, BENCHMARK_SCHEMA),
    )
    assert collect_row_counts(matches_df) == Counter(
        (item, -neg_length, *rest)
        for item, (neg_length, *rest) in longest_by_item.items()
    )
