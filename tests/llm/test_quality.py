"""Test that rule statistics are exact and the isolation forest detects unseen low-quality text."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_preserves_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    collect_row_counts,
)
from tillhouse.llm.isolation_forest import IsolationForest
from tillhouse.llm.quality import drop_low_quality, evaluate_quality
from tillhouse.llm.queries import read_corpus_table
from tillhouse.llm.rule_statistics import COUNT_FIELDS, count_block

LABELS_SCHEMA = "doc_id long, quality int"


def plain_counts(text):
    word_pattern, symbol_pattern = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(
        r"[#*$%&|<>]"
    )
    words = word_pattern.findall(text := text or "")
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(symbol_pattern.findall(text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(bool(symbol_pattern.search(word)) for word in words),
        sum(bool(re.search(r"[A-Za-z]|[^\x00-\x7F]", word)) for word in words),
        max(Counter(words).values(), default=0),
    )


TEXT_FRAGMENTS = [
    "a b c d ",
    "a ",
    "é",
    "#",
    "7",
    " ",
    "\n",
    "\r\n",
    "\u00a0",
    "\x1c",
    "😀",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
def test_statistics_match_reference_counts(texts):
    actual = count_block(pa.array(texts)).to_pylist()
    assert [tuple(row.values()) for row in actual] == list(map(plain_counts, texts))


def test_base_rule_thresholds_and_edge_cases_without_labels(spark):
    def make_repetitive_text(n_words):
        filler = [f"w{n}" for n in range(n_words - 18)]
        return " ".join([*"abcdefghi", *filler, *"abcdefghi"])

    rows = [
        (1, generate_text(1, 19)),
        (2, generate_text(2, 20)),
        (3, make_repetitive_text(59)),
        (4, make_repetitive_text(60)),
    ]
    rows += make_edge_case_documents()
    evaluated_df = evaluate_quality(
        create_documents_df(spark, rows), create_documents_df(spark, [], LABELS_SCHEMA)
    )

    def build_expected_row(doc_id, text):
        base_failed = doc_id in (1, 3) or plain_counts(text)[0] < 20
        return doc_id, *plain_counts(text), base_failed, not base_failed

    assert collect_row_counts(
        evaluated_df, "doc_id", *COUNT_FIELDS, "base_failed", "kept"
    ) == Counter(build_expected_row(*row) for row in rows)


def test_drops_unlabeled_low_quality_documents_despite_noisy_labels(spark):
    clean_rows = [(n, generate_text(n, 200)) for n in range(300)] + [
        (None, generate_text(0, 200))
    ] * 2
    low_quality_rows = [
        (n, generate_text(n, 200).replace(" ", "### ")) for n in range(300, 330)
    ]
    labels = [(n, int(n < 300)) for n in range(0, 330, 2)] + [
        (None, 0),
        (1, None),
        (2, 0),
        (4, 1),
    ]
    docs = create_documents_df(
        spark, clean_rows + low_quality_rows + [(400, None), (401, "")]
    )
    filtered_df = drop_low_quality(
        docs, create_documents_df(spark, labels, LABELS_SCHEMA), fit_rows=100
    )

    assert_preserves_columns(filtered_df, docs)
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(clean_rows)


def test_held_out_accuracy(spark, data_dir):
    folder = data_dir / "sf0.1"
    train_labels_df = read_corpus_table(spark, folder, "labels").filter(
        "doc_id % 2 = 0"
    )
    evaluated_df = evaluate_quality(
        read_corpus_table(spark, folder), train_labels_df
    ).filter("not base_failed")
    predictions = dict(evaluated_df.select("doc_id", "kept").collect())
    confusion_matrix = Counter(
        (quality, predictions[doc_id])
        for doc_id, quality in read_sample_rows(folder, "labels", "doc_id", "quality")
        if doc_id % 2 and doc_id in predictions
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_outlier_has_highest_anomaly_score():
    points = np.vstack((np.random.default_rng(1).normal(size=(255, 3)), [[9, -9, 9]]))
    scores = IsolationForest(points, trees=100, tree_rows=256).score(points)
    assert scores.argmax() == 255 and scores[255] > 0.75 and np.median(scores) < 0.5
