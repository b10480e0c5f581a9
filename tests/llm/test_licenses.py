"""Test that licenses are detected anywhere in a text and size-based pruning misses no matches."""

from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm.license_templates import Template, default_templates
from tillhouse.llm.licenses import TemplateIndex, scan_licenses

INDEX = TemplateIndex(default_templates())


def get_longest_template(license):
    return max((text for name, text in default_templates() if name == license), key=len)


def find_licenses(text):
    [matches] = INDEX.scan(pa.array([text])).to_pylist()
    return [
        (match["license"], text[match["start"] : match["end"]]) for match in matches
    ]


def reference_matches(words, templates, min_dice):
    """Score every passage against every template, assuming single-spaced, one-letter words."""
    best_matches = {}
    for template_id, template in enumerate(templates):
        for start, last in combinations(range(len(words)), 2):
            passage_bigrams = Counter(pairwise(words[start : last + 1]))
            n_shared = (passage_bigrams & Counter(pairwise(template))).total()
            dice = 2 * n_shared / (passage_bigrams.total() + len(template) - 1)
            is_better = dice > best_matches.get((template_id, start), (0,) * 5)[3]
            first_bigram_matches = tuple(words[start : start + 2]) in pairwise(template)
            if dice >= min_dice and is_better and first_bigram_matches:
                best_matches[template_id, start] = (
                    2 * start,
                    2 * last + 1,
                    str(template_id),
                    dice,
                    n_shared,
                )
    non_overlapping = []
    for match in sorted(
        best_matches.values(), key=lambda match: (-match[3] * match[4], match)
    ):
        if all(
            match[1] <= other[0] or other[1] <= match[0] for other in non_overlapping
        ):
            non_overlapping.append(match)
    return sorted(non_overlapping)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from("abcx"), max_size=25), min_size=1, max_size=3),
    st.lists(st.lists(st.sampled_from("abc"), min_size=1, max_size=9), max_size=3),
    st.sampled_from([0.5, 0.8, 0.9, 1.0]),
)
def test_pruned_search_equals_exhaustive_search(texts, templates, min_dice):
    named_templates = [
        Template(str(template_id), " ".join(words))
        for template_id, words in enumerate(templates)
    ]
    actual = (
        TemplateIndex(named_templates, min_dice)
        .scan(pa.array(map(" ".join, texts)))
        .to_pylist()
    )
    assert [[tuple(match.values()) for match in matches] for matches in actual] == [
        reference_matches(words, templates, min_dice) for words in texts
    ]


def test_each_template_matches_only_its_own_license():
    for license, text in default_templates():
        assert [
            name
            for name, _ in find_licenses(
                f"{generate_text(1)}\n{text}\n{generate_text(2)}"
            )
        ] == [license]


def test_detects_edited_header_and_notice_spelling_variant():
    header = get_longest_template("BSD-3-Clause").replace(
        "the copyright holder", "Example Ltd"
    )
    notice = "RELEASED under\n the “MIT” Licence"
    text = (
        "😀 é\n# "
        + header.replace("\n", "\n# ")
        + f"\n{generate_text(3)} {notice}. {generate_text(4)}"
    )
    (header_license, header_text), notice_match = find_licenses(text)
    assert (
        header_license == "BSD-3-Clause"
        and header_text.startswith("Redistribution")
        and header_text.endswith("DAMAGE")
    )
    assert notice_match == ("MIT", notice)


def test_ignores_prose_with_license_keywords():
    assert (
        find_licenses(
            "She was licensed under the old law; all her rights were reserved."
        )
        == []
    )


def test_handles_edge_case_documents(spark):
    notices = " All rights reserved. Licensed under the Apache License, Version 2.0."
    rows = [*make_edge_case_documents(), (1, generate_text(1, 300_000) + notices * 500)]
    licenses_df = scan_licenses(create_documents_df(spark, rows))
    assert collect_row_counts(
        licenses_df.selectExpr("doc_id", "license", "dice", "size(matches)")
    ) == Counter(
        [(doc_id, None, None, 0) for doc_id, _ in rows[:-1]]
        + [(1, "Apache-2.0", 1.0, 1000)]
    )
