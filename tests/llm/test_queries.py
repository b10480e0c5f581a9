"""Test the full-table queries and the pipeline on the sample corpus and an empty corpus."""

import hashlib
import zlib
from base64 import b32encode
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    collect_row_counts,
)
from tests.llm.test_credentials import reference_strong_spans
from tests.llm.test_packing import collect_validated_sequences, reference_pieces
from tests.llm.test_quality import plain_counts
from tests.llm.test_simhash import reference_components
from tests.support import assert_same_rows, run_duckdb_query
from tillhouse.llm import queries
from tillhouse.llm.sql import load_statement

QUERIES = [
    queries.texts_without_boilerplate,
    queries.quality_verdicts,
    queries.license_findings,
    queries.benchmark_overlap,
    queries.stored_token_ids,
    queries.credential_findings,
    queries.packed_pieces,
    queries.archived_pages,
    queries.near_duplicate_groups,
    queries.document_token_counts,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def sample(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(sample):
    return sorted(read_sample_rows(sample, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def empty_corpus(sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        table = pq.read_schema(sample / f"{name}.parquet").empty_table()
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("job", QUERIES, ids=lambda job: job.__name__)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "job", [queries.texts_without_boilerplate, queries.benchmark_overlap]
)
def test_matches_reference_sql(spark, sample, job):
    assert_same_rows(
        job(spark, sample), run_duckdb_query(sample, load_statement(job.__name__))
    )


def test_quality_verdicts(spark, sample, texts):
    actual = [row[:6] for row in queries.quality_verdicts(spark, sample).collect()]
    assert sorted(actual) == [
        (doc_id, *plain_counts(text)[:5]) for doc_id, text in texts
    ]


def test_license_findings(spark, sample, texts):
    license_phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "General Public License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "All-Rights-Reserved": "rights reserved",
    }
    matches_by_doc = dict(
        queries.license_findings(spark, sample).select("doc_id", "matches").collect()
    )
    for doc_id, text in texts:
        detected = {
            match.split(":")[0] for match in matches_by_doc[doc_id].split(",") if match
        }
        assert detected == {
            license for license, phrase in license_phrases.items() if phrase in text
        }


def test_stored_token_ids_and_counts(spark, sample, texts):
    encoded = [[*ids, 2] for ids in reference_token_ids(queries.WORD_TOKENIZER, texts)]
    start_offsets = accumulate(map(len, encoded[:-1]), initial=0)
    assert collect_row_counts(queries.stored_token_ids(spark, sample)) == Counter(
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(texts, start_offsets, encoded, strict=True)
    )
    assert collect_row_counts(queries.document_token_counts(spark, sample)) == Counter(
        (doc_id, len(text.encode()), len(ids) - 1, len(ids) - 1 > 2048)
        for (doc_id, text), ids in zip(texts, encoded, strict=True)
    )


def test_credential_findings(spark, sample, texts):
    def build_expected_row(doc_id, text):
        spans = reference_strong_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        )
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest.hexdigest(),
        )

    findings_df = queries.credential_findings(spark, sample).drop("spans")
    assert collect_row_counts(findings_df) == Counter(
        build_expected_row(*row) for row in texts
    )


def test_packed_pieces(spark, sample, texts):
    packed_rows = queries.packed_pieces(spark, sample).collect()
    assert sorted(row[:5] for row in packed_rows) == [
        (*piece_key, len(ids), checksum(ids))
        for *piece_key, ids in reference_pieces(texts, 2048)
    ]
    assert (
        len(collect_validated_sequences(packed_rows, 2048))
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )


def test_archived_pages(spark, sample):
    expected, first_id_by_html = Counter(), {}
    for page_id, html in sorted(read_sample_rows(sample, "pages", "page_id", "html")):
        first_id = first_id_by_html.setdefault(html, page_id)
        payload = html.encode()
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, *record_fields] += 1
    assert collect_row_counts(queries.archived_pages(spark, sample)) == expected


def test_near_duplicate_groups(spark, sample, texts):
    assert collect_row_counts(queries.near_duplicate_groups(spark, sample)) == Counter(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_components(texts)
    )


def test_pipeline_applies_every_stage_to_edge_case_corpus(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 200)) for n in range(200)]
    rows_to_drop = [
        *((300 + n, generate_text(n, 200).replace(" ", "### ")) for n in range(20)),
        (400, clean_rows[0][1].replace(" ", "  ")),
        (401, f"{generate_text('quoting', 150)} {generate_text('item', 12)}"),
    ]
    rows = [
        (doc_id, f"{text}\nShare this page", "site")
        for doc_id, text in clean_rows + rows_to_drop
    ]
    rows += [(doc_id, text, None) for doc_id, text in make_edge_case_documents()]
    labels = [(n, int(n < 300)) for n in range(310)]
    tables = {
        "documents": create_documents_df(
            spark, rows, "doc_id long, text string, source string"
        ),
        "labels": create_documents_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_documents_df(
            spark, [(1, generate_text("item", 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    packed_rows = corpus_pipeline.run(spark, tmp_path, tmp_path / "out").collect()

    def collect_stage_output(name, *columns):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert set(tables["documents"].columns) <= set(stage_df.columns)
        return collect_row_counts(stage_df, *columns)

    valid_edge_case_rows = [
        row for row in make_edge_case_documents() if len((row[1] or "").split()) >= 20
    ]
    filtered_rows = clean_rows + rows_to_drop[-2:] + valid_edge_case_rows
    deduplicated_rows = [
        row
        for row in filtered_rows
        if row[0] != 400 and row != (9009, generate_text("twice"))
    ]
    decontaminated_rows = [row for row in deduplicated_rows if row[0] != 401]
    assert collect_stage_output("quality_rules", "doc_id") == Counter(
        row[:1] for row in filtered_rows
    )
    assert collect_stage_output("line_dedup", "doc_id", "text", "n_chars") == Counter(
        (*row, len(row[1])) for row in filtered_rows
    )
    assert collect_stage_output("near_dedup", "doc_id", "text") == Counter(
        deduplicated_rows
    )
    assert collect_stage_output("decontamination", "doc_id", "text") == Counter(
        decontaminated_rows
    )
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*piece_key, len(ids), checksum(ids))
        for *piece_key, ids in reference_pieces(decontaminated_rows, 2048)
    )
    collect_validated_sequences(packed_rows, 2048)
