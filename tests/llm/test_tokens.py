"""Test token files and token counts against full-text encoding by the tokenizers library."""

import json
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    create_documents_df,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm import tokenizing
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import BlockTokenizer

ROWS = [
    (n * 37 % 101, generate_text(n, n).title()) for n in range(101)
] + make_edge_case_documents()
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x1f\x85\u00a0\u180e\u2003\u200b\u2028\u3000\ufeff\u0301'.,:;!?7İΣé漢😀\x00",
    *("  ", "the", "s", "'LL", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@cache
def tokenizers_of(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return BlockTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(block_tokenizer, reference_tokenizer, texts):
    ids, offsets = block_tokenizer.encode(pa.array(texts), 2)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    return expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_chunked_ids_and_pre_token_counts_match_full_text_encoding(name, texts):
    block_tokenizer, reference_tokenizer = tokenizers_of(name)
    expected = assert_same_ids(block_tokenizer, reference_tokenizer, texts)
    pre_tokens = block_tokenizer.pre_tokens(pa.array(texts))
    subword_counts = block_tokenizer.count_pieces(pre_tokens.spellings())
    token_counts = [
        subword_counts[start:end].sum() + 1
        for start, end in pairwise(pre_tokens.bounds)
    ]
    assert token_counts == list(map(len, expected))


def test_chunk_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_GENERATION_CHUNKS", 50)
    for seed in range(10):
        assert_same_ids(
            *tokenizers_of(BYTE_TOKENIZER),
            [generate_text(seed % 4), generate_text(seed)],
        )


def test_context_dependent_tokenizer_encodes_full_texts():
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    assert_same_ids(
        BlockTokenizer(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["one\ntwo three", "", "\tx"],
    )


@pytest.mark.parametrize("token", ["New York", "e.g."])
def test_chunking_does_not_split_added_tokens(token):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    reference_tokenizer.add_tokens([token])
    assert_same_ids(
        BlockTokenizer(reference_tokenizer.to_str()),
        reference_tokenizer,
        ["cities, e.g. New York."],
    )


@pytest.mark.parametrize("pre_tokenizer", [None, pre_tokenizers.WhitespaceSplit()])
def test_chunking_preserves_bpe_merges(pre_tokenizer):
    tokens = ["q", ".", " ", "q.", "q "]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    reference_tokenizer = Tokenizer(models.BPE(vocabulary, [("q", "."), ("q", " ")]))
    reference_tokenizer.pre_tokenizer = pre_tokenizer
    assert_same_ids(
        BlockTokenizer(reference_tokenizer.to_str()), reference_tokenizer, ["q. q q"]
    )


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_files_round_trip_in_order(spark, tmp_path, end_id, id_type):
    output_dir = tmp_path / "odd name %20"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    manifest = write_token_files(
        create_documents_df(spark, ROWS), output_dir, tokenizer_path, end_id, shards=4
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    ids = [tuple(np.frombuffer(row.ids, "<u4")) for row in stored_rows]
    doc_ids = [row.doc_id for row in stored_rows]
    expected = zip(ROWS, reference_token_ids(WORD_TOKENIZER, ROWS), strict=True)
    assert Counter(zip(doc_ids, ids, strict=True)) == Counter(
        (doc_id, (*expected_ids, end_id)) for (doc_id, _), expected_ids in expected
    )
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.n_tokens for row in stored_rows] == list(map(len, ids))
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *map(len, ids[:-1])]
    ).tolist()

    assert manifest["id_type"] == id_type and len(manifest["shards"]) == 4
    for shard in manifest["shards"]:
        flat_ids = np.memmap(output_dir / f"{shard['name']}.ids", id_type, "r")
        offsets = np.memmap(output_dir / f"{shard['name']}.offsets", "<u8", "r")
        expected_ids = ids[shard["doc_base"] :][: shard["n_docs"]]
        assert [
            tuple(flat_ids[start:end]) for start, end in pairwise(offsets)
        ] == expected_ids


def test_rejects_overwrite_and_detects_truncated_file(spark, tmp_path):
    docs_df = create_documents_df(spark, ROWS[:5])
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(docs_df, tmp_path, tokenizer_path, 2, shards=1)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, tmp_path, tokenizer_path, 2)
    [ids_path] = tmp_path.glob("*.ids")
    ids_path.write_bytes(ids_path.read_bytes()[:-2])
    with pytest.raises(Exception, match="shorter than its manifest"):
        read_token_files(spark, tmp_path).collect()


@pytest.mark.parametrize(
    ("name", "broadcast"),
    [(WORD_TOKENIZER, 100_000), (WORD_TOKENIZER, 0), (BYTE_TOKENIZER, 20)],
)
def test_counts_are_exact_for_any_broadcast_limit(spark, configure, name, broadcast):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts_df = count_tokens(
        create_documents_df(spark, ROWS), resolve_tokenizer_path(name), broadcast
    )
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(
            ROWS, reference_token_ids(name, ROWS), strict=True
        )
    )
