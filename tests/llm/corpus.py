"""Small test corpora of synthetic texts, including deliberate edge cases."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.queries import resolve_tokenizer_path
from tillhouse.sources.frames import create_local_dataframe

_SYLLABLES = "an be ci do er fu ga hé in jo ku la mi ño op qu re ßa ti ur".split()
# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = """
    _site _template _lines _keys _found _salt _id _hash _copy site keys counts found row
    matches fingerprint first rank bucket whole n count end kept n_words spans hex rest payload
""".split()


def generate_text(seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents(long_words=40_000):
    """Return (doc_id, text) rows with nulls, blanks, Unicode, ties, duplicates and a long text."""
    unicode_text = "İstanbul ΟΔΟΣ e\u0301 \u0301 漢字かな 😀"
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c"),
        (9004, "One"),
        (9005, "two\u00a0 WORDS\u2003\n\n"),
        (9006, f"{unicode_text} nul\x00byte \x1c\x85 it's 12.5% <|endoftext|>x"),
        (9007, "x" * 30_000),
        (9008, generate_text("long", long_words)),
        (9009, generate_text("twice")),
        (9009, generate_text("twice")),
        (9009, generate_text("same id")),
        (None, generate_text("no id")),
        (None, None),
        (-5, generate_text("twice")),
    ]


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    """Build a DataFrame of up to three partitions, adding columns with conflicting or dotted names."""
    extra_columns = {name: F.lit(name) for name in _CONFLICTING_COLUMNS}
    extra_columns["a.b"] = F.create_map(F.lit(1), F.lit(2))
    return (
        create_local_dataframe(spark, rows, schema)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def collect_row_counts(df, *columns):
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def assert_preserves_columns(result_df, input_df):
    assert result_df.columns == input_df.columns
    assert set(collect_row_counts(result_df, *_CONFLICTING_COLUMNS)) <= {
        tuple(_CONFLICTING_COLUMNS)
    }


def read_sample_rows(folder, table, *columns):
    arrow_table = pq.read_table(folder / f"{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def reference_token_ids(tokenizer_name, rows):
    """Return the token ids of each full text, using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    texts = [text or "" for _, text in rows]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
