"""Queries that run each operator with its production settings on a full corpus table.

The corpus directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``. Large results, such as token ids, are reported as digests. Tokenizer files are
loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.boilerplate import drop_boilerplate
from tillhouse.llm.credentials import STRONG_DETECTORS, scan_credentials
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.packing import SEQUENCE_TOKENS, tokenize_and_split, pack_pieces
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tillhouse.sources.folders import Location, escape_glob
from tillhouse.sources.scratch import ScratchFolder, materialize

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0


def read_corpus_table(
    spark: SparkSession, tables: Location, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{os.fspath(tables)}/{name}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: Location | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def texts_without_boilerplate(spark: SparkSession, tables: Location) -> DataFrame:
    """Return each text without its source's boilerplate lines, and the number of lines dropped."""
    cleaned = drop_boilerplate(
        read_corpus_table(spark, tables), count_as="n_dropped_lines"
    )
    return cleaned.select("doc_id", "source", "text", "n_dropped_lines")


def quality_verdicts(spark: SparkSession, tables: Location) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    return evaluate_quality(
        read_corpus_table(spark, tables), read_corpus_table(spark, tables, "labels")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def license_findings(spark: SparkSession, tables: Location) -> DataFrame:
    """Return each document's best license match, if any, and all matches as license:start:end."""
    return scan_licenses(read_corpus_table(spark, tables)).select(
        "doc_id",
        "license",
        "dice",
        _array_size("matches").alias("n_matches"),
        _format_spans(F.col("matches"), "license").alias("matches"),
    )


def benchmark_overlap(spark: SparkSession, tables: Location) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    benchmark = read_corpus_table(spark, tables, "benchmark")
    item_ids = F.array_sort(F.array_distinct("matches.item_id"))
    return find_contamination(read_corpus_table(spark, tables), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(item_ids).alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def stored_token_ids(
    spark: SparkSession,
    tables: Location,
    output: Location | None = None,
    tokenizer_dir: Location | None = None,
) -> DataFrame:
    """Write the corpus as flat token files, then read them back and summarize each document."""
    output = output or ScratchFolder(spark).path
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, tables), output, tokenizer_path, WORD_END_ID
    )
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def credential_findings(spark: SparkSession, tables: Location) -> DataFrame:
    """Summarize the credentials found in each document.

    Returns counts of strong findings by kind, a digest of those findings, and all spans formatted
    as kind:start:end.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]
    return scan_credentials(read_corpus_table(spark, tables)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in strong_kinds),
        F.sha2(_format_spans(filter_spans(*strong_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, tables: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return each piece's sequence and offset."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(
        read_corpus_table(spark, tables), tokenizer_path, BYTE_END_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(
    spark: SparkSession, tables: Location, output: Location | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and summarize each page."""
    output = output or ScratchFolder(spark).path
    write_warc(read_corpus_table(spark, tables, "pages"), output)
    records = read_warc(spark, output).select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
    )
    return resolve_revisits(materialize(records), "page_id", "payload_bytes").select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, tables: Location) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its group."""
    groups = find_near_duplicates(read_corpus_table(spark, tables))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(
    spark: SparkSession, tables: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_corpus_table(spark, tables), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def _format_spans(spans: Column, label_field: str) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span[label_field], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")
