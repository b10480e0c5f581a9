"""Detect benchmark contamination using suffix arrays built over the training documents.

The corpus is indexed within its input partitions, in shards of a few megabytes, and every suffix
of every benchmark item is searched in every shard. No text is shuffled, so duplicates and
frequently quoted passages do not create hot keys. Words are runs of digits, case-insensitive ASCII
letters and non-ASCII characters. Positions are zero-based word offsets.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import make_unique_column_name
from tillhouse.llm.arrays import (
    list_array,
    dictionary_encode,
    offsets_to_row_indices,
    struct_array,
)
from tillhouse.llm.suffix_array import NO_MATCH, SuffixArray
from tillhouse.llm.tasks import (
    Batches,
    apply_text_udf,
    select_id_and_text,
    map_batches,
    iter_text_blocks,
    sanitize_text,
)
from tillhouse.llm.words import ALPHANUMERIC, Words
from tillhouse.sources.scratch import materialize

WINDOW_WORDS = 10
ITEM_BLOCK_BYTES = 16 << 20

_SHARD_BYTES = 4 << 20
_MATCH_FIELDS = "start: long, length: long, item_id: string, item_start: long"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches`` and ``n_hit`` (matched word count) for each row.

    A match is a maximal run of words shared by the document and a benchmark item (``item_id``,
    ``text``). Its fields are ``start``, ``length``, ``item_id`` (as a string) and ``item_start``.
    It spans at least ``window`` words, or an entire item if that is shorter. Matches are sorted by
    these fields, and tied or overlapping matches are all retained.

    The benchmark is broadcast in blocks of at most ``item_block_bytes`` plus one item, and each
    block requires one pass over the corpus. Null and empty texts have no words or matches. A null
    ``item_id`` becomes an empty string, and items are deduplicated. Duplicate documents and
    documents with a null ID each get their own row.
    """
    annotated = _with_matches(
        select_id_and_text(docs), "found", benchmark, window, item_block_bytes
    )
    report = annotated.select("doc_id", "found.*").withColumn(
        "matches", F.array_sort("matches")
    )
    return report.withColumn("n_hit", _count_covered_words(F.col("matches")))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, preserving all input columns."""
    result_col = make_unique_column_name("found", docs)
    annotated = _with_matches(docs, result_col, benchmark, window, item_block_bytes)
    return annotated.filter(F.size(F.col(result_col)["matches"]) == 0).drop(result_col)


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, item_block_bytes: int = ITEM_BLOCK_BYTES
) -> DataFrame:
    """Locate each item's longest exact match in the corpus, with no minimum length.

    The columns are ``item_id``, ``length``, ``doc_id``, ``start`` and ``item_start``. Ties are
    broken by the last three, ascending. Items that share no words with the corpus are omitted.
    """
    schema = "item_id string, length long, doc_id long, start long, item_start long"
    shard_matches = [
        map_batches(
            select_id_and_text(docs), partial(_find_longest_per_shard, items), schema
        )
        for items in _broadcast_item_blocks(benchmark, item_block_bytes)
    ]
    best_match = F.min(
        F.struct((-F.col("length")).alias("lack"), "doc_id", "start", "item_start")
    )
    return (
        reduce(DataFrame.union, shard_matches)
        .groupBy("item_id")
        .agg(F.max("length").alias("length"), best_match.alias("best"))
        .select("item_id", "length", "best.doc_id", "best.start", "best.item_start")
    )


class _Sequence(NamedTuple):
    """Texts encoded as one array of word IDs, with a unique sentinel after each text."""

    symbols: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sequence":
        words = Words(texts, ALPHANUMERIC, lower_ascii=True)
        word_ids, vocabulary = dictionary_encode(words.spellings())
        ordinals = np.arange(len(texts) + 1)
        symbols = np.insert(word_ids, words.bounds[1:], len(vocabulary) + ordinals[:-1])
        return cls(symbols, words.bounds + ordinals, vocabulary)

    def as_query(self, vocabulary: pa.Array) -> np.ndarray:
        """Remap the symbols to the word IDs of another vocabulary."""
        id_mapping = (
            pc.index_in(self.vocabulary, vocabulary).fill_null(NO_MATCH).to_numpy()
        )
        return np.append(id_mapping, NO_MATCH).take(self.symbols, mode="clip")

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = self.bounds.searchsorted(positions, "right") - 1
        return text_indices, positions - self.bounds[text_indices]


def _broadcast_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Hash-partition the items into size-limited blocks and broadcast their IDs and words."""
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    )
    items = items.distinct()
    item_bytes = F.octet_length("item_id") + F.octet_length("text")

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))

    num_blocks, is_oversized = 1, (
        F.sum(item_bytes) - F.max(item_bytes) > block_bytes
    ).alias("too_large")
    while (
        not items.groupBy(assign_block(num_blocks))
        .agg(is_oversized)
        .filter("too_large")
        .isEmpty()
    ):
        num_blocks *= 2
    for block_index in range(num_blocks):
        table = items.filter(assign_block(num_blocks) == block_index).toArrow()
        item_ids, texts = (column.combine_chunks() for column in table.columns)
        yield benchmark.sparkSession.sparkContext.broadcast(
            (item_ids, _Sequence.of(texts))
        )


def _with_matches(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    result_type = f"struct<n_words: long, matches: array<struct<{_MATCH_FIELDS}>>>"
    for block_index, items in enumerate(_broadcast_item_blocks(benchmark, block_bytes)):
        search = partial(_find_matches_per_text, items, window)
        result = apply_text_udf(docs.sparkSession, search, result_type, _SHARD_BYTES)
        if block_index:
            # Materialize the previous pass so that no task holds both blocks in memory.
            docs = materialize(docs)
            result = result.withField(
                "matches", F.concat(F.col(result_col)["matches"], result["matches"])
            )
        docs = docs.withColumn(result_col, result)
    return docs


def _search_shard(shard: _Sequence, block: Broadcast, window: int | None) -> pa.Table:
    """Search a shard for a block of items. With no window, return each item's longest matches."""
    item_ids, items = block.value
    index = SuffixArray(shard.symbols)
    query = items.as_query(shard.vocabulary)
    hits = index.search(query, window or WINDOW_WORDS)
    if window:
        min_lengths = np.minimum(np.diff(items.bounds) - 1, window)
    else:
        min_lengths = np.maximum.reduceat(hits.lengths, items.bounds[:-1])
    suffixes = np.flatnonzero(
        hits.lengths >= np.maximum(min_lengths, 1)[offsets_to_row_indices(items.bounds)]
    )
    item_positions, shard_positions, length = index.maximal_matches(
        query, hits, suffixes
    )
    (item_index, item_start), (text_index, start) = items.locate(
        item_positions
    ), shard.locate(shard_positions)
    match_cols = dict(
        start=start,
        length=length,
        item_id=item_ids.take(item_index),
        item_start=item_start,
    )
    return pa.table({"text": text_index, **match_cols})


def _find_matches_per_text(
    items: Broadcast, window: int, texts: pa.Array
) -> pa.StructArray:
    shard = _Sequence.of(texts)
    matches = _search_shard(shard, items, window).sort_by("text")
    match_structs = matches.drop_columns("text").to_struct_array().combine_chunks()
    return struct_array(
        n_words=np.diff(shard.bounds) - 1,
        matches=list_array(matches["text"].to_numpy(), match_structs, len(texts)),
    )


def _find_longest_per_shard(items: Broadcast, batches: Batches) -> Iterator[dict]:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "item_start")]
    for doc_ids, texts in iter_text_blocks(batches, _SHARD_BYTES):
        matches = _search_shard(_Sequence.of(texts), items, None)
        matches = matches.append_column("doc_id", doc_ids.take(matches["text"]))
        matches = matches.sort_by(
            [("length", "descending"), *tie_breakers], null_placement="at_start"
        )
        _, first_indices = np.unique(
            dictionary_encode(matches["item_id"].combine_chunks())[0], return_index=True
        )
        yield matches.take(first_indices).to_pydict()


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        covered = acc["covered"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(covered.alias("covered"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("covered"), zero.alias("end")), merge_match
    )["covered"]
