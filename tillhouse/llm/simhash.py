"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.functions.evaluation import make_unique_column_name
from tillhouse.llm.anchors import TILE_ROWS, find_near_duplicate_edges
from tillhouse.llm.arrays import lengths_to_offsets, expand_ranges
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.words import NON_WHITESPACE, Words
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import skew_aware_join
from tillhouse.sources.scratch import ScratchFolder, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in over half its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A shingle is a sequence of
    consecutive words joined by spaces, weighted by its frequency. A text shorter than
    ``shingle_words`` forms one shingle. A text with no words, including null, has fingerprint zero.
    """
    return apply_text_udf(spark, partial(_fingerprint_block, shingle_words), "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, `fingerprint`, and the ``component_id`` of its group.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. The component id is the group's smallest id, and is null only if all its ids
    are null. Fingerprints are deduplicated before the search, so exact duplicates add no search
    cost. Texts with no words fall into one group. Duplicate rows are all returned.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
        )
    )
    groups = _find_group_representatives(
        fingerprints, F.col("doc_id"), max_distance, tile_rows
    )
    return skew_aware_join(fingerprints, groups, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", F.coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by the text hash, and
    then arbitrarily.
    """
    key_exprs = {
        make_unique_column_name("has_no_id", docs): F.col("doc_id").isNull(),
        make_unique_column_name("id", docs): F.coalesce("doc_id", F.lit(0)),
        make_unique_column_name("hash", docs): F.xxhash64("text"),
    }
    keyed_docs = docs.withColumns(key_exprs)
    key_cols = list(key_exprs)
    rank_col = make_unique_column_name("copy", docs)
    fingerprint_expr = fingerprint(docs.sparkSession, shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        keyed_docs.select(F.struct(*key_cols).alias("identity"), fingerprint_expr)
    )
    groups = _find_group_representatives(
        fingerprints, F.col("identity"), max_distance, TILE_ROWS
    )
    duplicates = skew_aware_join(fingerprints, groups, ["fingerprint"]).filter(
        "identity != first"
    )
    # Deduplicate to avoid join skew: exact duplicates with a null id all share one join key.
    keys_to_drop = duplicates.select("identity.*").distinct()

    # Spark applies this rank filter before and after the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy("doc_id"))
    deduplicated = keyed_docs.withColumn(rank_col, row_number).filter(
        F.col(rank_col) == 1
    )
    return deduplicated.join(keys_to_drop, key_cols, "left_anti").drop(
        *key_cols, rank_col
    )


def _find_group_representatives(
    fingerprints: DataFrame, order: Column, max_distance: int, tile_rows: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to ``first``, the group's minimum ``order``."""
    with ScratchFolder(fingerprints.sparkSession) as scratch:
        agg_exprs = F.min(order).alias("first"), F.count("*").alias("rows")
        distinct = scratch.keep(fingerprints.groupBy("fingerprint").agg(*agg_exprs))
        edges = find_near_duplicate_edges(
            distinct, max_distance, scratch.keep, tile_rows
        )
        roots = connected_components(edges, scratch.keep).toDF("fingerprint", "root")
        with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        groups = with_roots.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("rows").alias("n")
        )
        duplicate_groups = scratch.keep(groups.filter("n > 1").drop("n"))
        members = skew_aware_join(
            with_roots.select("fingerprint", "root"),
            duplicate_groups,
            ["root"],
            like=roots,
        )
        return materialize(members.drop("root"))


def _fingerprint_block(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts, NON_WHITESPACE, lower_ascii=True)
    spellings = words.spellings()
    counts = words.counts()
    n_shingles = np.maximum(counts - shingle_words + 1, counts > 0)
    text_indices, starts = expand_ranges(
        words.bounds[:-1], words.bounds[:-1] + n_shingles
    )
    ends = np.minimum(starts + shingle_words, words.bounds[1:][text_indices])

    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(text_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        hashes = _hash_shingles(spellings, starts[batch], ends[batch])
        _accumulate_bit_counts(bit_counts, text_indices[batch], hashes)
    bits = 2 * bit_counts.reshape(len(texts), 64) > n_shingles[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _hash_shingles(
    spellings: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    words = spellings.take(expand_ranges(starts, ends)[1])
    word_lists = pa.LargeListArray.from_arrays(lengths_to_offsets(ends - starts), words)
    shingles = pc.binary_join(word_lists, pa.scalar(b" ", words.type)).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(shingles)
    )


def _accumulate_bit_counts(
    bit_counts: np.ndarray, text_indices: np.ndarray, hashes: np.ndarray
) -> None:
    """Accumulate set-bit counts per text, using byte histograms to take 8 passes instead of 64."""
    start, end = text_indices[0], text_indices[-1] + 1
    bin_offsets = (text_indices - start) * 256
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            bin_offsets + values, minlength=(end - start) * 256
        ).reshape(-1, 256)
        bit_counts[start:end, byte_idx] += histograms @ _BYTE_TO_BITS
