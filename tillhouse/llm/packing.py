"""Pack tokenized documents into training sequences, splitting only those that are too long."""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import binary_array, lengths_to_offsets, expand_ranges
from tillhouse.llm.bin_slack import BinPattern, plan_bins
from tillhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_text_blocks,
)
from tillhouse.llm.tokenizing import BroadcastTokenizer
from tillhouse.sources.folders import Location
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, per_bin long, first_bin long, offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: Location,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it if it exceeds ``capacity`` tokens.

    The first piece holds the remainder and the others are full. Each has a ``doc_id``, a ``piece``
    index, its token ``start`` and ``length`` within the document, and the token ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text produces only ``end_id``. Every
    row is treated as a separate document, including duplicates and rows with a null id.
    """
    split_batches = partial(
        _tokenize_and_split_batches,
        BroadcastTokenizer(docs.sparkSession, tokenizer_file),
        end_id,
        capacity,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_id_and_text(docs), split_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` using minimum bin slack packing.

    A single plan for the whole corpus maps the n-th piece of each length to a slot. It is built
    from the ``length`` histogram, which has at most ``capacity`` rows. Sequences are numbered
    from zero and filled without gaps.

    Pieces of equal length are ranked deterministically by ``doc_id`` and ``piece``, and each
    duplicate gets its own slot. Other columns are preserved, but existing ``sequence_id`` and
    ``offset`` columns are replaced. Raises ``ValueError`` if a length is null or outside the
    range 1 to ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Each pattern halves the remaining count of some length, so capacity bounds the slot count.
    slots = create_local_dataframe(
        pieces.sparkSession,
        _generate_slots(plan_bins(histogram, capacity)),
        _SLOTS_SCHEMA,
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    return (
        _rank_by_length(pieces, histogram)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank and rank < end_rank")
        .select(
            "whole.*",
            (F.col("first_bin") + F.expr("(rank - first_rank) div per_bin")).alias(
                "sequence_id"
            ),
            (F.col("offset") + rank_in_slot % F.col("per_bin") * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into a row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split_batches(
    tokenizer: BroadcastTokenizer, end_id: int, capacity: int, batches: Batches
) -> Iterator[dict]:
    for doc_ids, texts in iter_text_blocks(batches):
        ids, bounds = tokenizer.load().encode(texts, end_id)
        n_full_pieces, remainders = np.divmod(np.diff(bounds) - 1, capacity)
        text_indices, piece_indices = expand_ranges(
            np.zeros_like(n_full_pieces), n_full_pieces + 1
        )
        lengths = np.where(piece_indices == 0, remainders[text_indices] + 1, capacity)
        piece_bounds = lengths_to_offsets(lengths)
        yield dict(
            doc_id=doc_ids.take(text_indices),
            piece=piece_indices,
            start=piece_bounds[:-1] - bounds[text_indices],
            length=lengths,
            ids=binary_array(ids, piece_bounds),
        )


def _generate_slots(plan: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the piece rank range and bin placement for each length in each pattern."""
    next_rank, first_bin = Counter(), 0
    for length_counts, n_bins in plan:
        offset = 0
        for length, count in sorted(length_counts.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + n_bins * count, count, first_bin, offset
            next_rank[length] += n_bins * count
            offset += length * count
        first_bin += n_bins


def _rank_by_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign a zero-based ``rank`` within each ``length``, nesting the input row in ``whole``.

    Lengths can be heavily skewed, especially toward full pieces. Each length is therefore salted
    into hash buckets, which are ranked independently and offset by the prefix sums of their
    sizes. This limits the partitions of both windows to about the square root of the row count.
    """
    bucket_rows = isqrt(sum(histogram.values())) + 1
    bucket_counts = [
        (length, -(-count // bucket_rows)) for length, count in histogram.items()
    ]
    buckets = create_local_dataframe(
        pieces.sparkSession, bucket_counts, "length long, buckets long"
    )
    salted = (
        pieces.select("length", F.struct("*").alias("whole"))
        .join(F.broadcast(buckets), "length")
        .withColumn(
            "bucket", F.pmod(F.xxhash64("whole.doc_id", "whole.piece"), "buckets")
        )
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets = (
        salted.groupBy("length", "bucket").count().withColumn("end", running_total)
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "whole.doc_id", "whole.piece"
    )
    return (
        salted.withColumn("number", F.row_number().over(bucket_window))
        .join(bucket_offsets, ["length", "bucket"])
        .select("whole", "length", (F.col("end") - F.col("number")).alias("rank"))
    )
