"""Count tokens per document without encoding the documents."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import list_array, dictionary_encode, struct_array
from tillhouse.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_text_blocks,
)
from tillhouse.llm.tokenizing import BroadcastTokenizer
from tillhouse.operators.skew import skew_aware_join
from tillhouse.sources.folders import Location
from tillhouse.sources.scratch import materialize

BROADCAST_PRE_TOKENS = 250_000

_MAX_BROADCAST_PRE_TOKEN_BYTES = 64
# Sample size for identifying common pre-tokens. The choice of sample does not affect the counts.
_SAMPLE_DOCS = 20_000
_FREQUENCIES_SCHEMA = """
    doc_id long, n_bytes long, common_tokens long,
    rest array<struct<pre_token: binary, frequency: long>>
"""


def count_tokens(
    docs: DataFrame,
    tokenizer_path: Location,
    broadcast_pre_tokens: int = BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each row.

    A tokenizer model splits each pre-token into subword pieces independently, so piece counts
    are computed once per distinct pre-token, joined to per-document frequencies, and summed.

    A few pre-tokens dominate any corpus and would skew that join. Up to ``broadcast_pre_tokens``
    common ones are therefore resolved by a map-side broadcast lookup, and only the remainder are
    shuffled. Both paths produce exact counts.

    No special tokens are added, but one that appears in the text counts as that token. Null texts
    are treated as empty. Duplicate rows and rows with a null id each produce their own result.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    if not tokenizer.load().counts_by_pre_token():
        raise ValueError(
            f"the tokens of {tokenizer_path} depend on more than their pre-tokens"
        )
    texts = select_id_and_text(docs)
    common_piece_counts = _collect_common_piece_counts(
        texts, tokenizer, broadcast_pre_tokens
    )
    frequencies = materialize(
        _compute_frequencies(texts, tokenizer, common_piece_counts).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    rare_pre_tokens = frequencies.select("row", F.inline("rest"))
    piece_counts = materialize(
        _with_piece_counts(rare_pre_tokens.select("pre_token").distinct(), tokenizer)
    )
    rare_token_counts = (
        skew_aware_join(rare_pre_tokens, piece_counts, ["pre_token"])
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rest_tokens"))
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rest_tokens", F.lit(0))
    return frequencies.join(rare_token_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _collect_common_piece_counts(
    texts: DataFrame, tokenizer: BroadcastTokenizer, limit: int
) -> dict[bytes, int]:
    """Collect piece counts for the short pre-tokens with the highest sampled document frequency."""
    sample = texts.sample(min(1.0, _SAMPLE_DOCS / max(texts.count(), 1)), seed=0)
    pre_tokens = _compute_frequencies(sample, tokenizer, {}).select(F.inline("rest"))
    short_pre_tokens = pre_tokens.filter(
        F.length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    doc_frequencies = short_pre_tokens.groupBy("pre_token").count().filter("count > 1")
    table = _with_piece_counts(
        doc_frequencies.orderBy(F.desc("count")).limit(limit), tokenizer
    ).toArrow()
    return dict(
        zip(table["pre_token"].to_pylist(), table["pieces"].to_pylist(), strict=True)
    )


def _with_piece_counts(
    distinct_pre_tokens: DataFrame, tokenizer: BroadcastTokenizer
) -> DataFrame:
    def count_pieces(batches: Batches) -> Iterator[dict]:
        for pre_tokens in (batch["pre_token"] for batch in batches):
            yield dict(
                pre_token=pre_tokens, pieces=tokenizer.load().count_pieces(pre_tokens)
            )

    return map_batches(
        distinct_pre_tokens.select("pre_token"),
        count_pieces,
        "pre_token binary, pieces long",
    )


def _compute_frequencies(
    texts: DataFrame, tokenizer: BroadcastTokenizer, common: dict[bytes, int]
) -> DataFrame:
    """Compute each text's token count for ``common`` pre-tokens and frequencies for the rest."""
    common_broadcast = texts.sparkSession.sparkContext.broadcast(common)
    return map_batches(
        texts,
        partial(_count_pre_tokens, tokenizer, common_broadcast),
        _FREQUENCIES_SCHEMA,
    )


def _count_pre_tokens(
    tokenizer: BroadcastTokenizer, common: Broadcast, batches: Batches
) -> Iterator[dict]:
    for doc_ids, texts in iter_text_blocks(batches):
        pre_tokens = tokenizer.load().pre_tokens(texts)
        codes, dictionary = dictionary_encode(pre_tokens.spellings())
        packed_keys, frequencies = np.unique(
            pre_tokens.owners() << 32 | codes, return_counts=True
        )
        row_indices = packed_keys >> 32
        codes = packed_keys & 0xFFFFFFFF

        common_counts = map(
            common.value.get, dictionary.to_numpy(zero_copy_only=False), repeat(0)
        )
        piece_counts = np.fromiter(common_counts, np.int64, len(dictionary))[codes]
        is_rare = piece_counts == 0
        rare_pre_tokens = struct_array(
            pre_token=dictionary.take(codes[is_rare]), frequency=frequencies[is_rare]
        )
        yield dict(
            doc_id=doc_ids,
            n_bytes=pc.binary_length(texts),
            common_tokens=np.bincount(
                row_indices, frequencies * piece_counts, len(texts)
            ).astype(np.int64),
            rest=list_array(row_indices[is_rare], rare_pre_tokens, len(texts)),
        )
