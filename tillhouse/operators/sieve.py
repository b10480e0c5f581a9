"""Shuffle-free Bloom filtering of rows by key, for key sets too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import Keep

_HASH = "_key_hash"

# Four bits per key and five keys per 64-bit word give a false positive rate of about 1%.
_KEYS_PER_BLOOM_WORD = 5
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH}, {n}) & 63))" for n in (40, 46, 52, 58)
)
# Caps the broadcast size. Beyond this capacity, the false positive rate increases.
_MOST_WORDS = 1 << 21


class KeyFilter:
    """A key set backed by materialized key hashes and a broadcast Bloom filter."""

    def __init__(self, hashes: DataFrame, key: Sequence[str], materialize: Keep):
        self._key, self._hashes = key, materialize(hashes)
        num_words = min(self._hashes.count() // _KEYS_PER_BLOOM_WORD + 1, _MOST_WORDS)
        word_index = F.pmod(_HASH, F.lit(num_words))
        mask = F.expr(_BLOOM_MASK_SQL)
        words = self._hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = F.broadcast(materialize(words))
        self._passes = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )

    def likely(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key passes the filter, including false positives. No shuffle."""
        return self._probe(df, "left_semi")

    def unrelated(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the filter, the complement of `likely`. No shuffle."""
        return self._probe(df, "left_anti")

    def checked(
        self, df: DataFrame, columns: Sequence[str], flag_col: str
    ) -> DataFrame:
        """Select ``columns`` from the `likely` rows, marking exact hash matches in ``flag_col``."""
        hashed = self.likely(df).select(*columns, F.xxhash64(*self._key).alias(_HASH))
        joined = hashed.join(
            self._hashes.withColumn(flag_col, F.lit(True)), _HASH, "left"
        )
        return joined.select(*columns, F.col(flag_col).isNotNull().alias(flag_col))

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn(_HASH, F.xxhash64(*self._key))
        return hashed.join(self._words, self._passes, how).drop(_HASH)


def build_key_filter(df: DataFrame, key: Sequence[str], materialize: Keep) -> KeyFilter:
    """Build a filter from the distinct keys in ``df``."""
    return KeyFilter(
        df.select(F.xxhash64(*key).alias(_HASH)).distinct(), key, materialize
    )


def build_duplicate_key_filter(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], materialize: Keep
) -> KeyFilter:
    """Build a filter from the incoming keys that already exist or occur more than once."""
    key_hash = F.xxhash64(*key).alias(_HASH)
    hashes = existing.select(key_hash, F.lit(False).alias("arrives")).union(
        incoming.select(key_hash, F.lit(True))
    )
    duplicate_flags = hashes.groupBy(_HASH).agg(
        (F.bool_or("arrives") & (F.count("*") > 1)).alias("shared")
    )
    return KeyFilter(duplicate_flags.filter("shared").select(_HASH), key, materialize)
