"""Word, symbol, line and repetition counts used by the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from tillhouse.llm.arrays import binary_array, dictionary_encode, row_sums, struct_array
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.words import NON_WHITESPACE, UTF8_START_BYTE, ByteClass, Words

REPEAT_WINDOW = 8

COUNT_FIELDS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside any 8-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_symbol_words": "words that hold a symbol",
    "n_letter_words": "words that hold an ASCII letter or a character beyond ASCII",
    "n_top_word": "occurrences of the most frequent word",
}

_SYMBOL = ByteClass(rb"[#*$%&|<>]")
_LETTER = ByteClass(rb"[A-Za-z\x80-\xFF]")
_NON_NEWLINE = ByteClass(rb"[^\n]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def rule_statistics(spark: SparkSession) -> Column:
    """Return a struct of `COUNT_FIELDS` for the full ``text``, all zero if it is null or empty."""
    fields = ", ".join(f"{name}: long" for name in COUNT_FIELDS)
    return apply_text_udf(spark, count_block, f"struct<{fields}>")


def count_block(texts: pa.Array) -> pa.StructArray:
    words = Words(texts, NON_WHITESPACE)
    word_ids = dictionary_encode(words.spellings())[0]
    text_indices = words.owners()
    is_symbol = _SYMBOL.mask(words.data)
    n_lines, n_distinct_lines = _count_lines(texts, words)

    def count_words_containing(byte_mask: np.ndarray) -> np.ndarray:
        return row_sums(np.logical_or.reduceat(byte_mask, words.starts), words.bounds)

    text_word_keys, occurrences = np.unique(
        text_indices << 32 | word_ids, return_counts=True
    )
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, text_word_keys >> 32, occurrences)
    return struct_array(
        n_words=words.counts(),
        word_chars=row_sums(
            words.in_word & UTF8_START_BYTE.mask(words.data), words.text_bounds
        ),
        n_symbols=row_sums(is_symbol, words.text_bounds),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=row_sums(
            _mark_repeated_windows(word_ids, text_indices), words.bounds
        ),
        n_lines=n_lines,
        n_symbol_words=count_words_containing(is_symbol),
        n_letter_words=count_words_containing(_LETTER.mask(words.data)),
        n_top_word=n_top_word,
    )


def _count_lines(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = Words(texts, _NON_NEWLINE)
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    text_line_keys = (lines.owners() << 32 | dictionary_encode(lines.spellings())[0])[
        has_word
    ]
    return (
        np.bincount(text_line_keys >> 32, minlength=len(texts)),
        np.bincount(np.unique(text_line_keys) >> 32, minlength=len(texts)),
    )


def _mark_repeated_windows(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in windows that repeat within the same text.

    Hashes only select candidate windows, which are then compared exactly.
    """
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_indices[:-last_offset] == text_indices[last_offset:])
    hashes = text_indices[starts].view(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes = hashes * _HASH_MULTIPLIER + word_ids[starts + offset].view(np.uint64)
    starts = starts[_is_repeated(pa.array(hashes))]

    positions = starts[:, None] + np.arange(REPEAT_WINDOW)
    windows = np.column_stack((text_indices[starts], word_ids[positions])).astype(
        np.int32
    )
    window_keys = binary_array(
        windows.ravel(), np.arange(len(starts) + 1) * windows.shape[1]
    )
    covered = np.zeros(len(word_ids), bool)
    covered[positions[_is_repeated(window_keys)]] = True
    return covered


def _is_repeated(values: pa.Array) -> np.ndarray:
    ids, _ = dictionary_encode(values)
    return np.bincount(ids)[ids] > 1
