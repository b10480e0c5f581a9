"""Split a block of texts into words without allocating a Python object per word."""

import re

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    offsets_to_row_indices,
)


class ByteClass:
    """A lookup table of the bytes matched by a regex character class."""

    def __init__(self, pattern: bytes):
        self._table = bytes(
            bool(re.match(pattern, bytes([byte]))) for byte in range(256)
        )

    def mask(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._table), bool)


NON_WHITESPACE = ByteClass(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = ByteClass(rb"[0-9A-Za-z\x80-\xFF]")
UTF8_START_BYTE = ByteClass(rb"[^\x80-\xBF]")


class Words:
    """The words in a block of texts, defined as maximal runs of bytes in a given `ByteClass`.

    ``data`` holds the concatenated text bytes, with per-text offsets in ``text_bounds``.
    ``starts`` and ``ends`` are each word's byte offsets in ``data``, and ``bounds`` holds the
    per-text offsets into those two arrays.
    """

    def __init__(
        self, texts: pa.Array, byte_class: ByteClass, lower_ascii: bool = False
    ):
        data, self.text_bounds = byte_view(texts)
        self.data = (
            np.frombuffer(data.tobytes().lower(), np.uint8) if lower_ascii else data
        )
        self.in_word = byte_class.mask(self.data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        return binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
