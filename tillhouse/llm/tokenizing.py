"""Tokenize blocks of texts with the `tokenizers` library, caching the result per distinct word.

Texts are split into chunks: a word with its leading whitespace, or the punctuation after a word.
Tokenizers that split at these boundaries encode a chunk the same way in any context, so only
chunks missing from the worker's cache are passed to the library. This produces the same ids as
encoding whole texts, several times faster.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import binary_array, byte_view, dictionary_encode
from tillhouse.llm.words import NON_WHITESPACE, ByteClass, Words
from tillhouse.sources.folders import Folder, Location

# The dtype of token ids packed into a binary DataFrame column.
ID_TYPE = np.dtype("<u4")

# Chunks per cache generation. Each worker holds two generations, about 100 MB in total.
_GENERATION_CHUNKS = 300_000
_MAX_CACHED_CHUNK_LENGTH = 40

# Never split after non-ASCII whitespace: a tokenizer may merge it with the spaces that follow.
_UNICODE_SPACES = [
    chr(code) for code in range(0x80, 0x3001) if chr(code).isspace() or code == 0x180E
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES
]
_PUNCTUATION = ".,:;!?"
_MARK = ByteClass(f"[{_PUNCTUATION}]".encode())
_ASCII_LETTER = ByteClass(rb"[A-Za-z]")
_PROBE_FRAGMENTS = ("the", "É", "7", ".", "'s", " ", "\n", "\N{NO-BREAK SPACE}")

# Sentinel bytes that never occur in UTF-8: a pre-token terminator and an added-token placeholder.
_END, _ADDED_TOKEN = b"\xff", b"\xfe"
_PRE_TOKEN_BYTE = ByteClass(rb"[^\xFF]")

# A split rule: returns the byte offsets at which to split a block into chunks.
type _Cut = Callable[[np.ndarray], np.ndarray]


class BroadcastTokenizer:
    """Reads a ``tokenizer.json`` file once and broadcasts it, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: Location):
        folder, file_name = os.path.split(path)
        tokenizer_json = Folder(spark, folder or ".").read_text(file_name)
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def load(self) -> "BlockTokenizer":
        """Return the per-process tokenizer, whose chunk cache is reused across tasks."""
        return _load_tokenizer(self._definition.value)


class BlockTokenizer:
    """Tokenizes with the library defaults, but without truncation, padding or extra special tokens.

    A split rule is enabled only if it preserves the pre-tokens and ids of a probe text containing
    every added token. If no rule qualifies, texts are tokenized whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        added_token_patterns = sorted(
            map(re.escape, added_tokens), key=len, reverse=True
        )
        self._split_at_added = re.compile(
            "|".join(added_token_patterns) or "(?!)"
        ).split

        fragment_triples = product([*_PROBE_FRAGMENTS, *added_tokens[:1]], repeat=3)
        tokens_in_context = (
            f"the{token}the{token} " for token in [*_PUNCTUATION, *added_tokens]
        )
        self._probe = pa.array(
            ["".join([*tokens_in_context, *map("".join, fragment_triples)])]
        )
        [self._probe_ids] = self._encode(self._probe.to_pylist())
        split_rules = list(
            filter(self._allows, (_find_word_ends, _find_punctuation_after_letters))
        )
        self._ids = _ChunkCache(self._encode, split_rules)
        self._pre_tokens = _ChunkCache(self._pre_tokenize, split_rules)

    def largest_id(self) -> int:
        return max(self._library.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        data, byte_offsets = byte_view(self._ids.convert(texts))
        offsets = byte_offsets // ID_TYPE.itemsize
        token_ids = np.insert(data.view(np.uint32), offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        return token_ids, offsets + np.arange(len(offsets))

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Normalise and pre-tokenize the texts, returning the pre-tokens as `Words`."""
        return Words(self._pre_tokens.convert(texts), _PRE_TOKEN_BYTE)

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens the model produces for each pre-token."""
        tokenize = self._library.model.tokenize
        counts = (
            1 if pre_token == _ADDED_TOKEN else len(tokenize(pre_token.decode()))
            for pre_token in pre_tokens.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(counts, np.int64, len(pre_tokens))

    def counts_by_pre_token(self) -> bool:
        """Return whether counting per pre-token reproduces the probe text's token count."""
        piece_counts = self.count_pieces(self.pre_tokens(self._probe).spellings())
        return piece_counts.sum() * ID_TYPE.itemsize == len(self._probe_ids)

    def _allows(self, split_rule: _Cut) -> bool:
        return all(
            _ChunkCache(convert, [split_rule]).convert(self._probe).to_pylist()
            == list(convert(self._probe.to_pylist()))
            for convert in (self._pre_tokenize, self._encode)
        )

    def _encode(self, chunks: list[str]) -> Iterator[bytes]:
        for batch in batched(chunks, 1000):
            for encoding in self._library.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def _pre_tokenize(self, chunks: list[str]) -> Iterator[bytes]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer

        def pre_tokenize_segment(text: str) -> bytes:
            text = normalizer.normalize_str(text) if normalizer else text
            pre_tokens = (
                pre_tokenizer.pre_tokenize_str(text)
                if pre_tokenizer
                else [(text, None)]
            )
            return b"".join([pre_token.encode() + _END for pre_token, _ in pre_tokens])

        for chunk in chunks:
            yield (_ADDED_TOKEN + _END).join(
                map(pre_tokenize_segment, self._split_at_added(chunk))
            )


_load_tokenizer = lru_cache(maxsize=1)(BlockTokenizer)


class _ChunkCache:
    """Converts texts to bytes chunk by chunk, caching the results for recently used chunks."""

    def __init__(
        self,
        convert_chunks: Callable[[list[str]], Iterable[bytes]],
        split_rules: list[_Cut],
    ):
        self._convert_chunks = convert_chunks
        self._cuts = split_rules
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def convert(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for split_rule in self._cuts:
            is_boundary[split_rule(data)] = True
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        codes, dictionary = dictionary_encode(binary_array(data, chunk_offsets))
        chunks = (
            dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        converted, converted_offsets = byte_view(
            pa.array(self._recall(chunks), pa.large_binary()).take(codes)
        )
        return binary_array(
            converted, converted_offsets[chunk_offsets.searchsorted(text_offsets)]
        )

    def _recall(self, chunks: list[str]) -> list[bytes]:
        if len(self._recent) > _GENERATION_CHUNKS:
            self._recent, self._older = {}, self._recent
        converted = list(map(self._recent.get, chunks))
        recent_misses = [
            index for index, cached in enumerate(converted) if cached is None
        ]
        for index in recent_misses:
            converted[index] = self._older.pop(chunks[index], None)
        cache_misses = [index for index in recent_misses if converted[index] is None]
        results = self._convert_chunks([chunks[index] for index in cache_misses])
        for index, result in zip(cache_misses, results, strict=True):
            converted[index] = result
        for index in recent_misses:
            if len(chunks[index]) <= _MAX_CACHED_CHUNK_LENGTH:
                self._recent[chunks[index]] = converted[index]
        return converted


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where ASCII whitespace follows a non-whitespace character."""
    in_word = NON_WHITESPACE.mask(data)
    ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    last_two_bytes = data[ends - 2].astype(np.uint16) << 8 | data[ends - 1]
    return ends[~np.isin(last_two_bytes, _UNICODE_SPACE_SUFFIXES, kind="table")]


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where punctuation follows an ASCII letter."""
    return np.flatnonzero(_ASCII_LETTER.mask(data[:-1]) & _MARK.mask(data[1:])) + 1
