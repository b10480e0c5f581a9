"""Detect license texts and notices in documents using the Dice coefficient of word bigrams.

The Dice coefficient of a passage and a template is twice the number of shared bigrams (counting
repeats) divided by the sum of their sizes. To reach a threshold ``t``, a passage must be between
``t / (2 - t)`` and ``(2 - t) / t`` times the template's size, and its shared bigram count must
meet the same lower bound. These bounds prune nearly all templates and passages before scoring.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, dictionary_encode, expand_ranges
from tillhouse.llm.license_templates import Template, default_templates
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.words import ALPHANUMERIC, UTF8_START_BYTE, Words

MIN_DICE = 0.9
# Size limit for the broadcast templates. The full SPDX list is well below it.
MAX_TEMPLATE_CHARACTERS = 32 << 20

# Spelling variants that are normalized to the same word.
_CANONICAL_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "noderivs": "noderivatives",
    "organisation": "organization",
    "sublicence": "sublicense",
}
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_EPSILON = 1e-9


class Match(NamedTuple):
    start: int
    end: int
    license: str
    dice: float
    shared: int


_MATCHES_TYPE = (
    "array<struct<start: long, end: long, license: string, dice: double, shared: long>>"
)
_ARROW_MATCH_TYPE = pa.struct(
    zip(
        Match._fields,
        (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.int64()),
        strict=True,
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``matches``, and the best match's ``license`` and ``dice``.

    Any contiguous word sequence in the full text can match, ignoring case, punctuation, line
    breaks and spelling variants. Each match has zero-based ``start`` and exclusive ``end`` code
    point offsets, the ``license``, its ``dice`` score and the ``shared`` bigram count. Overlaps
    are resolved by the highest ``dice * shared``, with ties broken by the earliest position.

    Null and empty texts have no matches and a null license. Duplicate rows and rows with a null
    id each get their own result. No shuffle is required.
    """
    index = TemplateIndex(
        default_templates() if templates is None else templates, min_dice
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    matches = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_index.value.scan(texts),
        _MATCHES_TYPE,
    )
    ranked = F.transform(
        "matches",
        lambda match: F.struct(-match["dice"] * match["shared"], match.alias("match")),
    )
    best = F.array_min(ranked)["match"]
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        "matches",
    )


class TemplateIndex:
    """Inverted index from each bigram to the templates containing it and its count in each."""

    def __init__(self, templates: Sequence[Template], min_dice: float = MIN_DICE):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                "the templates are too large to broadcast; scan with some at a time"
            )
        self._licenses = [template.license for template in templates]
        self._min_dice = min_dice
        words, ids, spellings = _normalize(
            pa.array([text for _, text in templates], pa.string())
        )
        self._vocabulary = spellings.unique()
        positions, keys = self._known_pairs(words, ids, spellings)
        postings = sorted(
            Counter(zip(keys, words.owners()[positions], strict=True)).items()
        )
        rows = np.array([(*pair, count) for pair, count in postings], np.int64).reshape(
            -1, 3
        )
        keys, self._template, self._quota = rows.T
        self._bigrams, posting_counts = np.unique(keys, return_counts=True)
        self._postings = lengths_to_offsets(posting_counts)

        self._sizes = np.maximum(words.counts() - 1, 1)
        ratio = min_dice / (2 - min_dice)
        self._smallest = np.ceil(self._sizes * ratio - _EPSILON).astype(np.int64)
        self._largest = np.floor(self._sizes / ratio + _EPSILON).astype(np.int64)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text, sorted by start offset."""
        words, ids, spellings = _normalize(texts)
        positions, keys = self._known_pairs(words, ids, spellings)
        is_hit = np.isin(keys, self._bigrams)
        positions = positions[is_hit]
        bigrams = self._bigrams.searchsorted(keys[is_hit])
        bounds = positions.searchsorted(words.bounds)
        results: list[list[Match]] = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(np.diff(bounds)):
            hits = slice(bounds[text_idx], bounds[text_idx + 1])
            if matches := _select_non_overlapping(
                list(self._passages(positions[hits], bigrams[hits]))
            ):
                results[text_idx] = _to_code_point_offsets(matches, words, text_idx)
        return pa.array(results, pa.list_(_ARROW_MATCH_TYPE))

    def _known_pairs(
        self, words: Words, ids: np.ndarray, spellings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and key of each bigram with both words in the template vocabulary."""
        vocab_ids = (
            pc.index_in(spellings, self._vocabulary).fill_null(-1).to_numpy()[ids]
        )
        in_vocab = vocab_ids >= 0
        positions = np.flatnonzero(
            in_vocab[:-1] & in_vocab[1:] & (np.diff(words.owners()) == 0)
        )
        return (
            positions,
            vocab_ids[positions].astype(np.int64) << 32 | vocab_ids[positions + 1],
        )

    def _passages(self, positions: np.ndarray, bigrams: np.ndarray) -> Iterator[Match]:
        """Score one text's bigram hits against templates whose lower size bound they can meet."""
        distinct, inverse, counts = np.unique(
            bigrams, return_inverse=True, return_counts=True
        )
        bigram_indices, postings = expand_ranges(
            self._postings[distinct], self._postings[distinct + 1]
        )
        template_ids = self._template[postings]
        frequencies = self._quota[postings]
        shared_counts = np.bincount(
            template_ids,
            np.minimum(counts[bigram_indices], frequencies),
            len(self._sizes),
        )
        for template_id in np.flatnonzero(shared_counts >= self._smallest):
            max_counts = np.zeros(len(distinct), np.int64)
            max_counts[bigram_indices[template_ids == template_id]] = frequencies[
                template_ids == template_id
            ]
            in_template = max_counts[inverse] > 0
            yield from self._score(
                template_id, positions[in_template], inverse[in_template], max_counts
            )

    def _score(
        self,
        template_id: int,
        positions: np.ndarray,
        bigrams: np.ndarray,
        max_counts: np.ndarray,
    ) -> Iterator[Match]:
        """Yield the best passage starting at each hit, in word offsets, if it meets ``min_dice``."""
        # If a bigram occurs k times in the template, a hit counts as shared only when the passage
        # does not also contain its k-th previous occurrence.
        order = np.argsort(bigrams, kind="stable")
        lagged_indices = np.arange(len(order)) - max_counts[bigrams[order]]
        has_kth_previous = lagged_indices >= bigrams[order].searchsorted(bigrams[order])
        kth_previous = np.full(len(order), -1)
        kth_previous[order[has_kth_previous]] = order[lagged_indices[has_kth_previous]]

        ends = positions.searchsorted(positions + self._largest[template_id])
        for first in np.flatnonzero(
            ends - np.arange(len(positions)) >= self._smallest[template_id]
        ):
            hits = slice(first, ends[first])
            shared_counts = np.cumsum(kth_previous[hits] < first)
            dice = (
                2
                * shared_counts
                / (positions[hits] - positions[first] + 1 + self._sizes[template_id])
            )
            if dice[last := dice.argmax()] >= self._min_dice:
                end = positions[first + last] + 2
                yield Match(
                    positions[first],
                    end,
                    self._licenses[template_id],
                    dice[last],
                    shared_counts[last],
                )


def _normalize(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Return the words in ``texts``, their dictionary ids, and each id's normalized spelling."""
    cleaned = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    words = Words(cleaned, ALPHANUMERIC, lower_ascii=True)
    ids, distinct = dictionary_encode(words.spellings())
    lowercased = pc.utf8_lower(distinct.cast(pa.string()))
    variant_indices = pc.index_in(lowercased, pa.array(list(_CANONICAL_SPELLINGS)))
    return (
        words,
        ids,
        pc.coalesce(
            pa.array(list(_CANONICAL_SPELLINGS.values())).take(variant_indices),
            lowercased,
        ),
    )


def _select_non_overlapping(matches: list[Match]) -> list[Match]:
    """Greedily select non-overlapping matches in descending score order."""
    covered: set[int] = set()
    selected = []
    for match in sorted(matches, key=lambda match: (-match.dice * match.shared, match)):
        if covered.isdisjoint(span := range(match.start, match.end)):
            covered.update(span)
            selected.append(match)
    return sorted(selected)


def _to_code_point_offsets(
    matches: list[Match], words: Words, text_idx: int
) -> list[Match]:
    text_start, text_end = words.text_bounds[text_idx : text_idx + 2]
    code_point_offsets = lengths_to_offsets(
        UTF8_START_BYTE.mask(words.data[text_start:text_end])
    )
    return [
        match._replace(
            start=code_point_offsets[words.starts[match.start] - text_start],
            end=code_point_offsets[words.ends[match.end - 1] - text_start],
        )
        for match in matches
    ]
