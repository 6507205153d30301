"""Licence notice detection by aligning text against templates."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txnrisk.frames import spread
from txnrisk.llm.documents import document_id, map_batches, clean_text
from txnrisk.llm.license_templates import TEMPLATES, Template
from txnrisk.llm.patience import align
from txnrisk.llm.words import Words

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_NOTICES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)


class _Pattern(NamedTuple):
    """A template encoded as word IDs. At least ``needed`` must align in a ``reach``-word window."""

    license: str
    words: list[int]
    key_words: set[int]
    needed: int
    reach: int


class _Match(NamedTuple):
    """An alignment spanning batch word indices ``first`` to ``last``. Better matches sort first."""

    demerit: int
    license: str
    first: int
    last: int
    coverage: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    max_length_ratio: float = 1.5,
) -> DataFrame:
    """Scan each full text and return ``doc_id`` and its licence ``notices``, ordered by position.

    Each notice has a ``license``, ``start`` and exclusive ``end`` offsets in code points, and
    ``coverage``, the fraction of template words that align, ignoring case and punctuation. Aligned
    words must fit within ``max_length_ratio`` times the template length. When notices overlap, the
    one with the highest score (aligned minus missing and inserted words) is kept, with ties broken
    by licence name. Texts with no notice, including null texts, get an empty list. The output has
    one row per input row, and other columns are ignored.
    """
    lexicon = Words.of(
        [
            text
            for template in templates
            for text in (template.wording, template.key_words)
        ]
    )
    encoded = [
        codes.tolist() for codes in np.split(lexicon.codes, lexicon.offsets[1:-1])
    ]
    patterns = [
        _Pattern(
            template.license,
            words,
            set(key_words),
            needed=math.ceil(round(min_coverage * len(words), 9)),
            reach=math.ceil(max_length_ratio * len(words)),
        )
        for template, words, key_words in zip(templates, encoded[0::2], encoded[1::2])
    ]
    if not all(pattern.needed > 0 for pattern in patterns):
        raise ValueError("Each template needs words, and min_coverage must be positive")
    kernel = partial(_scan_batch, lexicon.vocabulary, patterns)
    notices = map_batches(lambda: kernel, _NOTICES_SCHEMA, clean_text()).alias(
        "notices"
    )
    return spread(documents.select(document_id(), "text")).select("doc_id", notices)


def _scan_batch(
    lexicon: pa.StringArray, patterns: list[_Pattern], texts: pa.Array
) -> pa.Array:
    words = Words.of(texts.to_pylist())
    codes = pc.index_in(words.vocabulary, lexicon).fill_null(-1).to_numpy()[words.codes]
    known_positions = np.flatnonzero(codes >= 0)
    text_ids = words.text_numbers()
    known_codes = codes[known_positions]
    known_text_ids = text_ids[known_positions]

    matches = []
    for pattern in patterns:
        is_candidate = np.ones(len(texts), bool)
        for key_word in pattern.key_words:
            is_candidate &= (
                np.bincount(known_text_ids[known_codes == key_word], None, len(texts))
                > 0
            )
        positions = known_positions[is_candidate[known_text_ids]]
        positions = positions[np.isin(codes[positions], pattern.words)]
        matches += _find_matches(
            pattern, codes, positions, words.offsets[text_ids[positions] + 1]
        )

    notices = [[] for _ in range(len(texts))]
    for match in sorted(
        _drop_overlapping_matches(matches, len(codes)), key=lambda match: match.first
    ):
        span = (
            words.starts[match.first],
            words.starts[match.last] + words.lengths[match.last],
        )
        notices[text_ids[match.first]].append((match.license, match.coverage, *span))
    return pa.array(notices, pa.list_(_NOTICE_TYPE))


def _find_matches(
    pattern: _Pattern, codes: np.ndarray, positions: np.ndarray, text_ends: np.ndarray
) -> Iterator[_Match]:
    """Align the window starting at each of ``positions``, if it contains enough pattern words.

    Aligning a window instead of the full text lets a word count as unique even if it repeats
    elsewhere.
    """
    ends = np.minimum(positions + pattern.reach, text_ends)
    is_candidate = (
        np.searchsorted(positions, ends) - np.arange(len(positions)) >= pattern.needed
    )
    starts = positions[is_candidate]
    ends = ends[is_candidate]
    max_aligned = np.zeros(len(starts), np.int64)
    for word, count in Counter(pattern.words).items() if len(starts) else ():
        occurrences = positions[codes[positions] == word]
        max_aligned += np.minimum(
            np.searchsorted(occurrences, ends) - np.searchsorted(occurrences, starts),
            count,
        )

    for start, end in np.stack([starts, ends], axis=1)[
        max_aligned >= pattern.needed
    ].tolist():
        pairs = align(pattern.words, codes[start:end].tolist())
        aligned_words = [pattern.words[pos] for pos, _ in pairs]
        if len(aligned_words) >= pattern.needed and pattern.key_words.issubset(
            aligned_words
        ):
            first = start + pairs[0][1]
            last = start + pairs[-1][1]
            n_missing = len(pattern.words) - len(pairs)
            n_inserted = last + 1 - first - len(pairs)
            coverage = len(pairs) / len(pattern.words)
            yield _Match(
                n_missing + n_inserted - len(pairs),
                pattern.license,
                first,
                last,
                coverage,
            )


def _drop_overlapping_matches(matches: list[_Match], n_words: int) -> Iterator[_Match]:
    is_covered = np.zeros(n_words, bool)
    for match in sorted(matches):
        if not is_covered[match.first : match.last + 1].any():
            is_covered[match.first : match.last + 1] = True
            yield match
