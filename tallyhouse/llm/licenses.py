"""Detect license text in documents using MinHash LSH over sliding windows, verified by shingle containment.

Words are lowercased runs of letters and digits, and a shingle is three words. A template *matches* a span of text
that is no longer than the template and contains enough of its shingles.

Document windows overlap by half, while templates are windowed at every offset, so each window inside a copy of a
template has a counterpart that differs only by the copy's edits. The allowed edit rate gives a lower bound on the
similarity of the best such pair, and the band count is chosen so that this pair collides with the target recall.
Short and long templates use different window widths. Only the template index is sent to executors.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.license_templates import DEFAULT_TEMPLATES, Template
from tallyhouse.llm.runtime import (
    make_batch_udf,
    lengths_to_offsets,
    ranges,
    select_texts,
    arrow_to_list,
)

_WORD = re.compile(r"[^\W_]+")
_SHINGLE_WORDS = 3
_ROWS_PER_BAND = 2
_FILTER_BITS = 20
# Maps window width to the minimum template length that can use it, both in shingles.
_WIDTHS = {1: 1, 4: 6, 16: 40}
_MATCHES_SCHEMA = (
    "array<struct<license: string, start: int, end: int, containment: double>>"
)


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, an array of (``license``, ``start``, ``end``, ``containment``).

    Containment is the exact fraction of the template's shingles that were found. A verbatim copy is always found,
    and one edited down to ``min_containment`` is found with probability ``recall``. Among overlapping matches, the
    one with the most shingles is kept, with ties broken by higher containment and then by template order.

    Texts are scanned in full, and null or empty texts have no matches. Duplicate rows and null ids are processed
    normally, and extra columns are ignored. No shuffle is required.
    """
    scan_udf = make_batch_udf(
        documents.sparkSession,
        TemplateIndex(templates, min_containment, recall).scan,
        _MATCHES_SCHEMA,
    )
    return select_texts(documents).select("doc_id", scan_udf("text").alias("matches"))


def compute_band_count(
    num_shingles: int, width: int, min_containment: float, recall: float
) -> int:
    """Return the number of LSH bands needed to meet ``recall`` on a copy's least-edited disjoint window."""
    disjoint_windows = (num_shingles - _stride(width) + 1) // width
    max_edited = min(
        (num_shingles - _needed(num_shingles, min_containment)) // disjoint_windows,
        width - 1,
    )
    similarity = (width - max_edited) / (width + max_edited)
    return (
        math.ceil(math.log1p(-recall) / math.log1p(-(similarity**_ROWS_PER_BAND)))
        if max_edited
        else 1
    )


class _Match(NamedTuple):
    shingles: int
    containment: float
    license: str
    first_word: int
    end_word: int


class _CompiledTemplate:
    """A template with its shingles and required phrases precomputed for verifying candidates."""

    def __init__(self, template: Template, min_containment: float) -> None:
        self.license = template.license
        self.words = _tokenize(template.text)
        self.length = len(self.words) - _SHINGLE_WORDS + 1
        if self.length < 1:
            raise ValueError(
                f"a template of {template.license} has fewer than {_SHINGLE_WORDS} words"
            )
        self._shingles = set(_shingles(self.words))
        self._needed = _needed(len(self._shingles), min_containment)
        self._phrases = [
            f" {' '.join(_tokenize(phrase))} "
            for phrase in re.findall(r"\{([^}]*)\}", template.text)
        ]

    def matches(self, words: list[str], start: int, end: int) -> Iterator[_Match]:
        """Yield each span of ``words[start:end]`` that starts with a template shingle and matches the template."""
        hits = [
            hit
            for hit in enumerate(_shingles(words[start:end]), start)
            if hit[1] in self._shingles
        ]
        for i in range(len(hits) - self._needed + 1):
            first_word = hits[i][0]
            span_hits = [
                hit
                for hit in hits[i : i + self.length]
                if hit[0] < first_word + self.length
            ]
            num_matched, end_word = (
                len({shingle for _, shingle in span_hits}),
                span_hits[-1][0] + _SHINGLE_WORDS,
            )
            if num_matched >= self._needed and all(
                phrase in f" {' '.join(words[first_word:end_word])} "
                for phrase in self._phrases
            ):
                yield _Match(
                    num_matched,
                    num_matched / len(self._shingles),
                    self.license,
                    first_word,
                    end_word,
                )


@dataclass(frozen=True)
class _BandIndex:
    """Sorted LSH band keys for all template windows of one width, with the template id for each key."""

    width: int
    count: int
    keys: np.ndarray
    wordings: np.ndarray

    @classmethod
    def of(
        cls, templates: dict[int, _CompiledTemplate], width: int, num_bands: int
    ) -> _BandIndex:
        entries = set()
        for template_id, template in templates.items():
            shingles = _hash_shingles(_hash_words(template.words))
            for shift in range(_stride(width)):
                for keys in _compute_band_keys(shingles[shift:], width, num_bands):
                    entries.update((key, template_id) for key in keys.tolist())
        keys, template_ids = zip(*sorted(entries), strict=True)
        return cls(width, num_bands, np.array(keys, np.uint32), np.array(template_ids))

    def collisions(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each band, yield template ids and the positions of the windows that collide with them."""
        # Prefilter on each key's top bits so that almost all windows skip the binary search.
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.keys >> 32 - _FILTER_BITS] = True
        for keys in _compute_band_keys(shingles, self.width, self.count):
            windows = np.flatnonzero(prefilter.take(keys >> 32 - _FILTER_BITS))
            starts = np.searchsorted(self.keys, keys[windows])
            counts = np.searchsorted(self.keys, keys[windows], "right") - starts
            yield self.wordings[ranges(starts, counts)], windows.repeat(
                counts
            ) * _stride(self.width)


class TemplateIndex:
    """MinHash LSH index over the windows of license templates."""

    def __init__(
        self, templates: Sequence[Template], min_containment: float, recall: float
    ) -> None:
        if not (0.5 < min_containment <= 1 and 0 < recall < 1):
            raise ValueError(
                "the containment must lie above 0.5 and the recall between 0 and 1"
            )
        self._wordings = [
            _CompiledTemplate(template, min_containment) for template in templates
        ]
        by_width: dict[int, dict[int, _CompiledTemplate]] = defaultdict(dict)
        for template_id, template in enumerate(self._wordings):
            by_width[
                max(
                    width
                    for width, min_length in _WIDTHS.items()
                    if template.length >= min_length
                )
            ][template_id] = template
        self._bands = [
            _BandIndex.of(
                group,
                width,
                max(
                    compute_band_count(t.length, width, min_containment, recall)
                    for t in group.values()
                ),
            )
            for width, group in by_width.items()
        ]

    def scan(self, batch: pa.Array) -> list[list[tuple]]:
        texts = arrow_to_list(batch)
        words = list(map(_tokenize, texts))
        doc_matches: list[list[_Match]] = [[] for _ in texts]
        for (doc_index, template_id), positions in sorted(
            self._retrieve(words).items()
        ):
            template = self._wordings[template_id]
            for start, end in _merge_candidate_regions(
                positions, template.length + max(_WIDTHS) + _SHINGLE_WORDS
            ):
                doc_matches[doc_index].extend(
                    template.matches(words[doc_index], start, end)
                )
        return [
            _select_non_overlapping(text, matches) if matches else []
            for text, matches in zip(texts, doc_matches, strict=True)
        ]

    def _retrieve(self, words: list[list[str]]) -> dict[tuple[int, int], set[int]]:
        """Return the positions of candidate windows, keyed by (document index, template id)."""
        # Zero-pad between documents so that each one's windows are independent of the rest of the batch.
        padding = 2 * max(_WIDTHS)
        starts = padding + lengths_to_offsets(
            [(len(doc_words) // padding + 2) * padding for doc_words in words]
        )
        hashes = np.zeros(starts[-1], np.uint32)
        hashes[ranges(starts[:-1], np.array(list(map(len, words)), int))] = _hash_words(
            chain.from_iterable(words)
        )
        shingles = _hash_shingles(hashes)
        candidates = defaultdict(set)
        for template_ids, positions in chain.from_iterable(
            bands.collisions(shingles) for bands in self._bands
        ):
            doc_indices = np.searchsorted(starts[1:-1], positions + padding, "right")
            for doc_index, template_id, position in np.column_stack(
                [doc_indices, template_ids, positions - starts[doc_indices]]
            ).tolist():
                candidates[doc_index, template_id].add(position)
        return candidates


def _compute_band_keys(
    shingles: np.ndarray, width: int, num_bands: int
) -> Iterator[np.ndarray]:
    """For each band, yield one key per window. Minima are computed per half window and shared by adjacent windows."""
    stride = _stride(width)
    columns = shingles[: len(shingles) // stride * stride].reshape(-1, stride).T.copy()
    rng = np.random.default_rng(width)
    for multipliers in (
        rng.integers(1 << 32, size=(num_bands, _ROWS_PER_BAND), dtype=np.uint32) | 1
    ):
        key = 0
        for multiplier in multipliers:
            minima = (columns * multiplier).min(axis=0)
            key = (
                key + (np.minimum(minima[:-1], minima[1:]) if width > 1 else minima)
            ) * multiplier
        yield key


def _merge_candidate_regions(
    positions: set[int], radius: int
) -> Iterator[tuple[int, int]]:
    """Yield the intervals within ``radius`` of each position, merging any that overlap."""
    ordered = sorted(positions)
    breaks = [
        i for i in range(1, len(ordered)) if ordered[i] - ordered[i - 1] > 2 * radius
    ]
    for start, end in pairwise([0, *breaks, len(ordered)]):
        yield max(ordered[start] - radius, 0), max(ordered[end - 1] + radius, 0)


def _select_non_overlapping(text: str, matches: list[_Match]) -> list[tuple]:
    """Return the best non-overlapping matches in text order, with offsets in code points."""
    spans = [word.span() for word in _WORD.finditer(text)]
    is_covered = np.zeros(len(spans), bool)
    selected = []
    for match in sorted(
        matches, key=lambda match: (-match.shingles, -match.containment)
    ):
        if not is_covered[match.first_word : match.end_word].any():
            is_covered[match.first_word : match.end_word] = True
            selected.append(
                (
                    match.license,
                    spans[match.first_word][0],
                    spans[match.end_word - 1][1],
                    match.containment,
                )
            )
    return sorted(selected, key=lambda match: match[1])


def _tokenize(text: str) -> list[str]:
    # Dotted capital I is the only character that lowercases to two code points; the second would split the word.
    return _WORD.findall(text.replace("İ", "I").lower())


def _shingles(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[shift:] for shift in range(_SHINGLE_WORDS)), strict=False)


def _hash_words(words: Iterator[str] | list[str]) -> np.ndarray:
    return np.fromiter(map(crc32, map(str.encode, words)), np.uint32)


def _hash_shingles(word_hashes: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(word_hashes) - _SHINGLE_WORDS + 1, np.uint32)
    for shift in range(_SHINGLE_WORDS):
        hashes = (hashes + word_hashes[shift : shift + len(hashes)]) * np.uint32(
            0x9E3779B1
        )
        hashes ^= hashes >> 15
    return hashes


def _stride(width: int) -> int:
    return max(width // 2, 1)


def _needed(num_shingles: int, min_containment: float) -> int:
    return math.ceil(round(num_shingles * min_containment, 9))
