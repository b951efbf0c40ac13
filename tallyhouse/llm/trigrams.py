"""Trigram indexes and Boolean queries for prefiltering texts before regular expression matching (Cox, 2012).

A trigram is three UTF-8 bytes with ASCII letters lowercased. Queries may return false positives, but never false
negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from re import _parser as syntax

import numpy as np
import pyarrow as pa

from tallyhouse.llm.runtime import to_bytes_and_offsets, find_run_offsets

_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    terms: frozenset[Query | bytes]

    def trigrams(self) -> Iterator[bytes]:
        for term in self.terms:
            yield from term.trigrams() if isinstance(term, Query) else [term]


MATCH_ALL = Query(True, frozenset())
"""The query for a pattern with no required trigrams, which needs a full scan."""

# Analysis result for a subpattern: the exact set of strings it can match, or a query as a fallback.
_MatchInfo = set[bytes] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for ``pattern``, compiled with ``re.ASCII``."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """An inverted index from each of the given ``trigrams`` to the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        data, offsets = to_bytes_and_offsets(texts)
        lowercased = data.tobytes().lower() + bytes(3)
        codes = np.ndarray(len(data), "<u4", lowercased, strides=1) & 0xFFFFFF
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram, "little") for trigram in trigrams]] = True
        positions = np.flatnonzero(is_indexed[codes])
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + 3 <= offsets[text_ids + 1]
        codes, text_ids = np.divmod(
            np.unique((codes[positions].astype(np.int64) << 32 | text_ids)[in_bounds]),
            1 << 32,
        )
        runs = pairwise(find_run_offsets(codes)) if len(codes) else ()
        self._postings = {
            int(codes[start]).to_bytes(3, "little"): text_ids[start:end]
            for start, end in runs
        }
        self._size = len(texts)

    def candidates(self, query: Query | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy a query, intersecting the shortest posting lists first."""
        if isinstance(query, bytes):
            return self._postings.get(query, np.arange(0))
        if query == MATCH_ALL:
            return np.arange(self._size)
        postings = sorted(map(self.candidates, query.terms), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate the exact string sets of adjacent nodes up to the size limit, and AND the resulting segments."""
    required, exact_strings = [], {b""}
    for info in map(_analyze_node, nodes):
        if isinstance(info, Query):
            required += [_as_query(exact_strings), info]
            exact_strings = {b""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(node: tuple) -> _MatchInfo:
    match node:
        case syntax.LITERAL, code_point:
            return _analyze_char_class([code_point])
        case syntax.RANGE, (first, last):
            return _analyze_char_class(range(first, last + 1))
        case syntax.IN, members:
            info = _analyze_alternation(list(map(_analyze_node, members)))
            return (
                info
                if isinstance(info, set) and len(info) <= _MAX_CHAR_CLASS_SIZE
                else MATCH_ALL
            )
        case syntax.BRANCH, (_, alternatives):
            return _analyze_alternation(list(map(_analyze_sequence, alternatives)))
        case syntax.SUBPATTERN, (_, flags, _, subpattern) if not flags & re.UNICODE:
            return _analyze_sequence(subpattern)
        case syntax.ATOMIC_GROUP, subpattern:
            return _analyze_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ):
            if max_count <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence(list(subpattern) * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _as_query(_analyze_sequence(list(subpattern) * min(min_count, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
    return MATCH_ALL


def _analyze_char_class(code_points: range | list[int]) -> _MatchInfo:
    if len(code_points) > _MAX_CHAR_CLASS_SIZE:
        return MATCH_ALL
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }


def _analyze_alternation(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(info, set) for info in alternatives)
        and sum(map(len, alternatives)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = {
        frozenset(text[start : start + 3] for start in range(len(text) - 2))
        for text in known
    }
    # A strict superset of another trigram set is redundant in an OR, because it matches no additional texts.
    return _any_of(
        Query(True, terms)
        for terms in trigram_sets
        if not any(other < terms for other in trigram_sets)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.needs_all else [query])
        ),
    )


def _any_of(queries: Iterable[Query]) -> Query:
    queries = frozenset(queries)
    if MATCH_ALL in queries:
        return MATCH_ALL
    return next(iter(queries)) if len(queries) == 1 else Query(False, queries)
