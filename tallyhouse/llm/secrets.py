"""Detect and redact credentials, using a trigram index to prefilter the candidate documents for each rule.

The index is partitioned by document, as in code search engines: each batch builds its own posting lists for the
trigrams that the rules query. Posting lists therefore do not grow with the corpus, and no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.runtime import (
    make_batch_udf,
    select_texts,
    arrow_to_list,
    with_text_result,
)
from tallyhouse.llm.trigrams import TrigramIndex, build_trigram_query

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int, value_end: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


@dataclass(frozen=True)
class Rule:
    """A regex rule that finds leftmost non-overlapping matches whose value has at least ``min_length`` characters.

    The value is the secret itself, captured by ``value_group``. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.value_group)
            if end - start >= self.min_length:
                yield Span(self.kind, *match.span(), start, end)


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT, value_group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]+)",
        1,
        16,
    ),
    Rule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]+)", 1, 16),
    Rule("url_password", r"://[^\s:/@]{1,128}:([\w.~%!$&*+=-]{3,128})@", 1),
)


class SecretScanner:
    """Scans texts using a trigram prefilter per rule. Rules with no required trigrams run on every text."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
        self._trigrams = {
            trigram for query in self.queries.values() for trigram in query.trigrams()
        }

    def scan(self, batch: pa.Array) -> list[list[Span]]:
        index = TrigramIndex(batch, self._trigrams)
        texts = arrow_to_list(batch)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for rule, query in self.queries.items():
            for position in index.candidates(query).tolist():
                spans_by_text[position].extend(rule.spans(texts[position]))
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with spans ordered by start offset and then by rule.

    Each span has a ``kind``, the ``start`` and ``end`` of the match, and the ``value_start`` and ``value_end`` of
    the secret within it. Spans of different kinds may overlap. Texts are scanned in full; null or empty texts have
    no spans. Duplicate rows and rows with null ids are scanned normally, and extra columns are ignored.
    """
    scan_udf = make_batch_udf(
        documents.sparkSession, SecretScanner(rules).scan, _SPANS_SCHEMA
    )
    return select_texts(documents).select("doc_id", scan_udf("text").alias("spans"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    marker: str = "[SECRET]",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret value in ``text`` with ``marker``, merging overlapping or adjacent values.

    No rows are dropped. Texts without secrets (including nulls) and all other columns are unchanged, except that
    the column named by ``length``, if present, is updated with the new length of each redacted text.
    """
    scanner = SecretScanner(rules)

    def redact(batch: pa.Array) -> list[str | None]:
        scan_results = zip(batch, scanner.scan(batch), strict=True)
        return [
            _redact_values(text.as_py(), spans, marker) if spans else None
            for text, spans in scan_results
        ]

    scanned_df, redacted_col = with_text_result(documents, redact, "string")
    updates = {"text": redacted_col} | (
        {length: F.length(redacted_col)} if length in documents.columns else {}
    )
    return scanned_df.withColumns(
        {name: F.coalesce(value, name) for name, value in updates.items()}
    ).drop(redacted_col)


def _redact_values(text: str, spans: list[Span], marker: str) -> str:
    segments, position = [], 0
    for start, end in sorted((span.value_start, span.value_end) for span in spans):
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return marker.join([*segments, text[position:]])
