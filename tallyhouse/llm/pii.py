"""Weakly supervised PII detection that runs no Python on the executors.

Patterns extract candidates, and regex, gazetteer and context labelers vote on them. Expectation-maximisation
estimates each labeler's reliability from the votes across the corpus, giving every candidate a probabilistic label.
A classifier trained on those labels makes the final prediction. Email and IP addresses, card numbers and
international phone numbers that pass validation are *base* spans, which are reported regardless of their score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs
from tallyhouse.functions.sql import literal, map_lookup
from tallyhouse.llm.arrays import let, running_max, running_sum
from tallyhouse.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind
from tallyhouse.llm.runtime import SANITIZED_TEXT_SQL, select_texts
from tallyhouse.llm.weak_supervision import LabelModel, SpanClassifier
from tallyhouse.scratch import stage

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.base)

_CONTEXT_CHARS = 40
_FEATURES_PER_KIND = 1024
# Classifier features besides the votes: a per-kind bias, the value's shape, and the previous and next words.
_FEATURES = (
    "''",
    r"regexp_replace(regexp_replace(left(value, 40), '\\p{L}+', 'a'), '[0-9]', '9')",
    r"regexp_extract(before, '(\\p{L}*+)\\P{L}*+\\z', 1)",
    r"regexp_extract(after, '\\p{L}+', 0)",
)


@dataclass(frozen=True)
class PiiModel:
    labels: LabelModel
    classifier: SpanClassifier
    min_probability: float = 0.6

    @property
    def reliabilities(self) -> dict[str, float]:
        return dict(zip(LABELERS, self.labels.reliabilities.tolist(), strict=True))


def find_pii(documents_df: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row, fitting a model if none is given. The input is read once.

    A span has a ``kind``, ``start``, ``end``, ``base`` and the classifier's ``probability``. Base spans precede the
    rest, and each group is ordered by kind, then start. Spans of different kinds may overlap. A candidate of a base
    kind that fails validation but is accepted by the classifier is reported as ``possible_<kind>``.

    Texts are scanned in full; null or empty texts have no spans. Duplicate rows and null ids are processed
    normally, and extra columns are ignored. No text is shuffled.
    """
    candidates_df = candidates(documents_df)
    if model is None:
        candidates_df = stage(candidates_df).rows
        model = fit(candidates_df)
    return candidates_df.select(
        "doc_id", *alias_exprs(spans=_filter_candidates("candidates", model))
    )


def redact_pii(documents_df: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. Overlapping spans use the first's kind.

    No rows are dropped. Null texts, texts without spans and all other columns are unchanged.
    """
    sorted_spans_sql = f"sort_array(transform({_filter_candidates(_build_candidates_sql(), model)}, it -> struct(it.start, it.end, it.kind)))"
    segments_sql = """transform(spans, (span, i) -> IF(span.start < covered[i], '', concat(
        array_join(slice(characters, covered[i] + 1, span.start - covered[i]), ''), '[', upper(span.kind), ']')))"""
    concat_sql = f"concat(array_join({segments_sql}, ''), substring(text, element_at(covered, -1) + 1))"
    max_ends_sql = f"array_prepend({running_max('spans.end')}, 0)"
    rewritten_sql = let(
        "characters", "split(text, '')", let("covered", max_ends_sql, concat_sql)
    )
    redacted_sql = let(
        "text",
        SANITIZED_TEXT_SQL,
        let("spans", sorted_spans_sql, f"IF(size(spans) > 0, {rewritten_sql}, NULL)"),
    )
    return documents_df.withColumn("text", F.coalesce(F.expr(redacted_sql), "text"))


def candidates(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``candidates``. Each candidate has offsets, votes and hashed features, but no raw text."""
    return select_texts(documents_df).select(
        "doc_id", *alias_exprs(candidates=_build_candidates_sql())
    )


def fit(candidates_df: DataFrame, sample_rows: int = 20_000) -> PiiModel:
    """Fit a model to the output of :func:`candidates`.

    Labeler reliabilities are estimated from all candidates, aggregated by kind and votes (a low-cardinality key).
    The classifier is trained on a stratified sample of at most ``sample_rows``, with an equal quota per kind.
    """
    exploded_df = candidates_df.selectExpr("doc_id", "inline(candidates)")
    vote_counts = sorted(exploded_df.groupBy("kind", "votes").count().collect())
    label_model = LabelModel.fit(
        _to_matrix(vote_counts, "votes", len(LABELERS)),
        np.array([row["count"] for row in vote_counts]),
    )
    counts_by_kind: Counter[str] = Counter()
    for row in vote_counts:
        counts_by_kind[row.kind] += row["count"]
    sample_key_sql = (
        f"pmod(xxhash64(doc_id, start, features), {map_lookup('kind', counts_by_kind)})"
    )
    sampled_df = exploded_df.selectExpr(
        f"{sample_key_sql} AS lot", "votes", "features"
    ).filter(f"lot < {sample_rows // len(PII_KINDS)}")
    sample = sampled_df.orderBy(*sampled_df.columns).limit(sample_rows).collect()
    votes = _to_matrix(sample, "votes", len(LABELERS))
    features = _to_matrix(sample, "features", len(_FEATURES))
    return PiiModel(
        label_model,
        SpanClassifier.fit(
            label_model, votes, features, len(PII_KINDS) * _FEATURES_PER_KIND
        ),
    )


def _build_candidates_sql() -> str:
    """Build SQL that extracts candidates of every kind from ``text``."""
    per_kind_sql = ", ".join(
        _build_kind_candidates_sql(kind, kind_index)
        for kind_index, kind in enumerate(PII_KINDS)
    )
    return let(
        "has_digit",
        "text RLIKE '[0-9]'",
        f"flatten(array_compact(array({per_kind_sql})))",
    )


def _build_kind_candidates_sql(kind: PiiKind, kind_index: int) -> str:
    """Build SQL for one kind's candidates. Spark returns no match offsets, so derive them from match and gap lengths."""
    pattern = literal(kind.pattern)
    votes_sql = ", ".join(labeler(kind) for labeler in LABELERS.values())
    features_sql = ", ".join(
        f"{kind_index * _FEATURES_PER_KIND} + pmod(hash({feature_index}, {feature}), {_FEATURES_PER_KIND})"
        for feature_index, feature in enumerate(_FEATURES)
    )
    candidate_sql = f"""named_struct('kind', {literal(kind.name)}, 'start', ends[i] - length(value), 'end', ends[i],
        'votes', array({votes_sql}), 'features', array({features_sql}))"""
    candidate_sql = let(
        "before", f"lower(right(gaps[i], {_CONTEXT_CHARS}))", candidate_sql
    )
    candidate_sql = let(
        "after", f"lower(left(gaps[i + 1], {_CONTEXT_CHARS}))", candidate_sql
    )
    ends_sql = running_sum(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    )
    with_offsets_sql = let(
        "gaps",
        f"split(text, {pattern})",
        let("ends", ends_sql, f"transform(found, (value, i) -> {candidate_sql})"),
    )
    extract_sql = let(
        "found",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"IF(size(found) > 0, {with_offsets_sql}, NULL)",
    )
    return f"IF({kind.only_if}, {extract_sql}, NULL)"


def _filter_candidates(candidates_sql: str, model: PiiModel) -> str:
    """Build SQL that scores an array of candidates and keeps base spans and those accepted by the classifier."""
    is_base_kind_sql = f"it.kind IN ({', '.join(map(literal, BASE_KINDS))})"
    scored_sql = f"""transform({candidates_sql}, it -> named_struct(
        'kind', IF({is_base_kind_sql} AND it.votes[0] < 0, concat('possible_', it.kind), it.kind),
        'start', it.start,
        'end', it.end,
        'base', {is_base_kind_sql} AND it.votes[0] > 0,
        'probability', {model.classifier.probability_sql("it.votes", "it.features")}))"""
    predicted_sql = f"filter(scored, it -> NOT it.base AND it.probability >= {model.min_probability})"
    return let(
        "scored", scored_sql, f"concat(filter(scored, it -> it.base), {predicted_sql})"
    )


def _to_matrix(rows: list, column: str, width: int) -> np.ndarray:
    return np.array([row[column] for row in rows], np.int64).reshape(-1, width)
