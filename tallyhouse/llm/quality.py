"""Quality filtering that rejects documents that are too short, too repetitive or have anomalous rule statistics.

An isolation forest is trained on the statistics of good documents, and the rejection threshold is then calibrated
on all labelled documents. Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs
from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.llm.runtime import (
    make_batch_udf,
    map_batches,
    select_texts,
    arrow_to_list,
    with_text_result,
)
from tallyhouse.operators.skew import join_parent
from tallyhouse.scratch import scratch_scope, stage

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_line_words",
    "n_stuttered_words",
    "n_letterless_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

UNCALIBRATED_THRESHOLD = 0.6
_SCORE_BINS = 1000
_MIN_EXAMPLES = 16
_REPEAT_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_PUNCTUATION = string.punctuation.encode()

Counts = Mapping[str, np.ndarray]
"""Maps each name in :data:`COUNT_COLUMNS` to its values for a batch of documents."""


@dataclass(frozen=True)
class QualityModel:
    """Flags documents scoring at or above ``threshold`` as anomalous. Without a forest, every document scores 0.5."""

    forest: IsolationForest | None
    threshold: float = UNCALIBRATED_THRESHOLD

    def verdicts(self, counts: Counts) -> pa.StructArray:
        base_failed = _fails_base_rules(counts)
        scores = (
            self.forest.scores(_compute_ratio_features(counts))
            if self.forest
            else np.full(len(base_failed), 0.5)
        )
        columns = {
            "base_failed": base_failed,
            "anomaly_score": scores,
            "kept": ~base_failed & (scores < self.threshold),
        }
        return pa.record_batch(columns).to_struct_array()


def assess_quality(documents_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Run :func:`compute_rule_statistics`, :func:`fit` and :func:`apply_quality_model`, reading the texts once."""
    statistics_df = stage(compute_rule_statistics(documents_df)).rows
    return apply_quality_model(statistics_df, fit(statistics_df, labels_df))


def filter_by_quality(documents_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows the model accepts, preserving all input columns regardless of name. Does not shuffle."""

    def compute_keep_mask(texts: pa.Array) -> pa.Array:
        return model.verdicts(_counts_to_dict(_count_batch(texts))).field("kept")

    # Count and score in a single UDF, since each additional one in a task needs its own Python worker.
    flagged_df, keep_col = with_text_result(documents_df, compute_keep_mask, "boolean")
    return flagged_df.filter(keep_col).drop(keep_col)


def compute_rule_statistics(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and :data:`COUNT_COLUMNS` for each row's full text. All counts are 0 for null or empty text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a repeated 8-gram, including its first occurrence. ``n_stuttered_words`` counts words equal to the previous word.
    Uppercase, digit and punctuation counts are ASCII-only. Duplicate rows and null ids are processed normally, and
    extra columns are ignored.
    """

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (batch["doc_id"], *_count_batch(batch["text"]).flatten())
            for batch in batches
        )

    return map_batches(
        select_texts(documents_df),
        compute_counts,
        ", ".join(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS)),
    )


def fit(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 8192,
    false_reject_cost: float = 2,
    seed: int = 0,
) -> QualityModel:
    """Train the forest on at most ``sample_rows`` good documents and calibrate its threshold on all labelled ones.

    ``labels_df`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Conflicting labels resolve to bad. Null
    labels are ignored, as are documents that fail the base rules, since they are rejected regardless of score. With
    fewer than 16 good documents, training falls back to the least anomalous 75% of a corpus sample; with fewer than
    16 eligible documents overall, no forest is trained. The threshold minimises misclassification cost, where
    rejecting a good document costs ``false_reject_cost`` times as much as accepting a bad one.
    """
    eligible_df = statistics_df.filter(~_fails_base_rules(statistics_df)).select(
        "doc_id", *COUNT_COLUMNS
    )
    deduped_labels_df = (
        labels_df.dropna(subset="quality")
        .groupBy("doc_id")
        .agg(*alias_exprs(good="min(CAST(quality AS INT)) > 0"))
    )
    with scratch_scope():
        labelled = stage(
            join_parent(eligible_df, deduped_labels_df, "doc_id", "inner"),
            good="count_if(good)",
        )
        good_df, row_count = labelled.rows.filter("good"), labelled.measured["good"]
        if row_count >= _MIN_EXAMPLES:
            features = _sample_features(good_df, row_count, sample_rows, seed)
        elif (row_count := eligible_df.count()) >= _MIN_EXAMPLES:
            features = _select_inliers(
                _sample_features(eligible_df, row_count, sample_rows, seed), seed
            )
        else:
            return QualityModel(None)
        forest = IsolationForest.grow(features, seed=seed)
        scored_df = apply_quality_model(labelled.rows, QualityModel(forest))
        bin_counts_df = scored_df.groupBy(
            "good", F.floor(scored_df.anomaly_score * _SCORE_BINS)
        ).count()
        histogram = np.zeros((2, _SCORE_BINS + 1))
        for is_good, score_bin, bin_count in bin_counts_df.collect():
            histogram[int(is_good), score_bin] = bin_count
    return QualityModel(
        forest, _find_min_cost_threshold(histogram[0], histogram[1] * false_reject_cost)
    )


def apply_quality_model(statistics_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed`` (under 20 words, or over 30% repeated words), ``anomaly_score`` and ``kept`` columns."""
    return_schema = "base_failed boolean, anomaly_score double, kept boolean"
    predict_udf = make_batch_udf(
        statistics_df.sparkSession,
        lambda counts: model.verdicts(_counts_to_dict(counts)),
        return_schema,
    )
    prediction = predict_udf(F.struct(*COUNT_COLUMNS))
    return statistics_df.withColumns(
        {name: prediction[name] for name in ("base_failed", "anomaly_score", "kept")}
    )


def _fails_base_rules(counts: Counts | DataFrame) -> np.ndarray | Column:
    return (counts["n_words"] < 20) | (
        100 * counts["n_repeat_words"] > 30 * counts["n_words"]
    )


def _compute_ratio_features(counts: Counts) -> np.ndarray:
    """Compute the forest's input features: ratios between 0 and 1, normalised for text length."""
    num_words = np.maximum(counts["n_words"], 1)
    num_chars = np.maximum(counts["word_chars"], 1)
    char_ratio_cols = ("n_symbols", "n_punctuation", "n_capitals", "n_digits")
    word_ratio_cols = (
        "n_symbols",
        "n_letterless_words",
        "n_dup_line_words",
        "n_repeat_words",
        "n_stuttered_words",
    )
    return np.column_stack(
        [
            num_chars / (num_chars + 10 * num_words),
            *(counts[name] / num_chars for name in char_ratio_cols),
            *(np.minimum(counts[name] / num_words, 1) for name in word_ratio_cols),
        ]
    )


def _sample_features(
    examples_df: DataFrame, row_count: int, sample_rows: int, seed: int
) -> np.ndarray:
    """Return ratio features for a hash-based sample. Rows are prefiltered by sample key to limit data transfer."""
    sample_key = F.pmod(
        F.xxhash64("doc_id", *COUNT_COLUMNS, F.lit(seed)), F.lit(row_count)
    )
    keyed_df = examples_df.select(
        sample_key.alias("lot"), F.struct(*COUNT_COLUMNS).alias("counts")
    )
    sampled_df = (
        keyed_df.filter(F.col("lot") < 2 * sample_rows)
        .orderBy("lot", "counts")
        .limit(sample_rows)
    )
    return _compute_ratio_features(
        _counts_to_dict(sampled_df.toArrow()["counts"].combine_chunks())
    )


def _select_inliers(features: np.ndarray, seed: int) -> np.ndarray:
    """Keep the least anomalous 75% of rows. Low-quality documents cluster and would mask each other in training."""
    scores = IsolationForest.grow(features, seed=seed).scores(features)
    return features[scores <= np.quantile(scores, 0.75)]


def _find_min_cost_threshold(
    bad_histogram: np.ndarray, good_histogram: np.ndarray
) -> float:
    """Return the median minimum-cost threshold, or the one closest to the default if either histogram is empty."""
    costs = np.concatenate([[0], np.cumsum(bad_histogram - good_histogram)])
    best_thresholds = np.flatnonzero(costs == costs.min()) / _SCORE_BINS
    if bad_histogram.any() and good_histogram.any():
        return float(best_thresholds[len(best_thresholds) // 2])
    return float(
        np.clip(UNCALIBRATED_THRESHOLD, best_thresholds[0], best_thresholds[-1])
    )


def _counts_to_dict(counts: pa.StructArray) -> Counts:
    return {name: counts.field(name).to_numpy() for name in COUNT_COLUMNS}


def _count_batch(texts: pa.Array) -> pa.StructArray:
    counts = np.array(
        list(map(_compute_text_counts, arrow_to_list(texts.cast(pa.large_binary())))),
        np.int64,
    )
    return pa.StructArray.from_arrays(
        list(counts.reshape(-1, len(COUNT_COLUMNS)).T), COUNT_COLUMNS
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute :data:`COUNT_COLUMNS` for a UTF-8 text. Using bytes ensures it is split on ASCII whitespace only."""
    words = text.split()
    non_lowercase = text.translate(
        None, string.ascii_lowercase.encode() + string.whitespace.encode()
    )
    duplicate_lines = [
        (count - 1, len(line.split()))
        for line, count in Counter(text.split(b"\n")).items()
        if count > 1
    ]

    def count_chars(characters: bytes) -> int:
        return len(non_lowercase) - len(non_lowercase.translate(None, characters))

    return (
        len(words),
        len(b"".join(words).decode()),
        count_chars(_SYMBOLS),
        sum(
            num_duplicates for num_duplicates, num_words in duplicate_lines if num_words
        ),
        _count_repeated_words(words),
        sum(
            num_duplicates * num_words for num_duplicates, num_words in duplicate_lines
        ),
        sum(map(eq, words, words[1:])),
        len(words) - len(text.translate(None, _PUNCTUATION + _DIGITS).split()),
        count_chars(_CAPITALS),
        count_chars(_DIGITS),
        count_chars(_PUNCTUATION),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words in repeated n-grams. To save memory, only n-grams with duplicate hashes are stored and compared."""
    ngrams = zip(
        *(islice(words, offset, None) for offset in range(_REPEAT_WINDOW)), strict=False
    )
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    if not len(
        duplicate_hashes := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ):
        return 0
    first_starts = {}
    is_repeat_start = np.zeros(len(hashes), bool)
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        if (
            first_start := first_starts.setdefault(
                b" ".join(words[start : start + _REPEAT_WINDOW]), start
            )
        ) != start:
            is_repeat_start[first_start] = is_repeat_start[start] = True
    gaps = np.diff(np.flatnonzero(is_repeat_start), append=len(words))
    return int(np.minimum(gaps, _REPEAT_WINDOW).sum())
