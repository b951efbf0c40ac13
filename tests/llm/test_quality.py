"""Tests for document quality rules. The low-quality texts are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tallyhouse.llm import quality, queries
from tallyhouse.llm.isolation_forest import IsolationForest
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    create_documents_df,
    generate_prose,
    sample_texts,
    generate_random_texts,
    with_conflicting_columns,
)
from tests.support import create_df, rows

BASE_COUNTS = quality.COUNT_COLUMNS[:5]
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(f"{word} {word} {word} {word}" for word in text.split()),
    lambda text: " ".join(str(index * 7919) for index in range(len(text.split()))),
)


def create_labels_df(spark, *labels):
    return create_df(
        spark,
        [{"doc_id": doc_id, "quality": label} for doc_id, label in labels],
        "doc_id BIGINT, quality INT",
    )


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic texts and a parallel list of flags marking the uncorrupted ones."""
    rng = Random(6)
    clean_flags = [index % 7 > 0 for index in range(700)]
    clean_texts = (generate_prose(rng, rng.randint(25, 400)) for _ in clean_flags)
    return [
        text if is_clean else rng.choice(TEXT_CORRUPTIONS)(text)
        for text, is_clean in zip(clean_texts, clean_flags)
    ], clean_flags


def test_rule_counts_match_reference(spark):
    fragments = [
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        " \n",
        "é ",
        "#|<",
        "\x1c",
        "\x0b",
        "a b a b a b a b ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(Random(7), fragments, 800, 40),
        generate_prose(Random(8), 20_000) * 2,
    ]
    stats_df = quality.compute_rule_statistics(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(stats_df, "doc_id", *BASE_COUNTS) == expected


def test_base_rule_boundaries_apply_without_labels(spark):
    def build_text(num_repeated, num_unique):
        return " ".join(
            [
                *map(str, range(num_repeated)),
                *(f"w{n}" for n in range(num_unique)),
                *map(str, range(num_repeated)),
            ]
        )

    texts = [
        build_text(0, 19),
        build_text(0, 20),
        build_text(9, 42),
        build_text(9, 41),
        None,
        build_text(0, 20),
    ]
    assessed_df = quality.assess_quality(
        create_documents_df(spark, texts, [0, 1, 2, 3, 4, None]),
        create_labels_df(spark),
    )
    assert [kept for _, kept in rows(assessed_df, "doc_id", "kept")] == [
        True,
        False,
        True,
        True,
        False,
        False,
    ]
    assert (
        rows(
            quality.assess_quality(
                create_documents_df(spark, []), create_labels_df(spark, (1, 1))
            )
        )
        == []
    )


def test_isolation_forest_detects_outliers_in_constant_training_feature():
    points = np.column_stack(
        [np.random.default_rng(0).normal(0.4, 0.02, 500), np.zeros(500)]
    )
    inlier_score, outlier_score, unseen_value_score = IsolationForest.grow(
        points
    ).scores(np.array([[0.4, 0], [0.6, 0], [0.4, 0.6]]))
    assert (
        inlier_score == pytest.approx(0.5, abs=0.02)
        and min(outlier_score, unseen_value_score) > 0.65
    )


@pytest.mark.parametrize("labelled", [350, 0], ids=["calibrated", "without_labels"])
def test_classifies_held_out_documents_correctly(spark, corpus, labelled):
    texts, clean_flags = corpus
    labels_df = create_labels_df(
        spark,
        *((doc_id, int(clean_flags[doc_id])) for doc_id in range(labelled)),
        (699, None),
        (None, 0),
    )
    kept_flags = [
        kept
        for _, kept in rows(
            quality.assess_quality(create_documents_df(spark, texts), labels_df),
            "doc_id",
            "kept",
        )
    ]
    assert kept_flags[350:] == clean_flags[350:]


def test_threshold_is_calibrated_from_labels(spark, corpus):
    texts, _ = corpus
    positive_labels_df = create_labels_df(
        spark, *((doc_id, 1) for doc_id in range(len(texts)))
    )
    assert rows(
        quality.assess_quality(create_documents_df(spark, texts), positive_labels_df),
        "bool_and(kept)",
    ) == [(True,)]


def test_filter_preserves_duplicate_rows_and_all_columns(spark, corpus):
    texts, clean_flags = corpus
    labels_df = create_labels_df(
        spark, *enumerate(map(int, clean_flags)), *enumerate(map(int, clean_flags))
    )
    model = quality.fit(
        quality.compute_rule_statistics(create_documents_df(spark, texts)),
        labels_df,
        sample_rows=100,
    )
    input_df = with_conflicting_columns(
        create_documents_df(spark, [texts[0], texts[1], texts[1], None], [1, 1, 1, 2])
    )
    assert rows(quality.filter_by_quality(input_df, model)) == rows(
        input_df.filter(input_df.text == texts[1])
    )


def test_query_matches_reference_on_sample_data(spark):
    assessed_df = queries.quality_rules(spark, SAMPLE_DIR)
    expected = [
        (doc_id, *brute_force.compute_quality_counts(text))
        for doc_id, text in sample_texts().items()
    ]
    assert rows(assessed_df, "doc_id", *BASE_COUNTS) == expected
    labelled_df = assessed_df.join(
        queries.read_table(spark, SAMPLE_DIR, "labels"), "doc_id"
    ).filter("NOT base_failed")
    assert rows(labelled_df, "count_if(kept <> (quality = 1))") == [(0,)]
