"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import re
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import pii, queries
from tallyhouse.llm.arrays import running_max, running_sum
from tallyhouse.llm.weak_supervision import LabelModel
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    sha256_hex,
    create_documents_df,
    generate_prose,
    sample_texts,
    generate_random_texts,
    format_spans,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df, rows


@pytest.fixture(scope="module")
def untrained(spark):
    return pii.fit(pii.candidates(create_documents_df(spark, [])))


def collect_pii_matches(spark, texts, model=None):
    results = rows(pii.find_pii(create_documents_df(spark, texts), model))
    return [
        [(span["kind"], texts[doc_id][span["start"] : span["end"]]) for span in spans]
        for doc_id, spans in results
    ]


def test_base_spans_match_reference_patterns(spark, untrained):
    fragments = [
        *"0125 -.+()@a_é\n\U0001f600",
        "255.",
        "256.",
        "007.",
        "b.c",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    texts = [
        *generate_random_texts(Random(2), fragments, 1500, 30),
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
    ]
    results = rows(pii.find_pii(create_documents_df(spark, texts), untrained))
    base_spans = [
        [(span["kind"], span["start"], span["end"]) for span in spans if span["base"]]
        for _, spans in results
    ]
    assert base_spans == list(map(brute_force.personal_data, texts))
    assert {kind for spans in base_spans for kind, _, _ in spans} == set(pii.BASE_KINDS)


def test_labelers_detect_additional_pii_without_false_positives(spark):
    expected = {
        "Please call me on (415) 555-0132 today": [("local_phone", "(415) 555-0132")],
        "Call +1 (415) 555-0132": [("phone", "+1 (415) 555-0132")],
        "SSN: 219-09-9999.": [("ssn", "219-09-9999")],
        "to DE89 3704 0044 0532 0130 00 now": [("iban", "DE89 3704 0044 0532 0130 00")],
        "was born on 12/03/1984 there": [("birth_date", "12/03/1984")],
        "at 221 Maple Grove Avenue, top floor": [("address", "221 Maple Grove Avenue")],
        "Dear Maria Schneider, ask Dr. Okonkwo": [
            ("name", "Maria Schneider"),
            ("name", "Okonkwo"),
        ],
        "card 4111 1111 1111 1112 expires soon": [
            ("possible_card", "4111 1111 1111 1112")
        ],
        "order 415 555 0132 shipped on 12/03/1984, ref 000-12-3456, part 4111111111111112": [],
        "Licensed under the GNU General Public License near Central Park. DE00 3704 0044 0532 0130 00": [],
    }
    assert collect_pii_matches(spark, list(expected)) == list(expected.values())


def test_expectation_maximisation_recovers_labeler_reliabilities():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.72, 0.85, 0.75])
    true_labels = rng.choice([-1, 1], 50_000)[:, None]
    votes = np.where(
        rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    weighted_vote = model.probabilities(votes) > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert (
        np.mean(weighted_vote == (true_labels[:, 0] > 0))
        > np.mean(majority_vote == (true_labels[:, 0] > 0)) + 0.02
    )


def test_classifier_learns_contexts_not_covered_by_labelers(spark):
    rng = Random(3)

    def generate_name():
        return " ".join(
            word.capitalize() for word in re.findall(r"\w+", generate_prose(rng, 2))
        )

    person_texts = [
        f"we interviewed Maria {generate_name().split()[0]} yesterday"
        for _ in range(300)
    ]
    place_texts = [f"boats cross {generate_name()} daily" for _ in range(300)]
    model = pii.fit(
        pii.candidates(create_documents_df(spark, person_texts + place_texts))
    )
    unseen_names = [generate_name() for _ in range(20)]
    held_out = [f"we interviewed {name} yesterday" for name in unseen_names]
    assert collect_pii_matches(spark, held_out, model) == [
        [("name", name)] for name in unseen_names
    ]
    assert (
        collect_pii_matches(
            spark, [f"boats cross {name} daily" for name in unseen_names], model
        )
        == [[]] * 20
    )


def test_handles_edge_case_rows_and_long_repetitive_texts(spark):
    long_texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "x@y" + ".z" * 100_000,
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts, "a@b.c " * 20_000, "a@b.c", "a@b.c"]
    doc_ids = [*range(len(texts) - 2), None, None]
    pii_df = pii.find_pii(
        with_conflicting_columns(create_documents_df(spark, texts, doc_ids))
    )
    assert [count for _, count in rows(pii_df, "doc_id", "size(spans)")] == [
        1,
        1,
        *[0] * 13,
        1,
        20_000,
    ]
    assert not re.findall(
        "Python|Arrow|Pandas", get_executed_plan(pii_df.selectExpr("size(spans)"))
    )
    assert rows(pii.find_pii(create_documents_df(spark, []))) == []


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, untrained):
    texts = [
        None,
        "",
        "nothing here",
        "é 10.0.0.1@host.example, 8.8.8.8\U0001f600 or a@b.c",
    ]
    input_df = with_conflicting_columns(create_documents_df(spark, texts))
    redacted_df = pii.redact_pii(input_df, untrained)
    assert rows(redacted_df, "doc_id", "text") == list(
        enumerate([*texts[:3], "é [IP], [IP]\U0001f600 or [EMAIL]"])
    )
    assert rows(redacted_df.drop("text")) == rows(input_df.drop("text"))


def test_running_sum_and_max_across_block_boundaries(spark):
    arrays = [
        Random(size).choices(range(1000), k=size)
        for size in (0, 1, 255, 256, 257, 1000)
    ]
    df = create_df(
        spark, [{"numbers": numbers} for numbers in arrays], "numbers ARRAY<INT>"
    )
    actual = rows(
        df,
        "size(numbers)",
        f"{running_sum('numbers')} AS sums",
        f"{running_max('numbers')} AS tops",
    )
    assert actual == [
        (len(numbers), list(accumulate(numbers)), list(accumulate(numbers, max)))
        for numbers in arrays
    ]


def test_query_matches_reference_on_sample_data(spark):
    expected = []
    for doc_id, text in sample_texts().items():
        spans = brute_force.personal_data(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        expected.append(
            (doc_id, *counts, sha256_hex(format_spans(spans)), format_spans(spans))
        )
    assert rows(queries.personal_data(spark, SAMPLE_DIR)) == expected
