"""Tests for secret scanning. All credentials are synthetic and grant no access."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.secrets import (
    DEFAULT_RULES,
    Rule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tallyhouse.llm.trigrams import MATCH_ALL, Query, TrigramIndex, build_trigram_query
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    sha256_hex,
    create_documents_df,
    sample_texts,
    generate_random_texts,
    format_spans,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return TrigramIndex(pa.array(texts), query.trigrams()).candidates(query).tolist()


def test_trigram_query_excludes_texts_missing_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == Query(
        True, frozenset({b"aki", b"kia"})
    )
    assert candidates(
        r"(?i)api_?key\s*=", ["API_KEY=", "apikey", "api key", "", "ap", "ikey"]
    ) == [0, 1]
    assert candidates("abc.*(def|ghi)", ["abc", "def abc", "ghi", "abcghi"]) == [1, 3]
    assert [
        rule.kind
        for rule, query in SecretScanner(DEFAULT_RULES).queries.items()
        if query == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|d", "(abc)?", "(abc)*", "[^a]bc", r"\w{9}", "(?u:(?i:key))"]
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = Random(4)

    def generate_pattern(depth):
        atoms = [
            "a",
            "b",
            "é",
            "B",
            "ab",
            "bab",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            "(?=a)",
            r"(?:\b)",
        ]
        if depth:
            atoms += [
                f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})",
                f"(?i:{generate_pattern(depth - 1)})",
            ] * 2
        quantifiers = [*[""] * 8, "?", "*", "+", "{2}", "{1,3}", "{4,}"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 4))
        )

    texts = generate_random_texts(rng, [*"aabbéAB c"], 300, 10)
    num_pruned = 0
    for pattern in (generate_pattern(1) for _ in range(400)):
        candidate_indices = set(candidates(pattern, texts))
        assert {
            index
            for index, text in enumerate(texts)
            if re.search(pattern, text, re.ASCII)
        } <= candidate_indices
        num_pruned += len(texts) - len(candidate_indices)
    assert num_pruned > 30_000


def test_base_spans_match_reference_patterns(spark):
    fragments = [
        *" =:'\"é\n\U0001f600",
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "AKIA",
        "A1B2C3D4",
        "0a1b2c3d4e5f",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(Random(5), fragments, 3000, 25),
        "z" * 2_000_000 + " token=abcdef",
    ]
    results = rows(
        find_secrets(with_conflicting_columns(create_documents_df(spark, texts)))
    )
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in doc_spans]
        for _, doc_spans in results
    ]
    assert spans == [brute_force.find_secret_spans(text or "") for text in texts]
    assert {span[0] for doc_spans in spans for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_known_formats_and_custom_rule():
    filler = "Zq7" * 14
    examples = {
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{filler}\n",
        "github_token": f"ghp_{filler}",
        "slack_token": f"xoxb-{filler}",
        "stripe_key": f"sk_live_{filler}",
        "google_key": f"AIza{filler}",
        "web_token": f"eyJ{filler}.eyJ{filler}.{filler}",
        "bearer": f"Authorization: Bearer {filler}",
        "url_password": "postgres://shop:hunter2@db.example/x",
        "pin": "PIN 1234",
    }
    results = SecretScanner([*DEFAULT_RULES, Rule("pin", r"PIN (\d{4})", 1)]).scan(
        pa.array(examples.values())
    )
    assert [[span.kind for span in spans] for spans in results] == [
        [kind] for kind in examples
    ]


def test_redaction_replaces_only_secret_values_and_preserves_rows_and_columns(spark):
    secret_text = f'é token = "{"ab" * 20}" and AKIA{"Z" * 16}'
    input_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [secret_text, secret_text, None, "", "token: short"],
            [None, None, 1, 2, 3],
        )
    )
    redacted_df = redact_secrets(input_df)
    expected_text = 'é token = "[SECRET]" and [SECRET]'
    assert [text for _, text in rows(redacted_df, "doc_id", "text")] == [
        expected_text,
        expected_text,
        None,
        "",
        "token: short",
    ]
    assert rows(redacted_df.drop("text")) == rows(input_df.drop("text"))
    assert rows(find_secrets(redacted_df), "max(size(spans))") == [(0,)]
    assert "Exchange" not in get_executed_plan(redacted_df)
    assert (
        rows(find_secrets(create_documents_df(spark, [])))
        == rows(redact_secrets(create_documents_df(spark, [])))
        == []
    )


def test_query_matches_reference_on_sample_data(spark):
    expected = []
    for doc_id, text in sample_texts().items():
        spans = brute_force.find_secret_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (doc_id, *counts, sha256_hex(format_spans(spans)), format_spans(spans))
        )
    assert rows(queries.secret_scan(spark, SAMPLE_DIR)) == expected
