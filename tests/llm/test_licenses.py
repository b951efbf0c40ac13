"""Tests for license detection."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import DEFAULT_TEMPLATES, Template
from tallyhouse.llm.licenses import TemplateIndex, find_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    create_documents_df,
    generate_prose,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows


def scan(texts, templates=DEFAULT_TEMPLATES):
    return TemplateIndex(templates, 0.8, 0.999).scan(pa.array(texts))


def brute_force_max_containment(template, text):
    """Return the maximum shingle containment over all template-length windows of the text."""
    template_words, words = (
        re.findall(r"\w+", content) for content in (template, text)
    )
    shingles = set(zip(template_words, template_words[1:], template_words[2:]))
    windows = (
        words[start : start + len(template_words)] for start in range(len(words))
    )
    return max(
        len(shingles & set(zip(window, window[1:], window[2:]))) for window in windows
    ) / len(shingles)


def test_detects_every_template_at_any_offset():
    rng, texts, expected = Random(12), [], []
    for template in DEFAULT_TEMPLATES:
        for offset in range(9):
            texts.append(
                f"{generate_prose(rng, offset)} {template.text.upper()} {generate_prose(rng, offset % 3)}"
            )
            expected.append([(template.license, 1.0)])
    assert [
        [(match[0], match[3]) for match in matches] for matches in scan(texts)
    ] == expected


@pytest.mark.parametrize("length", [7, 9, 20, 41, 42, 60, 150])
def test_edited_copies_match_only_when_containment_meets_threshold(length):
    rng = Random(length)
    words = [f"term{index}" for index in range(length)]
    texts = []
    for _ in range(150):
        edited_words = list(words)
        for _ in range(rng.randint(0, length // 10 + 1)):
            position = rng.randrange(len(edited_words))
            edited_words[position : position + rng.randint(0, 1)] = [
                "edit"
            ] * rng.randint(0, 1)
        texts.append(
            f"{generate_prose(rng, rng.randint(0, 30))} {' '.join(edited_words)} {generate_prose(rng, rng.randint(0, 9))}"
        )
    expected_scores = [
        brute_force_max_containment(" ".join(words), text) for text in texts
    ]
    results = scan(texts, [Template("own", " ".join(words))])
    assert [[match[3] for match in matches] for matches in results] == [
        [score] if score >= 0.8 else [] for score in expected_scores
    ]
    assert (
        any(0.8 <= score < 1 for score in expected_scores)
        and min(expected_scores) < 0.8
    )


def test_distinguishes_license_variants_and_ignores_near_misses():
    expected = {
        "GNU General Public License, version 2": ["GPL-2.0"],
        "CC BY-NC-SA 4.0 or cc by 3.0": ["CC-BY-NC-SA-4.0", "CC-BY-3.0"],
        "GNU General Public License, version 9": [],
        "all the rights are reserved under MIT": [],
    }
    assert [
        [match[0] for match in matches] for matches in scan(list(expected))
    ] == list(expected.values())


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    long_text = (
        "İ \U0001f600 "
        + generate_prose(Random(13), 100_000)
        + "\n * All\n * Rights reserved!"
    )
    documents_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, long_text, long_text],
        [*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    result_df = find_licenses(with_conflicting_columns(documents_df))
    match = {
        "license": "all-rights-reserved",
        "start": long_text.index("All"),
        "end": len(long_text) - 1,
        "containment": 1,
    }
    assert [matches for _, matches in rows(result_df)] == [
        [match],
        [match],
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    assert rows(find_licenses(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses(documents_df, [Template("short", "MIT License")])


def test_license_scan_query_on_sample_data(spark):
    keywords = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU",
        "MIT": "MIT License",
    }
    keywords["all-rights-reserved"] = "rights reserved"
    expected = [
        (doc_id, ",".join(name for name in keywords if keywords[name] in text))
        for doc_id, text in sample_texts().items()
    ]
    assert (
        rows(queries.license_scan(spark, SAMPLE_DIR), "doc_id", "licenses") == expected
    )
