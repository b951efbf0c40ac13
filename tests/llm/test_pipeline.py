"""Tests for the corpus pipeline. The credential and low-quality text are synthetic."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tallyhouse.scratch import stage
from tests.llm import brute_force
from tests.llm.support import (
    SAMPLE_DIR,
    generate_prose,
    sample_texts,
    with_conflicting_columns,
)
from tests.support import create_df, rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def run_pipeline_stages(spark, docs_df, data_dir):
    return [
        docs_df := stage(transform(spark, docs_df, str(data_dir))).rows
        for _, transform in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(16)
    clean_texts = [generate_prose(rng, 100) for _ in range(40)]
    secret_text = f"{generate_prose(rng, 100)} password=correct-horse"
    long_text = generate_prose(rng, 50_000)
    texts = {
        **dict(enumerate(clean_texts)),
        40: secret_text,
        41: long_text,
        42: f"{long_text} more",
        43: clean_texts[0].replace(" ", " | "),
    }
    records = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*texts.items(), (44, None), (45, ""), (7, clean_texts[7])]
    ]
    input_df = with_conflicting_columns(create_df(spark, records, DOCUMENTS_SCHEMA))
    filtered_df, deduplicated_df, redacted_df, packed_df = run_pipeline_stages(
        spark, input_df, tmp_path
    )

    assert (
        filtered_df.columns
        == deduplicated_df.columns
        == redacted_df.columns
        == input_df.columns
    )
    assert [doc_id for (doc_id,) in rows(filtered_df, "doc_id")] == sorted(
        [*range(43), 7]
    )
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == list(range(42))
    expected_texts = [
        *clean_texts,
        secret_text.replace("correct-horse", "[SECRET]"),
        long_text,
    ]
    assert rows(redacted_df, "doc_id", "text") == list(enumerate(expected_texts))
    assert rows(redacted_df.filter("n_chars IS NOT NULL"), "doc_id", "n_chars") == [
        (40, len(expected_texts[40]))
    ]
    token_counts = [
        len(brute_force.encode_text("word_bpe_49k.json", text, 0))
        for text in expected_texts
    ]
    assert rows(packed_df.groupBy("doc_id").sum("length")) == list(
        enumerate(token_counts)
    )


@pytest.mark.parametrize(("number", "kept"), list(enumerate([3, 2, 5, 5])))
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, tmp_path, number, kept
):
    text = generate_prose(Random(17), 50)
    records = [
        {"doc_id": doc_id, "text": doc_text}
        for doc_id, doc_text in [(1, text), (1, text), (None, text), (2, None), (3, "")]
    ]
    _, transform = corpus_pipeline.STAGES[number]
    assert (
        len(
            rows(
                transform(
                    spark,
                    with_conflicting_columns(
                        create_df(spark, records, DOCUMENTS_SCHEMA)
                    ),
                    str(tmp_path),
                )
            )
        )
        == kept
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert (
        list(
            map(
                rows,
                run_pipeline_stages(
                    spark, create_df(spark, [], DOCUMENTS_SCHEMA), tmp_path
                ),
            )
        )
        == [[]] * 4
    )


def test_pipeline_keeps_most_sample_documents_and_removes_near_duplicates(
    spark, tmp_path
):
    corpus_pipeline.main([SAMPLE_DIR, str(tmp_path / "sequences")])
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert rows(
        sequences_df, "max(length)", "bool_and(octet_length(ids) = 4 * length)"
    ) == [(2048, True)]
    retained_ids = {
        doc_id for (doc_id,) in rows(sequences_df, "explode(pieces.doc_id)")
    }
    assert len(retained_ids) > 0.7 * len(sample_texts())
    assert not brute_force.find_hamming_pairs(
        {
            doc_id: brute_force.compute_simhash(sample_texts()[doc_id])
            for doc_id in retained_ids
        },
        3,
    )
