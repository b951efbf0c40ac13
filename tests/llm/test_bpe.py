"""Tests for byte-level BPE, using tiktoken as the reference."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.runtime import select_texts as whole_texts
from tallyhouse.llm.tokenizing import resolve_vocabulary_path
from tests.llm.brute_force import ranked_encoding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    sha256_hex,
    create_documents_df,
    generate_prose,
    sample_texts,
    generate_random_texts,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df, rows

TEXT_FRAGMENTS = [
    *" \n\t'stlré1.!",
    "  ",
    "'ll",
    "'re",
    "the",
    "東京",
    "\U0001f600",
    " ",
    "123",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(7, 6), (23, 16), (65_536, 512)])
def test_matches_tiktoken_and_round_trips_for_any_chunk_size(
    spark, vocabulary, chunk_chars, overlap
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(Random(chunk_chars), TEXT_FRAGMENTS, 400, 60),
        "x " + "a" * 200 + " " * 90 + "y",
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, texts)),
        vocabulary,
        chunk_chars,
        overlap,
    )
    expected = [
        (ranked_encoding().encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]
    assert [row[1:] for row in rows(bpe.decode(encoded_df, vocabulary))] == expected


def test_chunks_are_stitched_unless_pre_token_spans_entire_overlap(spark, vocabulary):
    chunks_df = bpe._split_into_chunks(
        whole_texts(
            create_documents_df(spark, [generate_prose(Random(1), 300), "a" * 300])
        ),
        64,
        32,
    )
    split_points_df = chunks_df.join(
        bpe._find_split_points(chunks_df, vocabulary, 64, 32), ["text_key", "chunk"]
    )
    assert rows(split_points_df.select("doc_id", "stitched").distinct()) == [
        (0, True),
        (1, False),
    ]


def test_encodes_long_texts_with_duplicate_and_null_ids(spark, vocabulary):
    long_text = generate_prose(Random(2), 30_000) + "\U0001f600a" * 20_000
    repetitive_text = "ab" * 50_000
    encoded_df = bpe.encode(
        create_documents_df(
            spark,
            [long_text, long_text, repetitive_text, repetitive_text],
            [1, 1, 1, None],
        ),
        vocabulary,
    )
    expected = [
        (None, repetitive_text),
        (1, repetitive_text),
        (1, long_text),
        (1, long_text),
    ]
    assert [
        (doc_id, ids)
        for doc_id, _, ids in rows(encoded_df, "doc_id", "size(ids)", "ids")
    ] == [
        (doc_id, ranked_encoding().encode_ordinary(text)) for doc_id, text in expected
    ]
    assert rows(bpe.encode(create_documents_df(spark, []), vocabulary)) == []


def test_classification_of_every_code_point_matches_tiktoken(spark, vocabulary):
    # An apostrophe after a symbol joins that symbol's pre-token; after a letter or number it groups with the "s".
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF]
    texts = [
        "'s".join(characters[start : start + 30_000])
        for start in range(0, len(characters), 30_000)
    ]
    digest_expr = "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256)"
    actual = rows(
        bpe.encode(create_documents_df(spark, texts), vocabulary), "doc_id", digest_expr
    )
    expected = [
        sha256_hex(" ".join(map(str, ranked_encoding().encode_ordinary(text))))
        for text in texts
    ]
    assert actual == list(enumerate(expected))


def test_round_trip_encodes_and_decodes_once_in_single_python_step(spark, vocabulary):
    encoded_df = bpe.encode(
        queries.read_table(spark, SAMPLE_DIR, "documents"), vocabulary, chunk_chars=4096
    )
    udf_steps = [
        line
        for line in get_executed_plan(bpe.decode(encoded_df, vocabulary)).splitlines()
        if "apply(apply(" in line
    ]
    assert {step.count("apply(") for step in udf_steps} == {2}


def test_alternate_vocabulary_matches_tiktoken(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded_df = bpe.encode(
        create_documents_df(spark, texts),
        bpe.Vocabulary.from_file(resolve_vocabulary_path(name)),
    )
    assert [ids for _, ids in rows(encoded_df)] == list(
        map(ranked_encoding(name).encode_ordinary, texts)
    )


def test_decode_preserves_partial_utf8_and_replaces_unknown_ids(spark, vocabulary):
    lead_byte_id = ranked_encoding().encode_single_token(b"\xc3")
    ids_df = create_df(
        spark,
        [{"ids": ids} for ids in (None, [], [lead_byte_id], [-1, None, 10**6])],
        "ids ARRAY<INT>",
    )
    assert rows(bpe.decode(ids_df, vocabulary), "decoded") == [
        (b"",),
        (b"",),
        (b"\xc3",),
        ("�".encode() * 2,),
    ]


def test_round_trip_query_on_sample_data(spark):
    expected_ids = {
        doc_id: ranked_encoding().encode_ordinary(text)
        for doc_id, text in sample_texts().items()
    }
    assert rows(queries.byte_bpe_round_trip(spark, SAMPLE_DIR)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(sample_texts()[doc_id]),
        )
        for doc_id, ids in expected_ids.items()
    ]
