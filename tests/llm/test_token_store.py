"""Tests for the binary token store, its perfect hash index and the cached document encoder."""

from __future__ import annotations

import zlib
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer, models, normalizers

from tallyhouse.llm import perfect_hash, queries, tokenizing
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tallyhouse.llm.tokenizing import DocumentEncoder, resolve_vocabulary_path
from tests.llm.brute_force import encode_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    create_documents_df,
    generate_prose,
    sample_texts,
    generate_random_texts,
    with_conflicting_columns,
)
from tests.support import rows

VOCABULARY = "byte_bpe_50k.json"


def load_encoder(vocabulary=VOCABULARY, end_id=2, **options):
    return DocumentEncoder.from_file(
        resolve_vocabulary_path(vocabulary), end_id, **options
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer_despite_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 20_000)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *"   \n.,'sTé1©́Σ",
        "'ll",
        "<|endoftext|>",
        "東",
        "\U0001f600",
    ]
    for seed in range(3):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *generate_random_texts(Random(seed), fragments, 1000, 20),
        ]
        assert encode_texts(load_encoder(name), texts) == [
            encode_text(name, text, 2) for text in texts
        ]


def test_encoder_supports_special_tokens_as_text_and_full_text_fallback():
    assert (
        50256
        not in encode_texts(load_encoder(specials_as_text=True), ["<|endoftext|>"])[0]
    )
    tokenizer = Tokenizer(models.BPE({"_": 0, "a": 1, " ": 2}, []))
    tokenizer.normalizer = normalizers.Prepend("_")
    assert encode_texts(DocumentEncoder(tokenizer.to_str(), 9), ["aa a", ""]) == [
        [0, 1, 1, 2, 1, 9],
        [9],
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_perfect_and_minimal(count):
    keys = np.arange(count) * 2**33 - 5
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, count)], count
    )
    assert sorted(slots) == list(range(count))


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["16_bits", "32_bits"])
def test_shards_store_raw_token_ids_in_order_and_support_key_lookup(
    spark, tmp_path, end_id
):
    rng = Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        *["word " * 300_000] * 3,
        *(generate_prose(rng, 20) for _ in range(200)),
    ]
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    expected = {
        key: encode_text(VOCABULARY, text, end_id)
        for key, text in sorted(zip(keys, texts, strict=True))
    }
    input_df = create_documents_df(
        spark, [*texts, "zzz repeated key", "no key"], [*keys, keys[-1], None]
    )
    store_dir = tmp_path / "a store, 100% é"
    write_token_store(
        with_conflicting_columns(input_df),
        load_encoder(end_id=end_id),
        str(store_dir),
        1000,
        keys_per_index_file=9,
    )

    store = TokenStore.open(str(store_dir))
    stream = np.concatenate(
        [np.fromfile(store_dir / name, store.id_type) for name, _ in store.shards]
    )
    assert len(store.shards) > 1 and stream.tolist() == [
        token for ids in expected.values() for token in ids
    ]
    assert {key: store.get(key).tolist() for key in keys} == expected
    assert all(store.get(key) is None for key in range(500, 800))

    offsets = dict(
        zip(expected, accumulate(map(len, expected.values()), initial=0), strict=False)
    )
    lookup_keys = sorted(keys[::2])
    lookup_df = create_documents_df(
        spark, [""] * (len(lookup_keys) + 3), [*lookup_keys, lookup_keys[0], None, 777]
    )
    assert rows(store.fetch(lookup_df)) == [
        (
            key,
            offsets[key],
            len(expected[key]),
            np.array(expected[key], "<u4").tobytes(),
        )
        for key in lookup_keys
    ]


def test_ignores_orphaned_files_from_failed_task_attempts(spark, tmp_path):
    class FailOnceEncoder(DocumentEncoder):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost in the test")
            return super().encode(texts)

    encoder = FailOnceEncoder.from_file(resolve_vocabulary_path(VOCABULARY), 2)
    store = write_token_store(
        create_documents_df(spark, ["one", "two"]), encoder, str(tmp_path)
    )
    assert len(list(tmp_path.glob("*.bin"))) == 2 * len(store.shards)
    assert store.get(1).tolist() == encode_text(VOCABULARY, "two", 2)


def test_empty_store_returns_no_results_and_rejects_overwrite(spark, tmp_path):
    store = write_token_store(
        create_documents_df(spark, []), load_encoder(), str(tmp_path)
    )
    assert (store.get(0), rows(store.fetch(create_documents_df(spark, ["x"])))) == (
        None,
        [],
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, ["x"]), load_encoder(), str(tmp_path)
        )


def test_query_matches_reference_on_sample_data(spark):
    expected, offset = [], 0
    for doc_id, text in sample_texts().items():
        ids = np.array(encode_text(VOCABULARY, text, 2), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows(queries.token_store_round_trip(spark, SAMPLE_DIR)) == expected
