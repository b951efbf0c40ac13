"""Helpers for building small test corpora. All texts, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SAMPLE_DIR = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "It's  two,   spaced.\n\n\nwords \n y.",
    "naïve café  crème \n東京 \U0001f600\U0001f600 İstanbul ΣΑΣ é ́x",
    "a\x00b\x1c\x85 c\r\nd\x0b\x0ce",
    "<|endoftext|> x.<|endoftext|>'ll've 3.14, 1,000",
)

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """ids node spans kept given counts chunk text_key fingerprint component_id start length piece part copies
    n_words digest found value matches sequence_id offset bucket candidates has_digit turns listed_id a.b""".split()


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
        "doc_id BIGINT, text STRING",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_prose(rng: Random, word_count: int) -> str:
    syllables = "an er in on ka lo mi nu pe ra si tu ve wo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def generate_random_texts(
    rng: Random, fragments: list[str], count: int, max_fragments: int
) -> list[str]:
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


@cache
def sample_texts() -> dict[int, str]:
    table = pq.read_table(f"{SAMPLE_DIR}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def format_spans(spans: Iterable[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)
