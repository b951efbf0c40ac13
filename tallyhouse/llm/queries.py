"""Queries that run the operators on a directory of corpus tables, as functions of ``(spark, data_dir)``.

The directory holds the Parquet tables ``documents``, ``labels`` and ``embeddings``. Results use digests in place of
texts and token ids, keeping them compact enough to compare row by row across runs or systems.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.files import Location
from tallyhouse.frames import create_literal_df, alias_exprs, repartition_small_input
from tallyhouse.functions.sql import is_in, literal
from tallyhouse.llm import (
    bpe,
    embeddings,
    licenses,
    packing,
    pii,
    quality,
    secrets,
    simhash,
)
from tallyhouse.llm.arrays import format_spans
from tallyhouse.llm.token_store import write_token_store
from tallyhouse.llm.tokenizing import DocumentEncoder, resolve_vocabulary_path
from tallyhouse.scratch import scratch_folder
from tallyhouse.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, or return an empty DataFrame if the table does not exist."""
    if (Location(spark, data_dir) / "labels.parquet").exists():
        return read_table(spark, data_dir, "labels")
    return create_literal_df(spark, [], "doc_id BIGINT, quality INT")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all its PII spans."""
    return _build_span_report(
        pii.find_pii(_read_documents(spark, data_dir)), pii.BASE_KINDS
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(
        resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        *alias_exprs(
            n_tokens="CAST(size(ids) AS BIGINT)",
            ids_sha256="sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base secret counts by kind, a digest of its base spans, and all its secret spans."""
    return _build_span_report(
        secrets.find_secrets(_read_documents(spark, data_dir)),
        [rule.kind for rule in secrets.BASE_RULES],
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, quality filter result and anomaly score."""
    assessed_df = quality.assess_quality(
        _read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.95), group, and whether deduplication keeps it."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a scratch token store, fetch each by key, and return its offset, length and checksum."""
    documents_df = read_table(spark, data_dir, "documents")
    encoder = DocumentEncoder.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    store = write_token_store(documents_df, encoder, scratch_folder(spark).uri)
    return store.fetch(documents_df).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their matched spans and the highest containment score."""
    spans_sql = "transform(matches, it -> struct(it.license AS kind, it.start, it.end))"
    return licenses.find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        *alias_exprs(
            n_matches="CAST(size(matches) AS BIGINT)",
            licenses="array_join(array_sort(array_distinct(matches.license)), ',')",
            spans=format_spans(spans_sql),
            containment="array_max(matches.containment)",
        ),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and its position in a 2,048-token training sequence."""
    return packing_layout(_read_documents(spark, data_dir), tokenizer_dir)


def packing_layout(
    documents_df: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Compute :func:`packed_pieces` for any documents. Token ids are included and shuffled only if ``with_ids``."""
    encoder = DocumentEncoder.from_file(
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=0
    )
    pieces_df = packing.split_into_pieces(documents_df, encoder).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return (
        packing.pack_sequences(pieces_df).selectExpr("* EXCEPT (ids)", "ids")
        if with_ids
        else packing.pack_sequences(pieces_df.drop("ids"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, it -> it.kind = {literal(kind)})))"
        for kind in base_kinds
    }
    base_spans_sql = format_spans(
        f"filter(spans, it -> {is_in('it.kind', base_kinds)})"
    )
    return spans_df.select(
        "doc_id",
        *alias_exprs(
            **count_exprs,
            base_sha256=f"sha2({base_spans_sql}, 256)",
            spans=format_spans("spans"),
        ),
    )
