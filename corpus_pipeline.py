"""Turn raw documents into packed training sequences: quality filtering, near-deduplication, secret redaction, packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
return the columns of ``documents``. This module belongs to :mod:`tallyhouse.llm`.

Every stage treats null text as empty, processes text without truncation, and returns no rows for empty input. Extra
columns, including their nulls and regardless of name, pass through all stages but the last, which ignores them.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import repartition_small_input
from tallyhouse.llm import packing, quality, secrets, simhash
from tallyhouse.llm.queries import packing_layout, read_labels, read_table
from tallyhouse.scratch import scratch_folder, scratch_scope
from tallyhouse.session import build_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and an anomaly threshold calibrated on ``labels``.

    Empty documents are dropped. Duplicate rows and rows with a null id are evaluated like any other.
    """
    docs = repartition_small_input(docs, "doc_id")
    return quality.filter_by_quality(
        docs,
        quality.fit(quality.compute_rule_statistics(docs), read_labels(spark, sf_dir)),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster linked by a SimHash Hamming distance of at most 3.

    Empty documents form one cluster. Duplicate rows are reduced to one, and a row with a null id is kept only if
    its cluster has no row with an id.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``, without dropping any documents.

    Rows without secrets are unchanged, including duplicates and rows with null text.
    """
    return secrets.redact_secrets(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ids, a position in a sequence of at most 2,048 tokens.

    An empty document yields one chunk containing only the end token. Duplicate rows and rows with a null id each
    get their own positions.
    """
    return packing_layout(docs, with_ids=True)


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory.

    Each output is deleted once the next is written, so the directory never holds more than two copies of the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage_fn in STAGES:
        stage_dir = scratch_folder(spark)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet((stage_dir / name).uri)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet((stage_dir / name).uri)
        previous_dir = stage_dir
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    with scratch_scope():
        packing.assemble_sequences(run(build_session(), args.corpus)).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
