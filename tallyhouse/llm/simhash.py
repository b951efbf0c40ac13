"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.frames import alias_exprs
from tallyhouse.functions.sql import quoted
from tallyhouse.llm.components import assign_component_ids
from tallyhouse.llm.pigeonhole import BITS, find_hamming_edges
from tallyhouse.llm.runtime import (
    SANITIZED_TEXT_SQL,
    make_batch_udf,
    map_batches,
    stage_narrow,
    select_texts,
    arrow_to_list,
)
from tallyhouse.operators.skew import join_parent
from tallyhouse.scratch import stage

_SEED = 42
_MAX_SHINGLES_IN_MEMORY = 65_535


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    rows_per_slice: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if they differ in at most ``max_distance`` bits; no edge is missed. They are deduplicated
    before the search, so a large group of exact duplicates costs the same as one document. Texts without words,
    including nulls, have fingerprint 0 and are matched normally. Duplicate rows each produce an output row. Null ids
    are ignored in the minimum, so a group with only null ids has a null ``component_id``. Extra columns are ignored.
    """
    fingerprint_fn = _make_fingerprint_fn(shingle_words)

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return ((batch["doc_id"], fingerprint_fn(batch["text"])) for batch in batches)

    fingerprints = stage(
        map_batches(
            select_texts(documents), fingerprint_batches, "doc_id long, node long"
        )
    )
    nodes = stage_narrow(
        fingerprints.rows.groupBy("node").agg(*alias_exprs(smallest_id="min(doc_id)")),
        fingerprints.row_count,
    )
    edges = stage_narrow(
        find_hamming_edges(nodes, max_distance, rows_per_slice),
        nodes.row_count * (max_distance + 1),
    )
    groups_df = join_parent(
        fingerprints.rows, assign_component_ids(nodes.rows, edges), "node", "inner"
    )
    return groups_df.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Rows with duplicate or null ids are distinguished by fingerprint: where such an id represents a group, the row
    with the smallest text is kept for each fingerprint. Only these ambiguous rows are fingerprinted a second time.
    """
    groups = stage(find_near_duplicate_groups(documents, shingle_words, max_distance))
    id_flags_df = groups.rows.groupBy(F.col("doc_id").alias("listed_id")).agg(
        *alias_exprs(leads="bool_or(doc_id <=> component_id)", shared="count(*) > 1")
    )
    flagged_ids = stage_narrow(
        id_flags_df.filter("shared OR NOT leads"),
        groups.row_count,
        contested="count_if(leads)",
    )
    keyed_df = documents.select(
        _doc_id(), F.struct(*map(quoted, documents.columns)).alias("given")
    )
    ids_match = F.expr("doc_id <=> listed_id")
    deduped_df = keyed_df.join(flagged_ids.rows, ids_match, "left_anti").select("given")
    if flagged_ids.measured["contested"]:
        ambiguous_df = keyed_df.join(
            flagged_ids.rows.filter("leads"), ids_match, "left_semi"
        ).select("*", "given.text")
        candidates_df = (
            ambiguous_df.withColumn("print", fingerprint(ambiguous_df, shingle_words))
            .groupBy("doc_id", "print")
            .agg(*alias_exprs(given=f"min_by(given, {SANITIZED_TEXT_SQL})"))
        )
        canonical_df = groups.rows.filter("doc_id <=> component_id").selectExpr(
            "doc_id AS listed_id", "fingerprint"
        )
        deduped_df = deduped_df.union(
            candidates_df.join(
                canonical_df.distinct(), ids_match & F.expr("print = fingerprint")
            ).select("given")
        )
    return deduped_df.select("given.*")


def fingerprint(documents: DataFrame, shingle_words: int = 3) -> Column:
    """Return the SimHash of the ``text`` column as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words (or all words of a
    shorter text) is joined with spaces and hashed using XXH64 with seed 42. An output bit is set if it is set in more
    than half of the hashes, counting duplicates.
    """
    return make_batch_udf(
        documents.sparkSession, _make_fingerprint_fn(shingle_words), "long"
    )(F.expr(SANITIZED_TEXT_SQL))


def _make_fingerprint_fn(shingle_words: int) -> Callable[[pa.Array], np.ndarray]:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return partial(_compute_fingerprints, shingle_words)


def _doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _compute_fingerprints(shingle_words: int, contents: pa.Array) -> np.ndarray:
    bit_counts = np.zeros((len(contents), BITS), np.int64)
    shingle_counts = np.zeros((len(contents), 1), np.int64)
    for row, content in enumerate(arrow_to_list(contents.cast(pa.large_binary()))):
        words = content.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False,
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        while len(chunk := np.fromiter(islice(hashes, _MAX_SHINGLES_IN_MEMORY), "<u8")):
            bit_counts[row] += (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            shingle_counts[row] += len(chunk)
    return np.packbits(2 * bit_counts > shingle_counts).view("<i8")
