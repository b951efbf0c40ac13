"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

The bin-packing plan is built from just the histogram of piece lengths (:mod:`~tallyhouse.llm.cutting_stock`). It
assigns a slot to the n-th piece of each length, so executors can look up each piece's placement by row number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs
from tallyhouse.functions.sql import quoted
from tallyhouse.llm.cutting_stock import Configuration, plan_bins
from tallyhouse.llm.runtime import (
    map_batches,
    lengths_to_offsets,
    ranges,
    from_bytes_and_offsets,
    create_arrow_df,
    select_texts,
)
from tallyhouse.llm.tokenizing import DocumentEncoder
from tallyhouse.scratch import stage

SEQUENCE_LENGTH = 2048

_PLACEMENT_SCHEMA = """place_length long, first_number long, end_number long, side_by_side long, first_sequence long,
    first_offset long"""


def split_into_pieces(
    documents: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``sequence_length`` tokens. The last piece may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text produces one piece containing only the end token.
    Duplicate rows and null ids are processed normally, and extra columns are ignored.
    """
    split_batches = partial(_encode_and_split, encoder, sequence_length)
    return map_batches(
        select_texts(documents),
        split_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that every sequence is filled contiguously from 0.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Both are null if the length is null, non-positive or above ``sequence_length``.
    Duplicate rows are placed separately, and empty input gives empty output. Placement is independent of partitioning.
    """
    spark = pieces.sparkSession
    df = stage(pieces.drop("sequence_id", "offset")).rows
    df = df.selectExpr(
        f"struct({', '.join(map(quoted, df.columns))}) AS given",
        f"IF(length BETWEEN 1 AND {sequence_length}, CAST(length AS BIGINT), 0) AS length",
    )
    histogram = dict(df.groupBy("length").count().collect())
    plan = plan_bins(
        {length: count for length, count in histogram.items() if length},
        sequence_length,
    )
    # Safe to broadcast: the solver produces a fixed number of configurations per length, regardless of corpus size.
    placements_df = F.broadcast(
        create_arrow_df(spark, _iter_placements(plan), _PLACEMENT_SCHEMA)
    )
    join_condition = F.expr(
        "length = place_length AND number >= first_number AND number < end_number"
    )
    return (
        _add_row_numbers_by_length(df, histogram)
        .join(placements_df, join_condition, "left")
        .select(
            "given.*",
            *alias_exprs(
                sequence_id="first_sequence + (number - first_number) DIV side_by_side",
                offset="first_offset + (number - first_number) % side_by_side * length",
            ),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``length``, ``ids`` and ordered ``pieces``."""
    content_expr = (
        "sort_array(collect_list(struct(offset, doc_id, piece, length, ids)))"
    )
    return (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(*alias_exprs(length="sum(length)", content=content_expr))
        .select(
            "sequence_id",
            "length",
            *alias_exprs(
                ids="aggregate(content, X'', (ids, next) -> concat(ids, next.ids))",
                pieces="transform(content, it -> struct(it.doc_id, it.piece, it.offset, it.length))",
            ),
        )
    )


def _encode_and_split(
    encoder: DocumentEncoder, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        counts = -(-doc_lengths // sequence_length)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), counts)
        piece_indices = ranges(np.zeros_like(counts), counts)
        starts = piece_indices * sequence_length
        lengths = np.minimum(doc_lengths[doc_indices] - starts, sequence_length)
        yield batch["doc_id"].take(
            doc_indices
        ), piece_indices, starts, lengths, from_bytes_and_offsets(
            ids, lengths_to_offsets(lengths)
        )


def _add_row_numbers_by_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based row number within each length.

    To avoid skew, the n rows of each length are salted into sqrt(n) slices, so no window partition holds much more
    than sqrt(n) rows.
    """
    slice_counts = ((length, isqrt(count)) for length, count in histogram.items())
    df = df.join(
        F.broadcast(
            create_arrow_df(df.sparkSession, slice_counts, "length long, slices long")
        ),
        "length",
    ).withColumn("slice", F.expr("pmod(xxhash64(given.doc_id, given.piece), slices)"))
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY slice) - count AS earlier"
    )
    offsets_df = (
        df.groupBy("length", "slice").count().selectExpr("length", "slice", offset_expr)
    )
    row_number_expr = "earlier + row_number() OVER (PARTITION BY length, slice ORDER BY given.doc_id, given.piece) - 1"
    return df.join(offsets_df, ["length", "slice"]).select(
        "given", "length", *alias_exprs(number=row_number_expr)
    )


def _iter_placements(plan: dict[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield one row per configuration and length, with its row number range and the position of its first piece."""
    assigned, sequence_id = Counter(), 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, count in configuration:
            yield length, assigned[length], assigned[
                length
            ] + num_sequences * count, count, sequence_id, offset
            assigned[length] += num_sequences * count
            offset += length * count
        sequence_id += num_sequences
