"""Digests for round-trip validation of formatted conversations against their source."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.frames import alias_exprs
from tallyhouse.llm.chat import (
    TURNS_PER_PART,
    format_parts,
    split_into_parts,
    parse_formatted_text,
)
from tallyhouse.llm.runtime import map_batches

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_and_digest(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format turns like :func:`~tallyhouse.llm.chat.format_conversations` and return one digest row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text inside the loss spans. Partial SHA-256 digests cannot be merged, so as a final step the
    parts of a long conversation are streamed through a single task, which holds only a few in memory at a time.
    """
    short_df, long_df = split_into_parts(turns_df, turns_per_part)
    digests_df = _summarize_parts(short_df).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(listing, 256) AS turns_sha256",
        "loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )
    if long_df is None:
        return digests_df
    sorted_parts_df = (
        _summarize_parts(long_df)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return digests_df.unionByName(
        map_batches(sorted_parts_df, _digest_parts, _DIGEST_SCHEMA)
    )


def _summarize_parts(parts_df: DataFrame) -> DataFrame:
    summary_columns = alias_exprs(
        conv_id="bigint(conv_id)",
        listing=r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')",
        n_turns="bigint(size(turns))",
        loss_chars="bigint(length(loss_text))",
        formatted_chars="bigint(length(text))",
    )
    return parse_formatted_text(format_parts(parts_df)).select(
        "part", "loss_text", *summary_columns
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, parts in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["listing"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            formatted_chars += part["formatted_chars"]
        yield [conv_id], [n_turns], [turns_hash.hexdigest()], [loss_chars], [
            loss_hash.hexdigest()
        ], [formatted_chars]
