"""Byte-level BPE tokenization from a rank file. Long texts are encoded as overlapping chunks across executors.

Pre-tokenization that starts mid-text may be misaligned at first, but it is stateless: once it shares a boundary with
the full-text scan, the two agree from there on. Each chunk is therefore scanned independently, and adjacent chunks
are stitched at the first shared boundary in their overlap.
"""

from __future__ import annotations

from base64 import b64decode
from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs
from tallyhouse.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize
from tallyhouse.llm.rank_merges import RankMerger
from tallyhouse.llm.runtime import (
    make_batch_udf,
    lengths_to_offsets,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    select_texts,
    arrow_to_list,
)
from tallyhouse.llm.tokenizing import PieceCache

_LOOKAHEAD = 4


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``.tiktoken`` file (one base64 token and rank per line) and the pre-tokenization regex.

    The pattern's matches must fully cover any input. It must not use capture groups or lookbehind, and may look
    ahead at most four characters past a match.
    """

    lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        return cls(Path(path).read_bytes(), pattern)


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 65_536,
    overlap: int = 512,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without special tokens. Null or empty text has no tokens.

    Only texts longer than one chunk are shuffled. If a pre-token spans an entire overlap, the chunks cannot be
    stitched and the full text is encoded in one pass instead. Token IDs never depend on the chunk size. Duplicate
    rows and rows with a null ``doc_id`` are encoded normally, and extra columns are ignored.
    """
    if not _LOOKAHEAD < overlap <= chunk_chars:
        raise ValueError(
            f"the overlap must be above {_LOOKAHEAD} and no longer than a chunk"
        )
    texts_df = select_texts(documents_df)
    is_short = F.length("text") <= chunk_chars
    encode_segments_udf = make_batch_udf(
        texts_df.sparkSession, partial(_encode_segments, vocabulary), "array<int>"
    )
    chunks_df = _split_into_chunks(texts_df.filter(~is_short), chunk_chars, overlap)
    segments_df = chunks_df.join(
        _find_split_points(chunks_df, vocabulary, chunk_chars, overlap),
        ["text_key", "chunk"],
    ).withColumns(
        {
            "ids": encode_segments_udf(
                F.expr("IF(stitched, text, '')"), "start", "stop"
            ),
            "text": F.expr(f"IF(stitched, '', left(text, {chunk_chars}))"),
        }
    )
    stitched_ids = "IF(stitched, flatten(parts.ids), NULL)"
    long_texts_df = (
        segments_df.groupBy("text_key", "doc_id", "copies")
        .agg(
            *alias_exprs(
                stitched="bool_and(stitched)",
                parts="sort_array(collect_list(struct(chunk, ids, text)))",
            )
        )
        .select(
            "doc_id",
            "copies",
            *alias_exprs(text="array_join(parts.text, '')", ids=stitched_ids),
        )
        .selectExpr("doc_id", "text", "ids", "explode(sequence(1, copies))")
    )
    # Short and long texts share one final UDF, since each additional UDF in a task needs its own Python worker.
    encode_remaining_udf = make_batch_udf(
        texts_df.sparkSession, partial(_encode_remaining, vocabulary), "array<int>"
    )
    all_texts_df = texts_df.filter(is_short).unionByName(
        long_texts_df.select("doc_id", "text", "ids"), allowMissingColumns=True
    )
    return all_texts_df.select(
        "doc_id", encode_remaining_udf("text", "ids").alias("ids")
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Set the ``decoded`` column to the concatenated raw bytes of the tokens in ``ids``.

    The result is binary because a slice of token IDs may end mid-character. Null arrays and null IDs produce no
    bytes, and out-of-vocabulary IDs decode to U+FFFD.
    """
    # Pass the IDs through the UDF. Also selecting them outside it would make Spark encode every text twice.
    return_type = f"ids {encoded_df.select('ids').dtypes[0][1]}, decoded binary"
    result = make_batch_udf(
        encoded_df.sparkSession, partial(_decode, vocabulary), return_type
    )("ids")
    return encoded_df.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split each distinct row into chunks that extend ``overlap`` characters into the next, and repartition them."""
    chunks_expr = f"""transform(cores, (core, i) -> named_struct(
        'chunk', i,
        'text', concat(core, coalesce(left(get(cores, i + 1), {overlap}), '')),
        'reaches_end', (i + 1L) * {chunk_chars} + {overlap} >= chars))"""
    chunks_df = texts_df.select(
        "doc_id",
        *alias_exprs(
            text_key="unhex(sha2(concat(coalesce(CAST(doc_id AS STRING), ''), ' ', text), 256))",
            chars="length(text)",
            cores=f"regexp_extract_all(text, '(?s).{{1,{chunk_chars}}}+', 0)",
        ),
    ).selectExpr("text_key", "doc_id", f"inline({chunks_expr})")
    return (
        chunks_df.repartition("text_key", "chunk")
        .groupBy(*chunks_df.columns)
        .agg(*alias_exprs(copies="count(*)"))
    )


def _find_split_points(
    chunks_df: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each chunk's start and stop offsets, and whether all chunks of its text can be stitched."""
    find_boundaries = partial(
        _find_overlap_boundaries, vocabulary.pattern, chunk_chars, overlap
    )
    boundaries_udf = make_batch_udf(
        chunks_df.sparkSession, find_boundaries, "head array<int>, tail array<int>"
    )
    chunk_window = Window.partitionBy("text_key").orderBy("chunk")
    first_shared_boundary = F.array_min(
        F.array_intersect("found.head", F.lag("found.tail").over(chunk_window))
    )
    return (
        chunks_df.select(
            "text_key", "chunk", boundaries_udf("text", "reaches_end").alias("found")
        )
        .withColumn(
            "seam", F.when(F.col("chunk") == 0, 0).otherwise(first_shared_boundary)
        )
        .select(
            "text_key",
            "chunk",
            F.coalesce("seam", F.lit(0)).alias("start"),
            (
                F.coalesce(F.lead("seam").over(chunk_window), F.lit(0)) + chunk_chars
            ).alias("stop"),
            F.expr(
                "bool_and(seam IS NOT NULL) OVER (PARTITION BY text_key) AS stitched"
            ),
        )
    )


def _find_overlap_boundaries(
    pattern: str, chunk_chars: int, overlap: int, chunks: pa.Array, reach_end: pa.Array
) -> list[tuple]:
    """Return boundary offsets within each chunk's two overlaps, dropping unreliable ones near a truncated end."""
    compiled, boundaries = regex.compile(pattern), []
    for text, reaches_end in zip(
        arrow_to_list(chunks), reach_end.to_pylist(), strict=True
    ):
        offsets = lengths_to_offsets(list(map(len, pre_tokenize(compiled, text))))
        offsets = offsets if reaches_end else offsets[offsets <= len(text) - _LOOKAHEAD]
        boundaries.append(
            (
                offsets[offsets <= overlap].tolist(),
                (offsets[offsets >= chunk_chars] - chunk_chars).tolist(),
            )
        )
    return boundaries


def _encode_segments(
    vocabulary: Vocabulary, chunks: pa.Array, starts: pa.Array, stops: pa.Array
) -> pa.Array:
    """Encode the pre-tokens between each chunk's start and stop offsets, using the remaining text as lookahead."""
    compiled = regex.compile(vocabulary.pattern)
    pieces = []
    for text, start, stop in zip(
        arrow_to_list(chunks), starts.to_pylist(), stops.to_pylist(), strict=True
    ):
        pre_tokens = pre_tokenize(compiled, text, start)
        if stop < len(text):
            del pre_tokens[
                bisect_right(list(accumulate(map(len, pre_tokens))), stop - start) :
            ]
        pieces.append(pre_tokens)
    ids, offsets = _get_piece_cache(vocabulary).encode(
        pa.array(list(chain.from_iterable(pieces)), pa.large_string())
    )
    return pa.LargeListArray.from_arrays(
        offsets[lengths_to_offsets(list(map(len, pieces)))], ids.view("int32")
    )


def _encode_remaining(
    vocabulary: Vocabulary, contents: pa.Array, stitched_ids: pa.Array
) -> pa.Array:
    """Return the stitched token IDs, falling back to encoding the full text where they are null."""
    full_text_ids = _encode_segments(
        vocabulary, contents, pa.repeat(0, len(contents)), pc.utf8_length(contents)
    )
    return pc.coalesce(stitched_ids.cast(full_text_ids.type), full_text_ids)


def _decode(vocabulary: Vocabulary, lists: pa.Array) -> pa.StructArray:
    tokens = _build_decode_table(vocabulary)
    ids, unknown_id = lists.flatten(), len(tokens) - 1
    is_unknown = pc.or_(pc.less(ids, 0), pc.greater(ids, unknown_id))
    data, offsets = to_bytes_and_offsets(
        tokens.take(pc.if_else(is_unknown, unknown_id, ids))
    )
    decoded = from_bytes_and_offsets(
        data, offsets[lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())]
    )
    return pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"])


@lru_cache(maxsize=1)
def _ranks(vocabulary: Vocabulary) -> dict[bytes, int]:
    lines = (line.rpartition(b" ") for line in vocabulary.lines.splitlines() if line)
    return {b64decode(token): int(rank) for token, _, rank in lines}


@lru_cache(maxsize=1)
def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token ID to bytes, with a final entry for unknown IDs."""
    tokens_by_id = {rank: token for token, rank in _ranks(vocabulary).items()}
    return pa.array(
        [
            tokens_by_id.get(rank, "\ufffd".encode())
            for rank in range(max(tokens_by_id) + 2)
        ],
        pa.large_binary(),
    )


@lru_cache(maxsize=1)
def _get_piece_cache(vocabulary: Vocabulary) -> PieceCache:
    return PieceCache(RankMerger(_ranks(vocabulary)).encode)
