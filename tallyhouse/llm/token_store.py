"""Store token ids in raw binary shards, with a minimal perfect hash index that retrieves any document in three reads.

A store is a folder containing:

- ``tokens-*.bin``: raw little-endian unsigned token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  Read in manifest order, the shards hold the documents in ascending ``doc_id`` order.
- ``index-*.mph``: one index partition, with keys assigned by fingerprint modulo the partition count. It holds a 32-bit
  pilot per bucket (see :mod:`~tallyhouse.llm.perfect_hash`), followed by a :data:`RECORD_DTYPE` record per slot.
- ``manifest.json``: the list of committed files. Each task attempt uses unique file names and the manifest is
  written last, so orphan files from a lost executor are never read.

The fingerprint is the XXH64 of the key's eight bytes. This is collision-free, so missing keys are always detected.
Executors access the folder through ``pyarrow.fs``: a shared mount, S3, GCS, Azure or HDFS.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from random import SystemRandom
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.files import Location
from tallyhouse.frames import alias_exprs
from tallyhouse.llm import perfect_hash
from tallyhouse.llm.runtime import (
    map_batches,
    lengths_to_offsets,
    ranges,
    find_run_offsets,
    from_bytes_and_offsets,
    create_arrow_df,
    select_texts,
)
from tallyhouse.llm.tokenizing import ID_TYPE, DocumentEncoder
from tallyhouse.scratch import scratch_scope, stage

RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("length", "<u4"),
        ("start", "<i8"),
    ]
)
"""Index record locating a document: its shard id, plus its shard offset, length and global start offset in tokens."""

_MANIFEST = "manifest.json"
_INDEX_FILES_SCHEMA = "part long, file string, keys long"
_FINGERPRINT_SEED = 42
_IDS_PER_READ = 1 << 18


@dataclass(frozen=True)
class TokenStore:
    """A store reader. ``shards`` lists (file, token count) in order; ``index`` lists (file, key count) by partition."""

    folder: str
    id_type: str
    shards: list[tuple[str, int]]
    index: list[tuple[str | None, int]]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Read the manifest under a URI or an absolute local path. Neither this nor :meth:`get` needs Spark."""
        with _open_input_file(folder, _MANIFEST) as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Reads one pilot, one index record and the ids."""
        digest = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), _FINGERPRINT_SEED
        )
        key = np.array([digest], np.uint64).view(np.int64)
        file_name, num_keys = self.index[key[0] % len(self.index)]
        if not num_keys:
            return None
        with _open_input_file(self.folder, file_name) as file:
            pilot = _read(
                file,
                perfect_hash.PILOT_TYPE,
                perfect_hash.compute_buckets(key, num_keys)[0],
                1,
            )
            (record,) = _read(
                file,
                RECORD_DTYPE,
                perfect_hash.compute_slots(key, pilot, num_keys)[0],
                1,
                _pilot_bytes(num_keys),
            )
        if record["fingerprint"] != key[0]:
            return None
        with _open_input_file(self.folder, _shard_name(record["shard"])) as file:
            return _read(
                file, np.dtype(self.id_type), record["offset"], record["length"]
            )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return one row per distinct ``keys_df.doc_id`` in the store. Null and missing keys are skipped.

        The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian unsigned
        32-bit integers). Only keys and locations are shuffled, and nearby reads within a shard are coalesced.
        """
        requested_df = (
            keys_df.selectExpr("CAST(doc_id AS BIGINT) AS doc_id").dropna().distinct()
        )
        index_files = [
            (partition_id, name, count)
            for partition_id, (name, count) in enumerate(self.index)
            if count
        ]
        index_df = create_arrow_df(
            keys_df.sparkSession, index_files, _INDEX_FILES_SCHEMA
        )
        lookups_df = _with_index_partition(requested_df, len(self.index)).join(
            index_df, "part"
        )
        locations_df = map_batches(
            lookups_df.repartition("part").sortWithinPartitions("part"),
            partial(_lookup_documents, self.folder),
            "doc_id long, shard long, offset long, length long, start long",
        )
        block_id = F.expr(f"offset DIV {_IDS_PER_READ}")
        return map_batches(
            locations_df.repartition("shard", block_id).sortWithinPartitions(
                "shard", "offset"
            ),
            partial(_read_blocks, self.folder, self.id_type),
            "doc_id long, start long, n_tokens long, ids binary",
        )


def write_token_store(
    documents: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    ids_per_shard: int = 1 << 29,
    keys_per_index_file: int = 1 << 20,
) -> TokenStore:
    """Tokenize documents into a new store. Raise ``FileExistsError`` if the folder already contains one.

    Null or empty texts are stored as just the end token, and long texts are never truncated or split across shards.
    Rows are deduplicated by ``doc_id``, keeping the smallest text, and rows with a null id are dropped.
    Extra columns are ignored, and empty input produces an empty store. Only the manifest entries, one per file,
    are collected to the driver.
    """
    spark = documents.sparkSession
    root = Location(spark, folder)
    if (root / _MANIFEST).exists():
        raise FileExistsError(f"{folder} already holds a token store")
    folder, id_type = root.absolute_uri(), (
        "<u2" if encoder.largest_id() < 1 << 16 else "<u4"
    )
    sorted_df = (
        select_texts(documents)
        .dropna()
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_shards = partial(_write_shards, encoder, folder, id_type, ids_per_shard)
    with scratch_scope():
        locations = stage(
            map_batches(
                sorted_df,
                write_shards,
                "doc_id long, shard long, offset long, length long",
            )
        )
        shard_stats_df = locations.rows.groupBy("shard").agg(
            *alias_exprs(first="min(doc_id)", ids="sum(length)")
        )
        shard_stats = sorted(shard_stats_df.collect(), key=lambda row: row.first)
        shard_starts = zip(
            (row.shard for row in shard_stats),
            lengths_to_offsets([row.ids for row in shard_stats]).tolist(),
            strict=False,
        )
        records_df = locations.rows.join(
            create_arrow_df(spark, shard_starts, "shard long, before long"), "shard"
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            -(-locations.row_count // keys_per_index_file),
        )
        grouped = _with_index_partition(
            records_df.selectExpr("*", "before + offset AS start"), num_partitions
        ).groupBy("part")
        index_df = grouped.applyInArrow(
            lambda partition: _write_index(folder, partition), _INDEX_FILES_SCHEMA
        )
        index_files = {
            partition_id: (name, num_keys)
            for partition_id, name, num_keys in index_df.collect()
        }
    shards = [(_shard_name(row.shard), row.ids) for row in shard_stats]
    store = TokenStore(
        folder,
        id_type,
        shards,
        [index_files.get(i, (None, 0)) for i in range(num_partitions)],
    )
    (root / _MANIFEST).write_json(
        {name: value for name, value in asdict(store).items() if name != "folder"}
    )
    return store


def _with_index_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.select(
        "*",
        *alias_exprs(
            fingerprint="xxhash64(doc_id)",
            part=f"pmod(xxhash64(doc_id), {num_partitions})",
        ),
    )


def _write_shards(
    encoder: DocumentEncoder,
    folder: str,
    id_type: str,
    ids_per_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Write a sorted partition to shards, rolling over to a new shard after the batch that fills the current one."""
    tokens_written, last_key = ids_per_shard, None
    with ExitStack() as stack:
        for batch in batches:
            keys = batch["doc_id"].to_numpy()
            batch, last_key = (
                batch.filter(
                    np.concatenate([[keys[0] != last_key], keys[1:] != keys[:-1]])
                ),
                keys[-1],
            )
            if not batch.num_rows:
                continue
            if tokens_written >= ids_per_shard:
                stack.close()
                shard_id, tokens_written = SystemRandom().getrandbits(63), 0
                file = stack.enter_context(
                    _open_output_stream(folder, _shard_name(shard_id))
                )
            ids, offsets = encoder.encode(batch["text"])
            file.write(ids.astype(id_type))
            yield batch["doc_id"], np.full(
                batch.num_rows, shard_id
            ), tokens_written + offsets[:-1], np.diff(offsets)
            tokens_written += len(ids)


def _write_index(folder: str, locations: pa.Table) -> pa.Table:
    keys = locations["fingerprint"].to_numpy()
    partition_id = locations["part"][0].as_py()
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, len(keys))], len(keys)
    )
    records = np.empty(len(keys), RECORD_DTYPE)
    for field in RECORD_DTYPE.names:
        records[field][slots] = locations[field].to_numpy()
    file_name = f"index-{partition_id}-{uuid4().hex[:12]}.mph"
    with _open_output_stream(folder, file_name) as file:
        file.write(pilots.tobytes() + records.tobytes())
    return pa.table({"part": [partition_id], "file": [file_name], "keys": [len(keys)]})


def _lookup_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    loaded_file_name = None
    for batch in batches:
        doc_ids, fingerprints, partition_ids = (
            batch[name].to_numpy() for name in ("doc_id", "fingerprint", "part")
        )
        for start, end in pairwise(find_run_offsets(partition_ids)):
            file_name = batch["file"][start].as_py()
            num_keys = batch["keys"][start].as_py()
            if file_name != loaded_file_name:
                with _open_input_file(folder, loaded_file_name := file_name) as file:
                    pilots = _read(
                        file,
                        perfect_hash.PILOT_TYPE,
                        0,
                        perfect_hash.bucket_count(num_keys),
                    )
                    records = _read(
                        file, RECORD_DTYPE, 0, num_keys, _pilot_bytes(num_keys)
                    )
            keys = fingerprints[start:end]
            candidates = records[
                perfect_hash.compute_slots(
                    keys, pilots[perfect_hash.compute_buckets(keys, num_keys)], num_keys
                )
            ]
            is_match = candidates["fingerprint"] == keys
            yield doc_ids[start:end][is_match], *(
                candidates[field][is_match] for field in RECORD_DTYPE.names[1:]
            )


def _read_blocks(
    folder: str, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        columns = np.stack([column.to_numpy() for column in batch.columns])
        for start, end in pairwise(
            find_run_offsets(
                batch["shard"].to_numpy(), batch["offset"].to_numpy() // _IDS_PER_READ
            )
        ):
            doc_ids, shard_ids, offsets, lengths, starts = columns[:, start:end]
            with _open_input_file(folder, _shard_name(shard_ids[0])) as file:
                ids = _read(
                    file,
                    np.dtype(id_type),
                    offsets[0],
                    offsets[-1] + lengths[-1] - offsets[0],
                )
            if len(ids) != lengths.sum():
                ids = ids[ranges(offsets - offsets[0], lengths)]
            yield doc_ids, starts, lengths, from_bytes_and_offsets(
                ids.astype(ID_TYPE), lengths_to_offsets(lengths)
            )


def _shard_name(shard_id: int) -> str:
    return f"tokens-{shard_id:016x}.bin"


def _pilot_bytes(num_keys: int) -> int:
    return perfect_hash.bucket_count(num_keys) * perfect_hash.PILOT_TYPE.itemsize


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    """Read ``count`` elements starting at element ``start``. Raise an error if the file is truncated."""
    buffer = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype, int(count))


def _open_input_file(folder: str, file_name: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(folder)
    return fs.open_input_file(f"{path}/{file_name}")


def _open_output_stream(folder: str, file_name: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{file_name}")


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    uri = (
        f"file://{folder}"
        if folder.startswith("/")
        else re.sub("^s3[an]:", "s3:", folder)
    )
    return FileSystem.from_uri(quote(uri, safe=":/@"))
