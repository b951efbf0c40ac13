"""Helpers for running Python operators on executors: package distribution and size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyhouse.scratch import StagedData, scratch_folder, stage
from tallyhouse.session import configure

BATCH_BYTES = 2 << 20
"""Soft limit on Arrow batch size, to bound Python worker memory. A batch ends with the row that crosses the limit."""

SANITIZED_TEXT_SQL = "coalesce(make_valid_utf8(CAST(text AS STRING)), '')"
"""SQL expression for document text that replaces null with an empty string and invalid UTF-8 with U+FFFD."""

TEXT_SETTINGS = {
    # A scan holds this many texts in one array. At the default of 4,096, long texts would take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # One column holds nearly all the data, so a vectored read would allocate a buffer as large as the row group.
    "parquet.hadoop.vectored.io.enabled": "false",
    # Keep buffers and pages small enough for normal garbage collection; larger ones make the JVM grow its heap.
    "parquet.read.allocation.size": str(256 << 10),
    "parquet.page.size": str(256 << 10),
    "parquet.page.size.row.check.min": "8",
}
"""Parquet read and write defaults for document-sized rows. Existing session settings take precedence."""

_NARROW_ROWS_PER_TASK = 1_000_000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_upload_lock = Lock()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure a session for the operators and ship this package to executors once per SparkContext."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    for name, value in TEXT_SETTINGS.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)
    with _package_upload_lock:
        if spark.sparkContext not in _contexts_with_package:
            # Executors that join later fetch the archive too, so it is kept out of any enclosing scratch scope.
            archive = Context().run(scratch_folder, spark) / "tallyhouse-code.zip"
            archive.write_bytes(_zip_package())
            spark.sparkContext.addPyFile(archive.absolute_uri())
            _contexts_with_package.add(spark.sparkContext)
    return spark


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text`` column."""
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{SANITIZED_TEXT_SQL} AS text"
    )


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array | list], type_ddl: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. It receives one Arrow array per argument and must return one value per row."""
    prepare_session(spark)
    spark_type = DataType.fromDDL(type_ddl)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return _to_arrow_array(func(*columns), arrow_type)

    return F.arrow_udf(apply, spark_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield tuples of columns in ``schema_ddl`` order."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                list(map(_to_arrow_array, columns, schema.types)), schema=schema
            )

    return df.mapInArrow(apply, spark_schema)


def with_text_result(
    documents: DataFrame, func: Callable[[pa.Array], pa.Array | list], type_ddl: str
) -> tuple[DataFrame, str]:
    """Append ``func`` applied to :data:`SANITIZED_TEXT_SQL`; return the DataFrame and the new column's unique name.

    Entire rows are streamed through Python, because a UDF would buffer them in a JVM queue backed by large pages.
    """
    prepare_session(documents.sparkSession)
    columns = documents.columns
    spark_type = DataType.fromDDL(type_ddl)
    text_index = [name.lower() for name in columns].index("text")
    arrow_type = to_arrow_type(spark_type)
    # Send a second copy of the text only when the sanitized value differs from the stored one.
    sanitized = F.expr(
        f"IF(typeof(text) = 'string' AND is_valid_utf8(CAST(text AS STRING)), NULL, {SANITIZED_TEXT_SQL})"
    )
    df = documents.select("*", sanitized).toDF(
        *(f"given_{i}" for i in range(len(columns))), "mended"
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            texts = (
                pc.coalesce(batch["mended"], batch[text_index])
                if batch["mended"].null_count
                else batch["mended"]
            )
            yield batch.drop_columns("mended").append_column(
                "result", _to_arrow_array(func(texts), arrow_type)
            )

    result_col = "_" * (1 + max(map(len, columns)))
    return (
        df.mapInArrow(apply, df.schema[:-1].add("result", spark_type)).toDF(
            *columns, result_col
        ),
        result_col,
    )


def create_arrow_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows (e.g. a plan or file list) via Arrow, so reading it needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))
    )


def stage_narrow(df: DataFrame, estimated_rows: int, **metrics: str) -> StagedData:
    """Coalesce and stage a narrow id table to avoid small files, since session partitioning is sized for text."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_rows // _NARROW_ROWS_PER_TASK,
    )
    return stage(df.coalesce(num_partitions), **metrics)


def stage_and_release(df: DataFrame) -> StagedData:
    """Stage a DataFrame and clean up its shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def arrow_to_list(array: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def to_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its ``len(array) + 1`` offsets."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build a binary or string array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _zip_package() -> bytes:
    package = Path(__file__).parents[1]
    if zipfile.is_zipfile(package.parent):
        return package.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
