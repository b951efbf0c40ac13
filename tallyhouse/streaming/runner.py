"""Helpers for reading file streams and applying their micro-batches to warehouse tables.

State is kept in tables rather than in Spark's state store, and no stream sets an event-time watermark, because
rows must never be dropped for arriving late. Spark can replay the last batch after a restart, so every job here
either merges idempotently or commits the batch name together with its output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.entities import Entity
from tallyhouse.files import Location
from tallyhouse.frames import union_all
from tallyhouse.functions.sql import literal
from tallyhouse.operators.extraction import union_logs
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import configure
from tallyhouse.sources.bronze import BronzeLog
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamSource:
    """A stream of ``events`` and a function that converts each micro-batch of them into a job's input rows."""

    events: DataFrame
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


Stream = DataFrame | StreamSource


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    options = {"recursiveFileLookup": "true", "maxBytesPerTrigger": bytes_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def read_log_stream(log: BronzeLog, landings_per_batch: int = 1000) -> StreamSource:
    """Stream a bronze log's committed rows, including those in adopted files, in whole ingestion batches.

    Spark streams the log's commit markers, each of which identifies an id range. An ingestion that was interrupted
    before writing its marker is therefore never read, even though its data files exist.
    """
    reader = log.folder.spark.readStream.schema(
        "notes STRUCT<after_id: BIGINT, last_id: BIGINT>"
    )
    markers_df = reader.option("maxFilesPerTrigger", landings_per_batch).json(
        (log.table.markers / "[0-9]*.json").uri
    )

    def read_committed_rows(batch_df: DataFrame) -> DataFrame:
        range_ends = {
            after_id: last_id
            for after_id, last_id in batch_df.collect()
            if after_id != last_id
        }
        range_dfs = [log.table.read([])]
        for after_id in range_ends.keys() - set(range_ends.values()):
            last_id = after_id
            while last_id in range_ends:
                last_id = range_ends[last_id]
            range_dfs.append(log.read(after_id, last_id))
        return union_all(range_dfs)

    return StreamSource(markers_df.select("notes.*"), read_committed_rows)


def union_streams(streams: Mapping[Entity, Stream]) -> StreamSource:
    """Union several bronze streams, identifying each row's source in ``bronze_table``."""
    sources = {entity: _as_stream_source(stream) for entity, stream in streams.items()}

    def read_batch_rows(batch_df: DataFrame) -> DataFrame:
        def select_events(entity: Entity) -> DataFrame:
            return batch_df.filter(f"_log = {literal(entity.name)}").select(
                *sources[entity].events.columns
            )

        return union_logs(
            {
                entity: source.rows_of(select_events(entity))
                for entity, source in sources.items()
            }
        )

    tagged_dfs = (
        source.events.selectExpr("*", f"{literal(entity.name)} AS _log")
        for entity, source in sources.items()
    )
    return StreamSource(union_all(tagged_dfs, pad_with_nulls=True), read_batch_rows)


def stream_folder(warehouse: Warehouse, name: str) -> Location:
    """Return the folder for a stream's checkpoint and private tables."""
    return warehouse.folder / "streams" / name


def start(
    stream: Stream,
    folder: Location,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_name)`` for each batch. Batch names are unique and stable across replays.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query stops once it has caught up.
    """
    source = _as_stream_source(stream)
    checkpoint = folder / "checkpoint"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        configure(batch_df.sparkSession)
        query_id = (checkpoint / "metadata").read_json()["id"]
        with scratch_scope():
            process_batch(
                source.rows_of(batch_df), f"stream {query_id} batch {batch_id}"
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = source.events.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint.uri
    )
    return writer.trigger(**trigger).start()


def _as_stream_source(stream: Stream) -> StreamSource:
    return stream if isinstance(stream, StreamSource) else StreamSource(stream)
