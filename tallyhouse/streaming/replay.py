"""Replay stored tables through a streaming job in time slices, as when backfilling from an archive.

The job is restarted for each slice, resumes from its checkpoint, and runs until it has caught up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.entities import Entity
from tallyhouse.files import Location
from tallyhouse.frames import repartition_small_input
from tallyhouse.functions.sql import literal
from tallyhouse.sources.export import Export
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import read_log_stream, read_stream

StartJob = Callable[..., StreamingQuery]


def replay_logs(
    export: Export,
    warehouse: Warehouse,
    entities: Sequence[Entity],
    cutoffs: Sequence[datetime],
    start_job: StartJob,
) -> None:
    """Replay the export's ingestion batches into the bronze logs up to each cutoff, then replay the remainder.

    ``start_job`` receives one log stream per entity. No rows are copied, and each batch reads only its id range.
    """
    for last_ids in export.last_ids_before(cutoffs, entities):
        export.reveal(warehouse, last_ids)
        start_job(
            *(read_log_stream(warehouse.bronze(entity)) for entity in entities)
        ).awaitTermination()


def replay_table(
    df: DataFrame,
    timestamp_col: str,
    cutoffs: Sequence[datetime],
    staging_dir: Location,
    start_job: StartJob,
) -> None:
    """Write ``df`` to a new ``staging_dir`` in one pass, partitioned into time slices, and stream them newest first."""
    slice_expr = " + ".join(
        ["0", *(f"IF({timestamp_col} < {literal(cutoff)}, 1, 0)" for cutoff in cutoffs)]
    )
    sliced_df = repartition_small_input(df, df.columns[0]).selectExpr(
        "*", f"{slice_expr} AS slice"
    )
    sliced_df.write.partitionBy("slice").parquet(staging_dir.uri)
    # A job creates its tables on the first batch, so even an empty input must produce a file.
    df.limit(0).write.mode("append").parquet((staging_dir / "slice=0").uri)
    for last_slice in range(len(cutoffs) + 1):
        slices_glob = (
            staging_dir / f"slice={{{','.join(map(str, range(last_slice + 1)))}}}"
        )
        start_job(
            read_stream(staging_dir.spark, slices_glob.uri, df.schema)
        ).awaitTermination()
