"""Intermediate tables, stored in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import Location, NewFolder
from tallyhouse.frames import read_parquet, write_parquet

_folders_in_scope: ContextVar[list[NewFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


@dataclass(frozen=True)
class StagedData:
    rows: DataFrame
    row_count: int
    measured: dict[str, Any]


def scratch_folder(spark: SparkSession) -> NewFolder:
    """A new folder under ``spark.checkpoint.dir``.

    It is removed when the enclosing :func:`scratch_scope` ends, or else with the application.
    """
    folder = Location(spark, _shared_root(spark)).new_folder("tallyhouse")
    folder.remove_on_exit()
    if (folders := _folders_in_scope.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch folders on exit. DataFrames that read them must not be used outside the block."""
    folders: list[NewFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.remove()


def stage(rows: DataFrame, **measures: str) -> StagedData:
    """Materialize a DataFrame to Parquet and read it back, giving Spark size statistics and column pruning.

    ``measures`` are SQL aggregates collected during the write.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark) / "rows"
    metrics = write_parquet(rows, folder, {"row_count": "count(*)", **measures})
    return StagedData(
        read_parquet(spark, [folder.uri], rows.schema),
        metrics.pop("row_count"),
        metrics,
    )


def stage_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Materialize a DataFrame partitioned by a low-cardinality column, so filters on it can prune partitions."""
    spark = rows.sparkSession
    folder = scratch_folder(spark) / "rows"
    write_parquet(
        rows,
        folder,
        {},
        columns=[f"* EXCEPT ({partition_column})"],
        partition_by=[partition_column],
    )
    return read_parquet(spark, [folder.uri], rows.schema)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # Local mode runs on a single machine, so a local temp folder suffices and can be removed on exit.
    folder = Location(spark, Path(tempfile.gettempdir()).as_uri()).new_folder(
        "tallyhouse"
    )
    folder.remove_on_exit()
    sc.setCheckpointDir(folder.uri)
    return sc.getCheckpointDir()
