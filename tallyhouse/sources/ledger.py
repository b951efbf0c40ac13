"""Run ledger storage: start and end events, merged on read into one row per attempt."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.files import Location
from tallyhouse.frames import read_parquet
from tallyhouse.functions.times import HOUR, to_utc, now
from tallyhouse.operators.ledger import ledger_to_events, events_to_ledger
from tallyhouse.schemas import END_EVENTS, RUN_LEDGER, START_EVENTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Scheduler identifiers for a run. A retry reuses the run id and increments the try number."""

    run_id: str = field(default_factory=lambda: uuid4().hex)
    dag_id: str | None = None
    try_number: int = 1


@dataclass
class AttemptMetrics:
    """Row counts and watermark of an attempt, updated as it runs."""

    rows_extracted: int = 0
    rows_loaded: int = 0
    rows_inspected: int = 0
    rows_rejected: int = 0
    watermark: datetime | None = None


class RunLedger:
    """A ledger of task attempts that supports concurrent writers."""

    def __init__(self, folder: Location, source_system: str) -> None:
        self.source_system = source_system
        self._starts = _EventStore(folder / "starts", START_EVENTS)
        self._ends = _EventStore(folder / "ends", END_EVENTS)
        self._folded = Table(folder / "attempts", RUN_LEDGER)
        self._as_of = Table(folder / "attempts_as_of", RUN_LEDGER)

    @contextmanager
    def attempt(self, run: Run, stage: str, resource: str) -> Iterator[AttemptMetrics]:
        """Record start and end events for the enclosed block. Exceptions are recorded and re-raised."""
        key = {
            "run_id": run.run_id,
            "task_id": f"{stage}_{resource}",
            "try_number": run.try_number,
        }
        source = {"source_system": self.source_system, "resource": resource}
        metrics = AttemptMetrics()

        def record_end(status: str, error: str | None = None) -> None:
            # A ledger failure must not mask the task's own outcome; the stuck-runs check reports the missing event.
            try:
                self._ends.add(
                    **key,
                    **asdict(metrics),
                    finished_at=now(),
                    status=status,
                    error_message=error,
                )
            except Exception:
                logger.exception("could not record the end of %s", key)

        self._starts.add(
            **key, **source, dag_id=run.dag_id, stage=stage, started_at=now()
        )
        try:
            yield metrics
        except BaseException as error:
            record_end("failed", str(error) or type(error).__name__)
            raise
        record_end("success")

    def record(self, starts: DataFrame, ends: DataFrame) -> None:
        """Bulk load start and end events, for example from other systems."""
        run_concurrently(
            starts.sparkSession,
            lambda: self._starts.add_all(starts),
            lambda: self._ends.add_all(ends),
        )

    def read(self, up_to: datetime | None = None) -> DataFrame:
        """Return one row per attempt, optionally as of ``up_to``."""
        since = self._folded.notes().get("complete_before", "")
        starts, ends = ledger_to_events(self._folded.read())
        starts = starts.unionByName(self._starts.read(since))
        ends = ends.unionByName(self._ends.read(since))
        return events_to_ledger(starts, ends, up_to)

    def write_as_of(self, as_of: datetime) -> DataFrame:
        """Write and return a point-in-time snapshot of the ledger, for example to investigate an incident."""
        self._as_of.replace(self.read(as_of))
        return self._as_of.read()

    def compact(self, beyond_hours: float = 12) -> None:
        """Compact the ledger if it has uncompacted events older than ``beyond_hours``.

        Reads still scan the two hours of events before the compaction, in case any writes were in flight.
        """
        uncompacted = self._starts.names(
            self._folded.notes().get("complete_before", "")
        )
        if uncompacted and uncompacted[0] < _format_hour_partition(
            now() - beyond_hours * HOUR
        ):
            self._folded.replace(
                self.read(), complete_before=_format_hour_partition(now() - 2 * HOUR)
            )


class _EventStore:
    """Event storage partitioned by the hour of the write.

    Single events are written as JSON files without a Spark job, so failures can be recorded while the cluster is down.
    """

    def __init__(self, folder: Location, schema: StructType) -> None:
        self._folder = folder
        self._schema = schema

    def add(self, **event: Any) -> None:
        record = {
            name: to_utc(v).isoformat() if isinstance(v, datetime) else v
            for name, v in event.items()
        }
        (
            self._folder
            / f"{_format_hour_partition(now())}.json"
            / f"{uuid4().hex}.json"
        ).write_json(record)

    def add_all(self, events: DataFrame) -> None:
        folder = self._folder / f"{_format_hour_partition(now())}-{uuid4().hex}.parquet"
        events.to(self._schema).write.parquet(folder.uri)

    def names(self, since_hour: str) -> list[str]:
        return [name for name in self._folder.names() if name >= since_hour]

    def read(self, since_hour: str) -> DataFrame:
        spark = self._folder.spark
        paths = [(self._folder / name).uri for name in self.names(since_hour)]
        events = read_parquet(
            spark, [path for path in paths if path.endswith(".parquet")], self._schema
        )
        if json_paths := [path for path in paths if path.endswith(".json")]:
            events = events.unionByName(
                spark.read.schema(self._schema).json(json_paths)
            )
        return events


def _format_hour_partition(timestamp: datetime) -> str:
    return f"{timestamp:%Y-%m-%dT%H}"
