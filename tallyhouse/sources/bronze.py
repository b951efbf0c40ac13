"""An entity's append-only bronze log, which stores every ingested version of a source row as JSON."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame

from tallyhouse.files import Location
from tallyhouse.functions.times import from_micros, next_monotonic_timestamp, to_micros
from tallyhouse.operators.extraction import (
    encode_payloads,
    filter_by_ingestion_id,
    to_bronze,
)
from tallyhouse.schemas import BRONZE
from tallyhouse.sources.tables import Table


@dataclass(frozen=True)
class LogTail:
    """Metadata for a log's latest batch. The defaults represent an empty log."""

    last_id: int = 0
    ingested_at: datetime | None = None
    row_count: int = 0
    watermark: datetime | None = None
    origin: str | None = None
    """Idempotency key of the operation that wrote the batch, so a retry can detect that it was committed."""
    after_id: int | None = None
    """The last ingestion ID of the previous batch, if any."""


class BronzeLog:
    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.table = Table(folder, BRONZE)

    def last_landing(self) -> LogTail:
        metadata = self.table.notes()
        timestamps = {
            name: from_micros(metadata.get(name))
            for name in ("ingested_at", "watermark")
        }
        return LogTail(**metadata | timestamps)

    def read(self, after: int | None = None, up_to: int | None = None) -> DataFrame:
        """Read rows with ``after < ingestion_id <= up_to``, skipping the files of earlier batches."""
        commits = list(
            takewhile(
                lambda commit: after is None or commit.notes["last_id"] > after,
                self.table.commits(),
            )
        )
        committed = filter_by_ingestion_id(
            self.table.read(commits),
            up_to=commits[0].notes["last_id"] if commits else None,
        )
        return filter_by_ingestion_id(committed, after, up_to)

    def extent(self, after: int, up_to: int | None = None) -> tuple[int, int | None]:
        """Return the row count and max ID for :meth:`read`, using commit metadata if the range covers whole batches."""
        commit_metadata = (commit.notes for commit in self.table.commits())
        batches = list(
            takewhile(lambda batch: batch["last_id"] > after, commit_metadata)
        )
        has_full_batches = all(
            "row_count" in batch and (batch.get("after_id") or 0) >= after
            for batch in batches
        )
        if (
            batches
            and has_full_batches
            and (up_to is None or up_to >= batches[0]["last_id"])
        ):
            return sum(batch["row_count"] for batch in batches), batches[0]["last_id"]
        return tuple(
            self.read(after, up_to)
            .selectExpr("count(*)", "max(ingestion_id)")
            .collect()[0]
        )

    def land(
        self,
        df: DataFrame,
        current_time: datetime,
        origin: str | None = None,
        watermark_column: str = "updated_at",
    ) -> LogTail | None:
        """Append source rows, valid or not, as a single batch. Empty input commits nothing and returns ``None``."""
        return self._append(encode_payloads(df, watermark_column), current_time, origin)

    def land_again(
        self, bronze: DataFrame, current_time: datetime, origin: str
    ) -> LogTail | None:
        """Re-ingest bronze payloads unchanged, with new ingestion IDs."""
        return self._append(
            bronze.selectExpr("payload", "CAST(NULL AS TIMESTAMP) AS watermark"),
            current_time,
            origin,
        )

    def adopt(
        self, files: Location, last_id: int, ingested_at: datetime | None = None
    ) -> None:
        """Register an existing log's files, exposing rows up to ``last_id``. A later call may increase that ID."""
        self.table.adopt(
            files,
            after_id=self._last_id(),
            last_id=last_id,
            ingested_at=to_micros(ingested_at),
        )

    def _append(
        self, payloads: DataFrame, current_time: datetime, origin: str | None
    ) -> LogTail | None:
        previous = self.last_landing()
        ingested_at = next_monotonic_timestamp(previous.ingested_at, current_time)
        pending_write = self.table.draft(
            to_bronze(payloads, max(previous.last_id, 0), ingested_at),
            last_id="max(ingestion_id)",
            row_count="count(*)",
            watermark="unix_micros(max(watermark))",
        )
        if not pending_write.measured["row_count"]:
            pending_write.discard()
            return None
        metadata = {
            "after_id": self._last_id(),
            "ingested_at": to_micros(ingested_at),
            "origin": origin,
        }
        self.table.commit(pending_write, **pending_write.measured, **metadata)
        return self.last_landing()

    def _last_id(self) -> int | None:
        return self.table.notes().get("last_id")
