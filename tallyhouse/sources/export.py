"""Read an export: a folder of Parquet tables with the shop's source data and its warehouse's raw state.

The folder contains ``src_<entity>.parquet``, ``bronze_<entity>.parquet``, ``quarantine.parquet`` and
``run_ledger.parquet``. Each job requires only the tables it reads. The folder is never modified.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.entities import CUSTOMERS, ENTITIES, SOURCE_SYSTEM, Entity
from tallyhouse.files import Location
from tallyhouse.frames import create_literal_df, alias_exprs, read_parquet
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import from_micros, to_utc
from tallyhouse.operators.extraction import union_logs
from tallyhouse.operators.history import snapshot_history
from tallyhouse.operators.silver import compute_current_rows, usable_rows
from tallyhouse.schemas import (
    BRONZE,
    CHECKPOINTS,
    INGESTION,
    QUARANTINE,
    RUN_LEDGER,
    VALIDATION,
)
from tallyhouse.session import run_concurrently, configure, map_concurrently
from tallyhouse.sources.operational import ParquetSource
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ExportTimes:
    """Snapshot timestamps of an export. Override them with ISO 8601 strings in the folder's ``export.json``."""

    warehouse_time: datetime = datetime(2026, 9, 1, tzinfo=UTC)
    """Snapshot time of the warehouse tables, used as the ingestion watermark and the as-of time for reports."""
    validated_before: datetime = datetime(2026, 3, 1, tzinfo=UTC)
    """Rows ingested before this time have been through validation."""
    source_time: datetime = datetime(2026, 11, 1, tzinfo=UTC)
    """Snapshot time of the source tables."""


@dataclass(frozen=True)
class LogExtent:
    cursor: int = 0
    last_id: int = 0
    last_landed: datetime | None = None


class Export:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = Location(spark, str(folder))
        self.source = ParquetSource(spark, self.folder.uri)
        metadata_file = self.folder / "export.json"
        times = metadata_file.read_json() if metadata_file.exists() else {}
        self.times = ExportTimes(
            **{
                name: to_utc(datetime.fromisoformat(text))
                for name, text in times.items()
            }
        )

    def bronze(self, entity: Entity) -> DataFrame:
        return self._read(f"bronze_{entity.name}", BRONZE)

    def logs(self, entities: Sequence[Entity] = ENTITIES) -> dict[Entity, DataFrame]:
        return {entity: self.bronze(entity) for entity in entities}

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE)

    def run_ledger(self) -> DataFrame:
        return self._read("run_ledger", RUN_LEDGER)

    def usable(self, entity: Entity, *columns: str) -> DataFrame:
        """Return a bronze log's usable rows, optionally pruned to ``columns``, the key and ``updated_at``."""
        return usable_rows(
            self.bronze(entity), self.quarantine(), entity, columns or None
        )

    def current(self, entity: Entity, *columns: str) -> DataFrame:
        """Return a bronze log's current rows, optionally pruned to ``columns``, the key and ``updated_at``."""
        return compute_current_rows(
            self.bronze(entity), self.quarantine(), entity, columns or None
        )

    def customer_history(self, *columns: str) -> DataFrame:
        """Build the SCD Type 2 customer history, with one snapshot per ingestion batch."""
        return snapshot_history(self.usable(CUSTOMERS, *columns), CUSTOMERS.key)

    def extents(self, entities: Sequence[Entity] = ENTITIES) -> dict[Entity, LogExtent]:
        """Return each bronze log's validation cursor and latest ingestion id and time, without reading payloads."""
        if not entities:
            return {}
        is_validated = f"ingested_at < {literal(self.times.validated_before)}"
        by_table = union_logs(self.logs(entities)).groupBy("bronze_table")
        rows = by_table.agg(
            *alias_exprs(
                cursor=f"coalesce(max(IF({is_validated}, ingestion_id, NULL)), 0)",
                last_id="max(ingestion_id)",
                last_landed="unix_micros(max(ingested_at))",
            )
        ).collect()
        extents = {
            name: LogExtent(cursor, last_id, from_micros(micros))
            for name, cursor, last_id, micros in rows
        }
        return {entity: extents.get(entity.name, LogExtent()) for entity in entities}

    def cursor(self, entity: Entity) -> int:
        """Return the last ingestion id that validation has processed for the entity, or 0 if there is none."""
        return self.extents([entity])[entity].cursor

    def checkpoints(self) -> DataFrame:
        """Build the checkpoint table of the exported warehouse."""
        warehouse_time = self.times.warehouse_time
        rows = []
        for entity, extent in self.extents().items():
            rows.append(
                (
                    INGESTION,
                    SOURCE_SYSTEM,
                    entity.name,
                    warehouse_time,
                    None,
                    warehouse_time,
                )
            )
            rows.append(
                (
                    VALIDATION,
                    SOURCE_SYSTEM,
                    entity.name,
                    None,
                    extent.cursor,
                    warehouse_time,
                )
            )
        return create_literal_df(self.spark, rows, CHECKPOINTS)

    def hand_over(
        self,
        warehouse: Warehouse,
        entities: Sequence[Entity] = ENTITIES,
        quarantine: bool = True,
    ) -> None:
        """Bootstrap a new warehouse from the exported bronze logs, checkpoints and quarantine. No rows are copied."""

        def register_log(entity: Entity, extent: LogExtent) -> None:
            warehouse.bronze(entity).adopt(
                self._path(f"bronze_{entity.name}"), extent.last_id, extent.last_landed
            )
            warehouse.checkpoints.set(INGESTION, entity.name, self.times.warehouse_time)
            warehouse.checkpoints.set(VALIDATION, entity.name, extent.cursor)
            warehouse.signal(entity, ready=True, cursor=extent.cursor)

        if warehouse.folder.names():
            raise FileExistsError(f"{warehouse.folder.uri} already holds a warehouse")
        tasks = [
            lambda: map_concurrently(
                self.spark,
                self.extents(entities).items(),
                lambda item: register_log(*item),
            )
        ]
        if quarantine:
            tasks.append(lambda: warehouse.quarantine.adopt(self._path("quarantine")))
        run_concurrently(self.spark, *tasks)
        warehouse.tested.write(**warehouse.validated())

    def last_ids_before(
        self, cutoffs: Sequence[datetime], entities: Sequence[Entity]
    ) -> list[dict[Entity, int]]:
        """Return each bronze log's max ingestion id before each cutoff, in chronological order.

        A log is omitted for a cutoff if it has no earlier rows. A final entry holds each log's overall max id,
        or 0 if the log is empty.
        """
        exprs = [
            f"max(IF(ingested_at < {literal(cutoff)}, ingestion_id, NULL))"
            for cutoff in sorted(cutoffs)
        ]
        by_table = union_logs(self.logs(entities)).groupBy("bronze_table")
        max_ids = dict(
            by_table.agg(
                *alias_exprs(ids=f"array({', '.join([*exprs, 'max(ingestion_id)'])})")
            ).collect()
        )
        entity_ids = {
            entity: max_ids.get(entity.name, [*[None] * len(cutoffs), 0])
            for entity in entities
        }
        steps = range(len(cutoffs) + 1)
        return [
            {
                entity: ids[step]
                for entity, ids in entity_ids.items()
                if ids[step] is not None
            }
            for step in steps
        ]

    def reveal(self, warehouse: Warehouse, last_ids: Mapping[Entity, int]) -> None:
        """Simulate ingestion by registering the exported rows up to ``last_ids`` in the warehouse's bronze logs."""
        for entity, last_id in last_ids.items():
            warehouse.bronze(entity).adopt(self._path(f"bronze_{entity.name}"), last_id)

    def _path(self, table: str) -> Location:
        return self.folder / f"{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, [self._path(table).uri], schema)
