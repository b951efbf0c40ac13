"""Quarantine storage. Entries only reference rejected rows; the payloads stay in bronze."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.files import Location
from tallyhouse.frames import alias_exprs, add_unique_ids, read_parquet
from tallyhouse.functions.sql import literal
from tallyhouse.operators.extraction import filter_by_ingestion_id
from tallyhouse.operators.quarantine import apply_resolutions
from tallyhouse.operators.silver import filter_entries_for_entity
from tallyhouse.schemas import QUARANTINE
from tallyhouse.scratch import scratch_scope
from tallyhouse.sources.tables import Commit, Table

# Each entity has its own id offset modulo the stride, so concurrent validation jobs cannot generate the same entry id.
_ENTITY_ID_OFFSETS = {entity.name: offset for offset, entity in enumerate(ENTITIES)}
_ID_STRIDE = 8


@dataclass(frozen=True)
class AppendResult:
    rows_rejected: int = 0
    entries_added: int = 0


class Quarantine:
    def __init__(self, folder: Location, source_system: str) -> None:
        self.source_system = source_system
        self.table = Table(folder, QUARANTINE)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_log(self, entity: Entity, after: int | None = None) -> DataFrame:
        """Read the entity's entries with an ingestion id above ``after``, skipping appends that cannot match."""
        commits = self._commits_of(entity)
        if after is not None:
            commits = [
                commit
                for commit in commits
                if commit.notes.get("last_ingestion_id", after + 1) > after
            ]
        return filter_by_ingestion_id(
            filter_entries_for_entity(self.table.read(commits), entity), after
        )

    def entered_late(
        self, entity: Entity, after_entry_id: int, up_to: int
    ) -> DataFrame | None:
        """Read the entity's late-arriving entries: ``quarantine_id > after_entry_id`` and ``ingestion_id <= up_to``.

        Return None if the commit metadata rules out any matches.
        """
        commits = [
            commit
            for commit in self._commits_of(entity)
            if _last_entry_id([commit]) > after_entry_id
            and commit.notes.get("first_ingestion_id", up_to) <= up_to
        ]
        if not commits:
            return None
        entries = filter_entries_for_entity(self.table.read(commits), entity)
        return filter_by_ingestion_id(
            entries.filter(f"quarantine_id > {after_entry_id}"), up_to=up_to
        )

    def last_entry_id(self, entity: Entity | None = None) -> int:
        """Return the entry id high-water mark, overall or for one entity. Later entries get higher ids."""
        return _last_entry_id(
            self._commits_of(entity) if entity else self.table.commits()
        )

    def add(
        self,
        rejected: DataFrame,
        entity: Entity,
        at: datetime,
        after: int | None = None,
    ) -> AppendResult:
        """Append an open entry for each rejected row that is not already quarantined. This is idempotent.

        If all rejected ingestion ids are known to be above ``after``, pass it to skip reading older entries.
        """
        existing = (
            self.read_log(entity, after)
            .selectExpr("ingestion_id", "true AS has_entry")
            .distinct()
        )
        first_id = (
            self.last_entry_id() // _ID_STRIDE + 1
        ) * _ID_STRIDE + _ENTITY_ID_OFFSETS.get(entity.name, _ID_STRIDE - 1)
        candidates = rejected.dropDuplicates(["ingestion_id"]).join(
            existing, "ingestion_id", "left"
        )
        entries = add_unique_ids(
            candidates.hint("rebalance", "ingestion_id"), "_row_no"
        ).select(
            "*",
            *alias_exprs(
                quarantine_id=f"{first_id}L + {_ID_STRIDE} * _row_no",
                source_system=literal(self.source_system),
                resource=literal(entity.name),
                bronze_table=literal(entity.name),
                status="'open'",
                quarantined_at=literal(at),
                resolved_at="CAST(NULL AS TIMESTAMP)",
            ),
        )
        pending = self.table.draft(
            entries,
            keep="has_entry IS NULL",
            rejected="count(*)",
            added="count_if(has_entry IS NULL)",
            last_entry_id="max(quarantine_id)",
            first_ingestion_id="min(ingestion_id)",
            last_ingestion_id="max(ingestion_id)",
        )
        if pending.measured["added"]:
            self.table.commit(pending, **pending.measured, bronze_table=entity.name)
        else:
            pending.discard()
        return AppendResult(pending.measured["rejected"], pending.measured["added"])

    def resolve(self, resolutions: DataFrame, at: datetime) -> int:
        """Apply ``(quarantine_id, status)`` resolutions and return the number of entries closed.

        A closed entry still excludes its row from silver. Entries appended concurrently are unaffected.
        """
        commits = list(self.table.commits())
        with scratch_scope():
            resolved = apply_resolutions(self.table.read(commits), resolutions, at)
            pending = self.table.draft(resolved, closed="count_if(changed)")
        self.table.commit(
            pending, replacing=commits, last_entry_id=_last_entry_id(commits)
        )
        return pending.measured["closed"]

    def adopt(self, location: Location) -> None:
        """Register existing quarantine files without copying them."""
        entries = read_parquet(location.spark, [location.uri], QUARANTINE)
        self.table.adopt(
            location, last_entry_id=entries.selectExpr("max(quarantine_id)").first()[0]
        )

    def _commits_of(self, entity: Entity) -> list[Commit]:
        """Return the entity's appends and any commits that cover all entities."""
        commits = self.table.commits()
        return [
            commit
            for commit in commits
            if commit.notes.get("bronze_table", entity.name) == entity.name
        ]


def _last_entry_id(commits: Iterable[Commit]) -> int:
    return max([0, *(commit.notes["last_entry_id"] or 0 for commit in commits)])
