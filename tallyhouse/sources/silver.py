"""Storage for the silver tables and the customer history."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, TimestampType

from tallyhouse.entities import Entity
from tallyhouse.files import Location
from tallyhouse.functions.ranges import in_ranges
from tallyhouse.functions.sql import literal
from tallyhouse.operators.history import snapshot_history
from tallyhouse.operators.silver import IS_UPSERT, deduplicate_batch, classify_upserts
from tallyhouse.scratch import scratch_scope, stage
from tallyhouse.sources.tables import RangedTable


@dataclass(frozen=True)
class MergeResult:
    """Merge metrics and the resulting table state."""

    total_rows: int = 0
    max_ingestion_id: int | None = None
    offered: int = 0
    inserted: int = 0
    updated: int = 0
    stale: int = 0
    measured: Mapping[str, Any] = field(default_factory=dict)


class SilverTable(RangedTable):
    """A table holding the current row for each key of an entity."""

    def __init__(self, folder: Location, entity: Entity) -> None:
        super().__init__(folder, entity.key, entity.silver_schema)

    def state(self) -> MergeResult:
        """Return the row count and max ``bronze_ingestion_id`` from commit metadata, without a table scan."""
        notes = self.notes()
        return MergeResult(notes.get("total_rows", 0), notes.get("max_ingestion_id"))

    def merge(
        self,
        incoming: DataFrame,
        *,
        from_scratch: bool = False,
        watch: Sequence[str] = (),
        measures: Mapping[str, str] | None = None,
        notes: Callable[[MergeResult], dict[str, Any]] | None = None,
    ) -> MergeResult:
        """Upsert usable rows, keeping the highest-ranked version per key regardless of arrival order or replays.

        The batch is deduplicated by key and compared with the existing keys and versions. Only id ranges with
        inserts or updates are rewritten. ``measures`` are SQL aggregates over the output of
        :func:`~tallyhouse.operators.silver.classify_upserts`. The ``notes`` callback maps the result to metadata
        that is committed atomically with the rows.
        """
        previous_state, existing_ranges = (
            (MergeResult(), ()) if from_scratch else (self.state(), self.ranges())
        )
        measures = measures or {}
        max_upserted_id = f"max(IF({IS_UPSERT}, bronze_ingestion_id, NULL))"
        merge_aggs = {
            "total_rows": f"{previous_state.total_rows} + count_if(outcome = 'insert')",
            "max_ingestion_id": f"greatest({max_upserted_id}, {literal(previous_state.max_ingestion_id)})",
            "offered": "coalesce(sum(offered), 0)",
            "inserted": "count_if(outcome = 'insert')",
            "updated": "count_if(outcome = 'update')",
            "stale": "count_if(outcome = 'stale')",
        }

        def build_result(
            metrics: Mapping[str, Any],
        ) -> tuple[MergeResult, dict[str, Any]]:
            result = MergeResult(
                **{name: metrics[name] for name in merge_aggs},
                measured={name: metrics[name] for name in measures},
            )
            state = {
                "total_rows": result.total_rows,
                "max_ingestion_id": result.max_ingestion_id,
            }
            return result, state | (notes(result) if notes else {})

        batch = deduplicate_batch(incoming.select(*self.schema.names), self.key)
        if not existing_ranges:
            pending = self.draft(
                classify_upserts(batch, None, self.key, watch), **merge_aggs, **measures
            )
            result, state = build_result(pending.measured)
            self.commit_ranges(pending, self.ranges(), **state)
            return result

        with scratch_scope():
            existing = self.read()
            if len(existing_ranges) > 1:
                staged_batch = stage(batch, ranges=self.ranges_where())
                batch = staged_batch.rows
                existing = self.read_ranges(staged_batch.measured["ranges"]).join(
                    batch, self.key, "left_semi"
                )
            outcomes = classify_upserts(batch, existing, self.key, watch)
            staged_outcomes = stage(
                outcomes, ranges=self.ranges_where(IS_UPSERT), **merge_aggs, **measures
            )
            result, state = build_result(staged_outcomes.measured)
            if staged_outcomes.measured["ranges"] or notes:
                upserts = staged_outcomes.rows.filter(IS_UPSERT)
                self.replace_keys(
                    upserts, upserts, staged_outcomes.measured["ranges"], **state
                )
        return result


class HistoryTable(RangedTable):
    """SCD Type 2 history of an entity. ``ingested_at`` identifies the snapshot that captured each version."""

    def __init__(self, folder: Location, entity: Entity) -> None:
        ts_fields = [
            StructField(name, TimestampType())
            for name in ("ingested_at", "valid_from", "valid_to")
        ]
        super().__init__(
            folder, entity.key, StructType([*entity.silver_schema, *ts_fields])
        )

    def extend(
        self, incoming: DataFrame, *, from_scratch: bool = False, **notes: Any
    ) -> None:
        """Update the history with one snapshot per ``ingested_at`` in the incoming usable rows. This is idempotent.

        Only versions of the incoming keys are re-sorted, and only id ranges with new versions are rewritten.
        """
        with scratch_scope():
            if from_scratch or not self.ranges():
                self.replace(snapshot_history(incoming, self.key), **notes)
                return
            staged = stage(
                incoming.selectExpr("*", "true AS _is_new"), ranges=self.ranges_where()
            )
            existing = self.read_ranges(staged.measured["ranges"]).join(
                staged.rows, self.key, "left_semi"
            )
            versions = snapshot_history(
                staged.rows, self.key, existing.selectExpr("*", "false AS _is_new")
            )
            (ranges,) = versions.selectExpr(self.ranges_where("_is_new")).first()
            self.replace_keys(
                versions.filter(in_ranges(self.key, ranges)),
                staged.rows,
                ranges,
                **notes,
            )
