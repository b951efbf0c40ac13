"""Validate bronze logs and quarantine invalid rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from tallyhouse.entities import Entity
from tallyhouse.frames import alias_exprs
from tallyhouse.operators.validation import validate
from tallyhouse.schemas import VALIDATION
from tallyhouse.sources.ledger import Run
from tallyhouse.sources.quarantine import AppendResult
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ValidationResult:
    cursor_before: int
    cursor_after: int
    rows_inspected: int = 0
    rows_rejected: int = 0
    entries_added: int = 0


@dataclass(frozen=True)
class CatchUpStep:
    landing_month: date
    validated: ValidationResult
    rows_left: int


def validate_new_rows(
    warehouse: Warehouse,
    entity: Entity,
    as_of: datetime,
    run: Run | None = None,
    up_to: int | None = None,
    keep_parsed: bool = False,
) -> ValidationResult:
    """Quarantine the invalid rows past the validation cursor, and only then advance the cursor.

    Invalid rows never fail the job. Retries are idempotent: rows are revalidated without duplicating entries. With
    ``keep_parsed``, a log validated from the beginning keeps its parsed rows for reuse by downstream steps; see
    :meth:`~tallyhouse.sources.warehouse.Warehouse.parse_once`.
    """
    with warehouse.ledger.attempt(run or Run(), VALIDATION, entity.name) as metrics:
        cursor = _get_cursor(warehouse, entity)
        metrics.rows_inspected, last_id = warehouse.bronze(entity).extent(cursor, up_to)
        if not metrics.rows_inspected:
            return ValidationResult(cursor, cursor)
        if keep_parsed and not cursor:
            warehouse.parse_once(entity)
        pending_df = warehouse.rows_to_validate(entity, cursor, up_to)
        append_result = warehouse.quarantine.add(
            validate(pending_df, entity.contract), entity, as_of, after=cursor
        )
        metrics.rows_rejected = append_result.rows_rejected
        warehouse.checkpoints.set(VALIDATION, entity.name, last_id)
        return ValidationResult(
            cursor,
            last_id,
            metrics.rows_inspected,
            append_result.rows_rejected,
            append_result.entries_added,
        )


def catch_up(
    warehouse: Warehouse, entity: Entity, as_of: datetime
) -> list[CatchUpStep]:
    """Validate the backlog one ingestion month at a time, so an interruption loses at most one month of progress."""
    cursor = _get_cursor(warehouse, entity)
    backlog = (
        warehouse.bronze(entity)
        .read(cursor)
        .groupBy(*alias_exprs(month="trunc(ingested_at, 'month')"))
    )
    monthly_stats = sorted(
        backlog.agg(
            *alias_exprs(last_id="max(ingestion_id)", row_count="count(*)")
        ).collect()
    )
    rows_remaining = sum(stats.row_count for stats in monthly_stats)
    steps = []
    for month, last_id, _ in monthly_stats:
        if last_id > cursor:
            result = validate_new_rows(warehouse, entity, as_of, up_to=last_id)
            cursor = result.cursor_after
            rows_remaining = rows_remaining - result.rows_inspected
            steps.append(CatchUpStep(month, result, rows_remaining))
    return steps


def validate_from_start(
    warehouse: Warehouse, entity: Entity, as_of: datetime
) -> AppendResult:
    """Revalidate an entire log, e.g. after tightening its contract. Existing entries and the cursor are unchanged."""
    return warehouse.quarantine.add(
        validate(warehouse.rows_to_validate(entity), entity.contract), entity, as_of
    )


def _get_cursor(warehouse: Warehouse, entity: Entity) -> int:
    return warehouse.checkpoints.get(VALIDATION, entity.name).position or 0
