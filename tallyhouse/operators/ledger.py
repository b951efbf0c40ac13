"""The run ledger: one row per attempt of an ingestion or validation task."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.frames import alias_exprs
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import SECOND, elapsed
from tallyhouse.schemas import (
    ATTEMPT_KEY,
    END_EVENT_COLUMNS,
    END_EVENTS,
    INGESTION,
    RUN_LEDGER,
    START_EVENT_COLUMNS,
    START_EVENTS,
    VALIDATION,
)

INGESTION_SUCCEEDED = f"(stage = {literal(INGESTION)} AND status = 'success')"
VALIDATION_SUCCEEDED = f"(stage = {literal(VALIDATION)} AND status = 'success')"

RECENCY_SORT_KEY = f"struct(coalesce(unix_micros(finished_at), {2**63 - 1}) AS finished, {', '.join(ATTEMPT_KEY)})"
"""Sorts attempts from oldest to newest without ties. Unfinished attempts sort after all finished ones."""


def ledger_to_events(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ledger rows into start events and end events."""
    finished_attempts = ledger.filter("finished_at IS NOT NULL")
    return ledger.selectExpr(*START_EVENTS.names), finished_attempts.selectExpr(
        *END_EVENTS.names
    )


def events_to_ledger(
    start_events: DataFrame, end_events: DataFrame, up_to: datetime | None = None
) -> DataFrame:
    """Build one ledger row per started attempt, with status ``running`` until it has an end event.

    Handles out-of-order and duplicate events. End events with no matching start event are ignored.
    """
    if up_to is not None:
        start_events = start_events.filter(f"started_at <= {literal(up_to)}")
        end_events = end_events.filter(f"finished_at <= {literal(up_to)}")
    events = start_events.selectExpr(
        *ATTEMPT_KEY, f"struct({', '.join(START_EVENT_COLUMNS)}) AS _start"
    ).unionByName(
        end_events.selectExpr(
            *ATTEMPT_KEY, f"struct({', '.join(END_EVENT_COLUMNS)}) AS _end"
        ),
        allowMissingColumns=True,
    )
    attempts = events.groupBy(*ATTEMPT_KEY).agg(
        *alias_exprs(_start="min(_start)", _end="max(_end)")
    )
    columns = (
        "coalesce(status, 'running') AS status" if name == "status" else name
        for name in RUN_LEDGER.names
    )
    return (
        attempts.filter("_start IS NOT NULL")
        .selectExpr(*ATTEMPT_KEY, "_start.*", "_end.*")
        .selectExpr(*columns)
    )


def daily_reliability(ledger: DataFrame) -> DataFrame:
    """Count attempts, failures and retries per day, stage and resource.

    Row counts and durations cover successful attempts only.
    """

    def null_unless_successful(expr: str) -> str:
        return f"IF(status = 'success', {expr}, NULL)"

    duration_seconds = null_unless_successful(
        elapsed("started_at", "finished_at", SECOND)
    )
    return ledger.groupBy(
        *alias_exprs(run_date="to_date(started_at)"), "stage", "resource"
    ).agg(
        *alias_exprs(
            attempts="count(*)",
            successes="count_if(status = 'success')",
            failures="count_if(status = 'failed')",
            unfinished="count_if(finished_at IS NULL)",
            retries="count_if(try_number > 1)",
            rows_loaded=f"coalesce(sum({null_unless_successful('rows_loaded')}), 0)",
            rows_rejected=f"coalesce(sum({null_unless_successful('rows_rejected')}), 0)",
            mean_seconds=f"avg({duration_seconds})",
            max_seconds=f"max({duration_seconds})",
        )
    )
