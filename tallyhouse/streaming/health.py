"""Streaming job that maintains health metrics for each source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sql import literal
from tallyhouse.operators.activity import compute_source_activity, summarize_ledger
from tallyhouse.operators.health import REJECTION_RATE_CHECK, ZERO_ROW_RUNS_CHECK
from tallyhouse.schemas import SOURCE_KEY
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import start, stream_folder


def start_source_health(
    ledger: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    streak_limit: float = ZERO_ROW_RUNS_CHECK.threshold,
    rate_limit: float = REJECTION_RATE_CHECK.threshold,
) -> StreamingQuery:
    """Maintain ``source_health`` from a stream of ledger rows, which may arrive out of order.

    A source is ``ready`` while its streak of zero-row runs and its rejection rate are both below their limits.
    The state table holds a summary rather than the full ledger.
    """
    folder = stream_folder(warehouse, "source_health")
    state_table = Table(folder / "digest")
    ready_expr = f"streak < {literal(streak_limit)} AND coalesce(rejection_rate < {literal(rate_limit)}, true)"

    def update_health(batch_df: DataFrame, batch_name: str) -> None:
        last_batch_name = state_table.notes().get("batch")
        if last_batch_name != batch_name:
            state_table.replace(
                summarize_ledger(
                    batch_df, state_table.read() if last_batch_name else None
                ),
                batch=batch_name,
            )
        activity_df = compute_source_activity(state_table.read())
        health_df = activity_df.selectExpr(
            *SOURCE_KEY,
            "attempts",
            "streak",
            "rejection_rate",
            f"{ready_expr} AS ready",
        )
        warehouse.gold("source_health").replace(health_df)

    return start(ledger, folder, update_health, every)
