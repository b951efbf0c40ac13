"""Recent activity metrics per source, aggregated from the run ledger.

The ledger is reduced to a *summary*: per source, one aggregate row plus one row for each empty ingestion run
since the last non-empty run. Summaries of any two parts of a ledger can be merged into the summary of both, so
a streaming job needs only this state and still handles late-arriving runs correctly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.frames import alias_exprs
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import MINUTE, elapsed
from tallyhouse.operators.ledger import (
    INGESTION_SUCCEEDED,
    RECENCY_SORT_KEY,
    VALIDATION_SUCCEEDED,
)
from tallyhouse.operators.skew import join_parent
from tallyhouse.schemas import SOURCE_KEY

REJECTION_RATE = "try_divide(coalesce(rows_rejected, 0), rows_inspected) * 100"

_SUMMARY_AGGREGATES = {
    "attempts": "sum(attempts)",
    "first_run": "min(first_run)",
    "last_loading_run": "max(last_loading_run)",
    "last_validation": "max(last_validation)",
}


def summarize_ledger(
    ledger: DataFrame, previous_summary: DataFrame | None = None
) -> DataFrame:
    """Aggregate ledger rows into a summary, merging in ``previous_summary`` if given."""
    is_empty = "coalesce(rows_extracted = 0, false) AS is_empty"
    partial_aggregates = ledger.selectExpr(
        *SOURCE_KEY,
        "1L AS attempts",
        f"IF({INGESTION_SUCCEEDED}, struct({RECENCY_SORT_KEY} AS recency, {is_empty}), NULL) AS first_run",
        f"IF({INGESTION_SUCCEEDED} AND rows_extracted > 0, {RECENCY_SORT_KEY}, NULL) AS last_loading_run",
        f"IF({VALIDATION_SUCCEEDED}, struct({RECENCY_SORT_KEY} AS recency, rows_inspected, rows_rejected), NULL) AS last_validation",
        f"IF({INGESTION_SUCCEEDED} AND rows_extracted = 0, {RECENCY_SORT_KEY}, NULL) AS empty_run",
    )
    if previous_summary is not None:
        partial_aggregates = previous_summary.unionByName(partial_aggregates)
    aggregates = partial_aggregates.groupBy(*SOURCE_KEY).agg(
        *alias_exprs(**_SUMMARY_AGGREGATES)
    )
    empty_runs = partial_aggregates.filter("empty_run IS NOT NULL").selectExpr(
        *SOURCE_KEY, "empty_run"
    )
    trailing_empty_runs = (
        join_parent(empty_runs, aggregates, SOURCE_KEY, "inner")
        .filter("last_loading_run IS NULL OR empty_run > last_loading_run")
        .selectExpr(*SOURCE_KEY, "empty_run")
    )
    return aggregates.unionByName(trailing_empty_runs, allowMissingColumns=True)


def compute_source_activity(summary: DataFrame) -> DataFrame:
    """Compute one row of activity metrics per source from a ledger summary.

    ``exact_streak`` counts the successful zero-row ingestion runs since the last non-empty one. ``streak``
    excludes the first run of a source that has never had rows, as that run only set its baseline.
    ``rejection_rate`` comes from the latest successful validation, and is null if it inspected no rows.
    """
    totals = summary.groupBy(*SOURCE_KEY).agg(
        *alias_exprs(**_SUMMARY_AGGREGATES, exact_streak="count(empty_run)")
    )
    return totals.selectExpr(
        *SOURCE_KEY,
        "attempts",
        "exact_streak - IF(last_loading_run IS NULL AND first_run.is_empty, 1, 0) AS streak",
        "exact_streak",
        "coalesce(last_validation.rows_inspected, 0) AS rows_inspected",
        "coalesce(last_validation.rows_rejected, 0) AS rows_rejected",
    ).selectExpr("*", f"{REJECTION_RATE} AS rejection_rate")


def source_activity(ledger: DataFrame) -> DataFrame:
    """Return the :func:`compute_source_activity` metrics for every source in a ledger."""
    return compute_source_activity(summarize_ledger(ledger))


def source_age(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return the finish time and age in minutes of each source's last successful ingestion up to ``as_of``."""
    as_of_sql = literal(as_of)
    last_success = f"max(IF({INGESTION_SUCCEEDED} AND finished_at <= {as_of_sql}, finished_at, NULL))"
    latest = ledger.groupBy(*SOURCE_KEY).agg(*alias_exprs(last_success=last_success))
    return latest.selectExpr(
        "*", f"{elapsed('last_success', as_of_sql, MINUTE)} AS age_minutes"
    )
