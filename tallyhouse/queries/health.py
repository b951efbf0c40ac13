"""Health checks on the run ledger and the quarantine.

Triggered checks are returned as rows. With ``strict``, they raise ``ChecksTriggeredError`` after all checks have run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import health
from tallyhouse.operators.health import GlobalThresholds, SourceCheck
from tallyhouse.operators.ledger import daily_reliability
from tallyhouse.schemas import SOURCE_KEY
from tallyhouse.sources.export import Export


def global_checks_frequent(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    minutes: int = GlobalThresholds.stuck_minutes,
    strict: bool = False,
) -> DataFrame:
    """Alert on stuck task attempts that are still unfinished after ``minutes``."""
    export = Export(spark, data_dir)
    result = health.check_stuck_runs(
        export.run_ledger(), as_of or export.times.warehouse_time, minutes
    )
    return _format_global_result(result, "BIGINT", strict)


def global_checks_hourly(
    spark: SparkSession,
    data_dir: str,
    limit: int = GlobalThresholds.open_entries,
    strict: bool = False,
) -> DataFrame:
    """Alert when too many quarantine entries are open."""
    return _format_global_result(
        health.open_quarantine_count(Export(spark, data_dir).quarantine(), limit),
        "BIGINT",
        strict,
    )


def global_checks_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    hours: int = GlobalThresholds.open_hours,
    strict: bool = False,
) -> DataFrame:
    """Alert when a quarantine entry has been open for too long."""
    export = Export(spark, data_dir)
    result = health.check_oldest_open_age(
        export.quarantine(), as_of or export.times.warehouse_time, hours
    )
    return _format_global_result(result, "DOUBLE", strict)


def source_checks(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[SourceCheck] = health.DEFAULT_SOURCE_CHECKS,
    strict: bool = False,
) -> DataFrame:
    """Return the triggered checks for each source. A triggered check blocks that source's transforms."""
    results = _raise_if_strict(
        health.check_sources(Export(spark, data_dir).run_ledger(), checks), strict
    )
    return results.filter("triggered").selectExpr(
        "name", *SOURCE_KEY, "observed_value", "threshold"
    )


def check_zero_row_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source's latest consecutive ingestion runs extracted zero rows."""
    results = health.check_sources(
        Export(spark, data_dir).run_ledger(), [health.ZERO_ROW_RUNS_CHECK]
    )
    return results.selectExpr(*SOURCE_KEY, "streak", "exact_streak", "triggered")


def check_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rejection rate of each source's latest validation run against the threshold."""
    results = health.check_sources(
        Export(spark, data_dir).run_ledger(), [health.REJECTION_RATE_CHECK]
    )
    return results.selectExpr(
        *SOURCE_KEY, "rows_inspected", "rows_rejected", "rejection_rate", "triggered"
    )


def check_source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check each source against its freshness target, using a custom check that runs like the built-in ones."""
    export = Export(spark, data_dir)
    results = health.check_sources(
        export.run_ledger(),
        [health.freshness_check(as_of or export.times.warehouse_time)],
    )
    return results.selectExpr(
        *SOURCE_KEY,
        "CAST(threshold AS INT) AS target_minutes",
        "last_success",
        "age_minutes",
        "triggered",
    )


def check_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return one alert message per source with a triggered check, and one for the global checks."""
    export = Export(spark, data_dir)
    ledger = export.run_ledger()
    global_results = health.evaluate_global_checks(
        ledger, export.quarantine(), as_of or export.times.warehouse_time
    )
    return health.alerts(
        health.check_sources(ledger).unionByName(
            global_results, allowMissingColumns=True
        )
    )


def check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the source checks over the full run ledger to help tune thresholds."""
    return health.backtest_checks(Export(spark, data_dir).run_ledger())


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily failures, retries, volumes and durations for the ingestion and validation tasks."""
    return daily_reliability(Export(spark, data_dir).run_ledger())


def _format_global_result(
    result: DataFrame, observed_type: str, strict: bool
) -> DataFrame:
    return _raise_if_strict(result, strict).selectExpr(
        "name",
        f"CAST(observed_value AS {observed_type}) AS observed_value",
        "CAST(threshold AS BIGINT) AS threshold",
        "triggered",
    )


def _raise_if_strict(results: DataFrame, strict: bool) -> DataFrame:
    if strict:
        health.raise_if_fired(results)
    return results
