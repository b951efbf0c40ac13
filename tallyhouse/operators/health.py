"""Threshold-based health checks on the run ledger and the quarantine table.

Checks return rows of ``(name, source_system, resource, observed_value, threshold, triggered, detail)``, where
``detail`` describes the result and the source is null for a global check. :func:`raise_if_fired` raises an
exception for triggered checks; the caller is responsible for sending alerts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES
from tallyhouse.frames import alias_exprs, union_all
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import HOUR, MICROSECOND, MINUTE, micros_between
from tallyhouse.operators.activity import REJECTION_RATE, source_activity, source_age
from tallyhouse.operators.ledger import (
    INGESTION_SUCCEEDED,
    RECENCY_SORT_KEY,
    VALIDATION_SUCCEEDED,
)
from tallyhouse.operators.skew import PrefixScan, scan_by_key
from tallyhouse.schemas import ATTEMPT_KEY, SOURCE_KEY

# Prefix shared by all alert messages.
_ALERT_PREFIX = "Pipeline checks triggered: "
_THRESHOLD_REACHED = "observed_value >= threshold"


class ChecksTriggeredError(Exception):
    """Raised once, after all checks have run, if any were triggered.

    The message lists every triggered check, with full details if it triggered once and a source count otherwise.
    ``fired`` holds all triggered result rows, and ``alerts`` holds the full message for each source.
    """

    def __init__(self, message: str, fired: DataFrame) -> None:
        super().__init__(message)
        self.fired = fired
        self.alerts = alerts(fired)


@dataclass(frozen=True)
class GlobalThresholds:
    stuck_minutes: float = 15
    open_entries: int = 100
    open_hours: float = 168


@dataclass(frozen=True)
class SourceCheck:
    """A threshold check on a per-source metric."""

    name: str
    measure: Callable[[DataFrame], DataFrame]
    """Computes one row of metrics per source from the ledger. Checks with the same function share the computation."""
    observed: str
    """SQL expression for the observed value, over the columns returned by ``measure``."""
    threshold: float | None
    overrides: Mapping[str | tuple[str, str], float | None] = field(
        default_factory=dict
    )
    """Threshold overrides by resource or ``(source_system, resource)``. A threshold of ``None`` disables the check."""
    fires: str = _THRESHOLD_REACHED
    worded: str | None = None
    """SQL expression that formats the observed value in messages. Defaults to an integer or two decimal places."""


def _format_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL that formats a ratio of integers, rounded half up. Uses decimals to avoid floating-point error."""
    return f"CAST(round(CAST({numerator} AS DECIMAL(22)) / CAST({denominator} AS DECIMAL(19)), 2) AS STRING)"


ZERO_ROW_RUNS_CHECK = SourceCheck(
    "consecutive_zero_row_runs", source_activity, "streak", threshold=3
)
REJECTION_RATE_CHECK = SourceCheck(
    "rejection_rate_percentage",
    source_activity,
    "rejection_rate",
    threshold=5,
    worded=_format_ratio_sql("rows_rejected * 100BD", "nullif(rows_inspected, 0)"),
)
DEFAULT_SOURCE_CHECKS = (ZERO_ROW_RUNS_CHECK, REJECTION_RATE_CHECK)


def freshness_check(as_of: datetime) -> SourceCheck:
    """Build a check that triggers for sources with no successful ingestion within their entity's freshness limit."""
    return SourceCheck(
        "source_freshness_minutes",
        partial(source_age, as_of=as_of),
        "age_minutes",
        threshold=None,
        overrides={entity.name: entity.freshness_minutes for entity in ENTITIES},
        fires="observed_value IS NULL OR observed_value > threshold",
    )


def check_sources(
    ledger: DataFrame, checks: Sequence[SourceCheck] = DEFAULT_SOURCE_CHECKS
) -> DataFrame:
    """Return one row per source and check, triggered or not, with the check's metric columns appended."""
    if not checks:
        raise ValueError("no checks are configured")
    checks_by_measure = defaultdict(list)
    for check in checks:
        checks_by_measure[check.measure].append(check)

    def evaluate_group(metrics: DataFrame, group: list[SourceCheck]) -> DataFrame:
        measurements = ", ".join(
            _measurement_sql(
                check.name, check.observed, _threshold_sql(check), check.worded
            )
            for check in group
        )
        trigger_cases = " ".join(
            f"WHEN {index} THEN {check.fires}" for index, check in enumerate(group)
        )
        return _evaluate_measurements(
            metrics.selectExpr(
                "*", f"posexplode(array({measurements})) AS (_check, _reading)"
            ),
            f"CASE _check {trigger_cases} END",
            [column for column in metrics.columns if column not in SOURCE_KEY],
        )

    results = (
        evaluate_group(measure(ledger), group)
        for measure, group in checks_by_measure.items()
    )
    return union_all(results, pad_with_nulls=True)


def evaluate_global_check(
    name: str,
    metrics: DataFrame,
    observed: str,
    threshold: float,
    trigger_condition: str = _THRESHOLD_REACHED,
    worded: str | None = None,
) -> DataFrame:
    """Evaluate a check on a single row of warehouse-wide metrics.

    The check arguments mirror the fields of :class:`SourceCheck`, with ``trigger_condition`` in place of ``fires``.
    """
    null_source_columns = (f"CAST(NULL AS STRING) AS {column}" for column in SOURCE_KEY)
    measurement = _measurement_sql(name, observed, literal(threshold), worded)
    return _evaluate_measurements(
        metrics.selectExpr("*", *null_source_columns, f"{measurement} AS _reading"),
        trigger_condition,
        [],
    )


def check_stuck_runs(
    ledger: DataFrame, as_of: datetime, minutes: float = GlobalThresholds.stuck_minutes
) -> DataFrame:
    """Check for unfinished attempts that started more than ``minutes`` ago, regardless of status."""
    stuck_runs = ledger.filter(
        f"finished_at IS NULL AND started_at < {literal(as_of - minutes * MINUTE)}"
    )
    return evaluate_global_check(
        "stuck_runs",
        stuck_runs.selectExpr("count(*) AS runs"),
        "runs",
        minutes,
        "observed_value > 0",
    )


def open_quarantine_count(
    quarantine: DataFrame, threshold: int = GlobalThresholds.open_entries
) -> DataFrame:
    """Check whether at least ``threshold`` quarantine entries are open."""
    open_count = quarantine.filter("status = 'open'").selectExpr("count(*) AS entries")
    return evaluate_global_check(
        "open_quarantine_count", open_count, "entries", threshold
    )


def check_oldest_open_age(
    quarantine: DataFrame, as_of: datetime, hours: float = GlobalThresholds.open_hours
) -> DataFrame:
    """Check whether any quarantine entry has been open for at least ``hours``."""
    age_micros = f"coalesce({micros_between('min(quarantined_at)', literal(as_of))}, 0) AS micros"
    micros_per_hour = literal(HOUR // MICROSECOND)
    return evaluate_global_check(
        "oldest_open_quarantine_age_hours",
        quarantine.filter("status = 'open'").selectExpr(age_micros),
        f"micros / {micros_per_hour}",
        hours,
        worded=_format_ratio_sql("micros", micros_per_hour),
    )


def evaluate_global_checks(
    ledger: DataFrame,
    quarantine: DataFrame,
    as_of: datetime,
    thresholds: GlobalThresholds | None = None,
) -> DataFrame:
    """Evaluate the stuck run, open quarantine count and quarantine age checks."""
    thresholds = thresholds or GlobalThresholds()
    return union_all(
        [
            check_stuck_runs(ledger, as_of, thresholds.stuck_minutes),
            open_quarantine_count(quarantine, thresholds.open_entries),
            check_oldest_open_age(quarantine, as_of, thresholds.open_hours),
        ]
    )


def alerts(results: DataFrame) -> DataFrame:
    """Build one alert message per source with triggered checks, and one for any triggered global checks.

    Each group has at most one row per check, which bounds the collected list.
    """
    details = "array_join(sort_array(collect_list(struct(name, detail))).detail, '; ')"
    group_keys = alias_exprs(
        scope="IF(resource IS NULL, 'global', 'source')",
        source_system="coalesce(source_system, '')",
        resource="coalesce(resource, '')",
    )
    aggregates = alias_exprs(
        fired="CAST(count(*) AS INT)",
        message=f"concat({literal(_ALERT_PREFIX)}, {details})",
    )
    return results.filter("triggered").groupBy(*group_keys).agg(*aggregates)


def raise_if_fired(results: DataFrame) -> None:
    """Raise :class:`ChecksTriggeredError` if any check was triggered."""
    triggered = results.filter("triggered")
    finding = (
        "IF(count(*) = 1, min(detail), concat(name, ' for ', count(*), ' sources'))"
    )
    if findings := sorted(
        triggered.groupBy("name").agg(*alias_exprs(finding=finding)).collect()
    ):
        raise ChecksTriggeredError(
            _ALERT_PREFIX + "; ".join(row.finding for row in findings), triggered
        )


def backtest_checks(
    ledger: DataFrame,
    streak_threshold: float = ZERO_ROW_RUNS_CHECK.threshold,
    rate_threshold: float = REJECTION_RATE_CHECK.threshold,
) -> DataFrame:
    """Return every successful attempt after which its stage's check would have triggered at the given thresholds."""
    columns = (*ATTEMPT_KEY, *SOURCE_KEY, "finished_at")

    def compute_streaks(runs: DataFrame, scan: PrefixScan) -> DataFrame:
        # A streak is the running count of empty runs minus its value at the last reset.
        # A non-empty run or the source's first run resets the streak.
        oldest_first = [F.expr(RECENCY_SORT_KEY)]
        running_counts = scan.before(
            runs, oldest_first, _earlier=("sum", "is_empty")
        ).selectExpr(
            "*",
            "coalesce(_earlier, 0) + is_empty AS _so_far",
            "rows_extracted > 0 OR _earlier IS NULL AS _restarts",
        )
        with_last_reset = scan.before(
            running_counts,
            oldest_first,
            _at_restart=("max", "IF(_restarts, _so_far, NULL)"),
        )
        return with_last_reset.selectExpr(
            *columns, "IF(_restarts, 0, _so_far - _at_restart) AS observed_value"
        )

    def filter_triggered(
        observations: DataFrame, check: SourceCheck, threshold: float
    ) -> DataFrame:
        return observations.filter(
            f"observed_value >= {literal(threshold)}"
        ).selectExpr(
            *columns,
            f"{literal(check.name)} AS name",
            "CAST(observed_value AS DOUBLE) AS observed_value",
        )

    runs = ledger.filter(INGESTION_SUCCEEDED).selectExpr(
        *columns, "rows_extracted", "IF(rows_extracted = 0, 1, 0) AS is_empty"
    )
    rejection_rates = ledger.filter(VALIDATION_SUCCEEDED).selectExpr(
        *columns, f"{REJECTION_RATE} AS observed_value"
    )
    return filter_triggered(
        scan_by_key(runs, SOURCE_KEY, compute_streaks),
        ZERO_ROW_RUNS_CHECK,
        streak_threshold,
    ).unionByName(
        filter_triggered(rejection_rates, REJECTION_RATE_CHECK, rate_threshold)
    )


def _threshold_sql(check: SourceCheck) -> str:
    """Return SQL that resolves a threshold by precedence: source override, resource override, then default."""
    cases = []
    for target, threshold in sorted(
        check.overrides.items(), key=lambda override: isinstance(override[0], str)
    ):
        key_values = (
            {"resource": target}
            if isinstance(target, str)
            else dict(zip(SOURCE_KEY, target))
        )
        condition = " AND ".join(
            f"{column} = {literal(value)}" for column, value in key_values.items()
        )
        cases.append(f"WHEN {condition} THEN {literal(threshold)}")
    default = literal(check.threshold)
    return f"CASE {' '.join(cases)} ELSE {default} END" if cases else default


def _measurement_sql(
    name: str, observed: str, threshold: str, worded: str | None
) -> str:
    return (
        f"struct({literal(name)} AS name, CAST({observed} AS DOUBLE) AS observed_value,"
        f" CAST({threshold} AS DOUBLE) AS threshold, CAST({worded or 'NULL'} AS STRING) AS _worded)"
    )


def _evaluate_measurements(
    measurements: DataFrame, trigger_condition: str, metric_columns: Sequence[str]
) -> DataFrame:
    def format_number_sql(column: str) -> str:
        return f"coalesce(format_number({column}, IF({column} % 1 = 0, '0', '0.00')), 'none')"

    detail = (
        "concat(name, coalesce(concat(' for ', resource, ' from ', source_system), ''),"
        f" ': observed=', coalesce(_worded, {format_number_sql('observed_value')}), ', threshold=', {format_number_sql('threshold')})"
    )
    return measurements.selectExpr("*", "_reading.*").selectExpr(
        "name",
        *SOURCE_KEY,
        "observed_value",
        "threshold",
        f"threshold IS NOT NULL AND coalesce({trigger_condition}, false) AS triggered",
        f"{detail} AS detail",
        *metric_columns,
    )
