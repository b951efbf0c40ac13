"""Tests for the run ledger and health checks."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace
from datetime import timedelta
from unittest.mock import Mock, patch

import pytest

from tallyhouse.entities import ORDERS
from tallyhouse.files import Location
from tallyhouse.functions.times import now
from tallyhouse.operators import health
from tallyhouse.operators.activity import (
    compute_source_activity,
    summarize_ledger,
    source_activity,
)
from tallyhouse.operators.health import ChecksTriggeredError, SourceCheck
from tallyhouse.operators.ledger import ledger_to_events, events_to_ledger
from tallyhouse.plans.monitoring import run_global_checks
from tallyhouse.queries import health as queries
from tallyhouse.sources.export import Export
from tallyhouse.sources.ledger import Run
from tests.support import (
    SimulatedCrash,
    attempt,
    utc_datetime,
    make_quarantine_entry,
    create_run_ledger_df,
    create_quarantine_df,
    rows,
)


def make_ingestion_runs(resource, *row_counts):
    """Build one ingestion run per extracted row count, oldest first. Pass "failed" for a failed run."""
    failed = {"status": "failed", "rows_extracted": 5}
    outcomes = [
        failed if count == "failed" else {"rows_extracted": count}
        for count in row_counts
    ]
    return [
        attempt(run_number, resource=resource, **outcome)
        for run_number, outcome in enumerate(outcomes)
    ]


def validated(run_number, resource, rows_inspected, rows_rejected):
    return attempt(
        run_number,
        "validation",
        resource=resource,
        rows_inspected=rows_inspected,
        rows_rejected=rows_rejected,
    )


def test_streak_counts_zero_row_runs_since_last_non_empty_run(spark):
    ledger_df = create_run_ledger_df(
        spark,
        *make_ingestion_runs("a", 5, 0, 0),
        *make_ingestion_runs("b", 0, 0, 0),
        *make_ingestion_runs("c", 0, 5, 0, "failed", None, 0, -1, 0),
        *make_ingestion_runs("d", None, 0, 0),
        *make_ingestion_runs("e", 0, 0, 5),
        *make_ingestion_runs("f", "failed"),
    )
    results_df = health.check_sources(ledger_df, [health.ZERO_ROW_RUNS_CHECK])
    assert rows(results_df, "resource", "streak", "exact_streak", "triggered") == [
        ("a", 2, 2, False),
        ("b", 2, 3, False),
        ("c", 3, 3, True),
        ("d", 2, 2, False),
        ("e", 0, 0, False),
        ("f", 0, 0, False),
    ]


def test_rejection_rate_uses_only_latest_validation_run(spark):
    latest_runs = [
        validated(2, "at", 100, 5),
        validated(2, "below", 1000, 49),
        validated(2, "idle", 0, 0),
    ]
    ledger_df = create_run_ledger_df(
        spark,
        *latest_runs,
        *(validated(1, run["resource"], 10, 9) for run in latest_runs),
    )
    assert rows(
        health.check_sources(ledger_df, [health.REJECTION_RATE_CHECK]),
        "resource",
        "observed_value",
        "triggered",
    ) == [
        ("at", 5, True),
        ("below", 4.9, False),
        ("idle", None, False),
    ]


def test_incremental_summary_matches_full_ledger_activity(spark, odd_export):
    ledger_df = Export(spark, odd_export).run_ledger()
    summary_df = summarize_ledger(
        ledger_df.filter("try_number = 1"),
        summarize_ledger(ledger_df.filter("try_number <> 1")),
    )
    assert rows(compute_source_activity(summary_df)) == rows(source_activity(ledger_df))
    assert summary_df.count() < ledger_df.count() / 3


def test_supports_custom_checks_and_per_source_thresholds(spark):
    sources = [
        ("eu", "orders"),
        ("us", "orders"),
        ("us", "products"),
        ("us", "shipments"),
    ]
    ledger_df = create_run_ledger_df(
        spark,
        *(
            attempt(n, source_system=s, resource=r)
            for s, r in sources
            for n in range(2)
        ),
    )
    run_count_check = SourceCheck(
        "busy",
        lambda runs_df: runs_df.groupBy("source_system", "resource").count(),
        "count",
        threshold=2,
    )
    run_count_check = replace(
        run_count_check,
        overrides={"orders": 3, ("eu", "orders"): 1.5, "shipments": None},
    )
    results_df = health.check_sources(
        ledger_df, [*health.DEFAULT_SOURCE_CHECKS, run_count_check]
    )
    assert results_df.count() == 12
    assert rows(results_df.filter("triggered"), "detail") == [
        ("busy for orders from eu: observed=2, threshold=1.50",),
        ("busy for products from us: observed=2, threshold=2",),
    ]


def test_triggered_checks_are_combined_into_one_alert_and_error(spark):
    ledger_df = create_run_ledger_df(
        spark,
        *make_ingestion_runs("orders", 1, 0, 0, 0),
        validated(1, "orders", 20_000, 1001),
    )
    results_df = health.check_sources(ledger_df)
    message = (
        "Pipeline checks triggered: consecutive_zero_row_runs for orders from shop_db: observed=3, threshold=3; "
        "rejection_rate_percentage for orders from shop_db: observed=5.01, threshold=5"
    )
    assert rows(health.alerts(results_df)) == [
        ("source", "shop_db", "orders", 2, message)
    ]
    with pytest.raises(ChecksTriggeredError) as exc_info:
        health.raise_if_fired(results_df)
    assert (str(exc_info.value), exc_info.value.fired.count()) == (message, 2)
    health.raise_if_fired(
        health.check_sources(
            create_run_ledger_df(spark, *make_ingestion_runs("orders", 1))
        )
    )


def test_unfinished_run_is_stuck_strictly_after_threshold_regardless_of_status(spark):
    ledger_df = create_run_ledger_df(
        spark, attempt(1, status="killed", finished_at=None), attempt(0)
    )
    results = [
        rows(
            health.check_stuck_runs(ledger_df, utc_datetime(1, 1, n)),
            "observed_value",
            "triggered",
        )
        for n in (15, 16)
    ]
    assert results == [[(0, False)], [(1, True)]]


def test_quarantine_checks_trigger_at_their_thresholds(spark):
    closed_entry = make_quarantine_entry(3, ORDERS, 3, status="wont_fix")
    quarantine_df = create_quarantine_df(
        spark,
        closed_entry,
        *(
            make_quarantine_entry(n, ORDERS, n, quarantined_at=utc_datetime(n + 1))
            for n in (1, 2)
        ),
    )
    assert [
        rows(health.open_quarantine_count(quarantine_df, n), "triggered")
        for n in (2, 3)
    ] == [[(True,)], [(False,)]]
    age_results = [
        rows(
            health.check_oldest_open_age(quarantine_df, utc_datetime(4), n),
            "observed_value",
            "triggered",
        )
        for n in (48, 49)
    ]
    assert age_results == [[(48, True)], [(48, False)]]


def test_strict_queries_raise_on_triggered_check(spark, odd_export):
    with pytest.raises(ChecksTriggeredError, match="open_quarantine_count"):
        queries.global_checks_hourly(spark, odd_export, limit=1, strict=True)
    assert rows(
        queries.global_checks_hourly(spark, odd_export, limit=1000, strict=True),
        "triggered",
    ) == [(False,)]


def test_events_to_ledger_deduplicates_and_drops_orphaned_end_events(spark):
    ledger_df = create_run_ledger_df(
        spark, attempt(1, rows_loaded=4), attempt(2, rows_loaded=5), attempt(3)
    )
    starts_df, ends_df = ledger_to_events(ledger_df)
    starts_df = starts_df.union(starts_df).filter("run_id <> 'run-3'")
    ends_df = ends_df.union(ends_df)
    assert rows(events_to_ledger(starts_df, ends_df)) == rows(ledger_df)[:2]
    assert rows(
        events_to_ledger(starts_df, ends_df, up_to=utc_datetime(1, 2)),
        "run_id",
        "status",
        "rows_loaded",
    ) == [
        ("run-1", "success", 4),
        ("run-2", "running", None),
    ]


def test_failed_end_event_write_is_non_fatal_and_reported_as_stuck_run(
    warehouse, monkeypatch, caplog
):
    with monkeypatch.context() as patcher, warehouse.ledger.attempt(
        Run(), "ingestion", "orders"
    ):
        patcher.setattr(Location, "write_json", Mock(side_effect=SimulatedCrash))
    assert "could not record the end" in caplog.text
    assert run_global_checks(warehouse, now()).fired == 0
    with pytest.raises(
        ChecksTriggeredError, match="stuck_runs: observed=1, threshold=15"
    ):
        run_global_checks(warehouse, now() + timedelta(minutes=16)).raise_if_fired()


def test_compaction_preserves_all_attempts_and_lets_running_attempt_finish(
    spark, warehouse
):
    ledger = warehouse.ledger
    running_attempt = warehouse.ledger.attempt(Run("slow"), "ingestion", "orders")
    with ExitStack() as stack:
        with patch(
            "tallyhouse.sources.ledger.now", return_value=now() - timedelta(days=1)
        ):
            ledger.record(*ledger_to_events(create_run_ledger_df(spark, attempt(1))))
            stack.enter_context(running_attempt)
        ledger.compact()
        assert all("/attempts/" in file for file in ledger.read().inputFiles())
        assert rows(ledger.read(), "run_id", "status") == [
            ("run-1", "success"),
            ("slow", "running"),
        ]
    assert rows(ledger.read(), "status") == [("success",)] * 2
    assert rows(ledger.write_as_of(utc_datetime(1, 1)), "run_id", "status") == [
        ("run-1", "running")
    ]


def test_error_summarizes_many_triggered_checks_and_retains_all_alerts(spark):
    counts = {"rows_inspected": 10, "rows_rejected": 1}
    runs_with_rejections = (
        attempt(1, "validation", resource=f"table-{number}", **counts)
        for number in range(300)
    )
    with pytest.raises(ChecksTriggeredError) as exc_info:
        health.raise_if_fired(
            health.check_sources(
                create_run_ledger_df(
                    spark,
                    *runs_with_rejections,
                    *make_ingestion_runs("orders", 1, 0, 0, 0),
                )
            )
        )
    assert str(exc_info.value) == (
        "Pipeline checks triggered: consecutive_zero_row_runs for orders from shop_db: observed=3, threshold=3; "
        "rejection_rate_percentage for 300 sources"
    )
    assert rows(exc_info.value.alerts, "count(DISTINCT message)", "sum(fired)") == [
        (301, 301)
    ]
