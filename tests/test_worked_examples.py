"""Boundary tests for each rule, with hand-computed expected results. Malformed payloads are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SHIPMENTS
from tallyhouse.queries import health, quality, quarantine, reports, silver
from tests.odd_export import write_export
from tests.support import (
    attempt,
    utc_datetime,
    make_quarantine_entry,
    landed,
    record,
    rows,
)

EXPORT_TIME = utc_datetime(1, month=9)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows(query(spark, write_export(tmp_path, **tables)))


def make_daily_bronze_rows(*records):
    return [
        row
        for day, payload in enumerate(records, 1)
        for row in landed(payload, first_id=day, at=utc_datetime(day))
    ]


def test_arrival_audit_compares_against_max_prior_version_across_days(run):
    original = record(ORDERS, 1, utc_datetime(2))
    updated = record(ORDERS, 1, utc_datetime(4))
    next_day_records = (
        record(ORDERS, 1, utc_datetime(3)),
        updated,
        "{",
        record(ORDERS, 2),
        record(ORDERS, 3, None),
    )
    bronze_rows = landed(
        original, updated, "{", at=utc_datetime(21) - ONE_MICROSECOND
    ) + landed(*next_day_records, first_id=4, at=utc_datetime(21))
    assert run(
        quality.bronze_arrival_audit,
        bronze_orders=bronze_rows,
        quarantine=[make_quarantine_entry(1, ORDERS, 2)],
    ) == [
        ("orders", date(2026, 1, 20), 3, 1, 1, 1, 0, 0, 0),
        ("orders", date(2026, 1, 21), 5, 2, 1, 0, 1, 1, 2),
    ]


def test_schema_drift_counts_top_level_keys_by_json_type_of_last_occurrence(run):
    bronze_rows = make_daily_bronze_rows(
        '{"id": 1, "sku": null, "Sku": {"name": 1}}',
        '{"id": "x", "id": 1.50, "\\u0073ku": []}',
        '[{"id": 1}]',
        '{"id"',
    )
    assert run(quality.bronze_schema_drift, bronze_products=bronze_rows) == [
        ("products", "Sku", "object", 1, utc_datetime(1), utc_datetime(1), False),
        ("products", "id", "number", 2, utc_datetime(1), utc_datetime(2), True),
        ("products", "sku", "array", 1, utc_datetime(2), utc_datetime(2), True),
        ("products", "sku", "null", 1, utc_datetime(1), utc_datetime(1), True),
    ]


def test_backlog_uses_only_timestamps_and_includes_days_without_activity(run):
    def august_datetime(day, hour=0):
        return utc_datetime(day, hour, month=8)

    entries = [
        make_quarantine_entry(
            1,
            ORDERS,
            1,
            quarantined_at=august_datetime(27, 18),
            resolved_at=august_datetime(29),
        ),
        make_quarantine_entry(
            2,
            ORDERS,
            2,
            quarantined_at=august_datetime(30),
            resolved_at=august_datetime(1),
        ),
        make_quarantine_entry(
            3, ORDERS, 3, quarantined_at=august_datetime(31, 12), status="wont_fix"
        ),
        make_quarantine_entry(4, ORDERS, 4, quarantined_at=EXPORT_TIME),
    ]
    assert run(quarantine.quarantine_backlog_daily, quarantine=entries) == [
        ("orders", date(2026, 8, 27), 1, 0, 1, 6),
        ("orders", date(2026, 8, 28), 0, 0, 1, 30),
        ("orders", date(2026, 8, 29), 0, 1, 0, 0),
        ("orders", date(2026, 8, 30), 1, 1, 0, 0),
        ("orders", date(2026, 8, 31), 1, 0, 1, 12),
    ]


def test_quarantined_row_blocks_entity_only_if_it_would_be_latest_version(run):
    tied_record = record(ORDERS, 1, utc_datetime(5))
    quarantine_only_record = record(ORDERS, 2)
    bronze_rows = landed(
        tied_record,
        tied_record,
        tied_record,
        quarantine_only_record,
        quarantine_only_record,
        record(ORDERS, 3, "soon"),
    )
    entries = [
        make_quarantine_entry(n, ORDERS, n, quarantined_at=utc_datetime(n))
        for n in (1, 3, 5, 6)
    ]
    entries.append(
        make_quarantine_entry(
            4, ORDERS, 4, quarantined_at=utc_datetime(4), status="wont_fix"
        )
    )
    assert run(
        quarantine.quarantine_blocked_entities,
        bronze_orders=bronze_rows,
        quarantine=entries,
    ) == [
        ("orders", 1, "stale", 1, 1, utc_datetime(3), utc_datetime(5)),
        ("orders", 2, "absent", 2, 1, utc_datetime(4), None),
    ]


def test_error_profile_counts_entry_once_per_field_and_error_type(run):
    enum_error = {"type": "enum", "loc": ["status", "inner"]}
    entries = [
        make_quarantine_entry(
            1, ORDERS, 1, errors=[enum_error, enum_error, None], resource_pk="7"
        ),
        make_quarantine_entry(
            2,
            ORDERS,
            2,
            errors=[enum_error],
            resource_pk="7",
            status="Open",
            quarantined_at=utc_datetime(3),
        ),
        make_quarantine_entry(
            3,
            ORDERS,
            3,
            errors=[enum_error, {"type": "model_type", "loc": []}],
            quarantined_at=utc_datetime(2),
        ),
        make_quarantine_entry(4, ORDERS, 4),
    ]
    assert run(quarantine.quarantine_error_profile, quarantine=entries) == [
        ("orders", "", "", 1, 1, 1, utc_datetime(1), utc_datetime(1)),
        ("orders", "", "model_type", 1, 1, 0, utc_datetime(2), utc_datetime(2)),
        ("orders", "status", "enum", 3, 2, 1, utc_datetime(1), utc_datetime(3)),
    ]


def test_later_ingested_valid_row_supersedes_quarantine_entry_regardless_of_updated_at(
    run,
):
    bronze_rows = landed(
        record(ORDERS, 7, utc_datetime(9)),
        "{",
        "{",
        record(ORDERS, 7, utc_datetime(1)),
        record(ORDERS, 7),
        record(ORDERS, 7),
    )
    entries = [
        make_quarantine_entry(1, ORDERS, 1, resource_pk="7"),
        make_quarantine_entry(2, ORDERS, 2, resource_pk="07"),
        make_quarantine_entry(
            3,
            ORDERS,
            3,
            resource_pk="7",
            status="wont_fix",
            resolved_at=utc_datetime(2),
        ),
        make_quarantine_entry(5, ORDERS, 5, resource_pk="7"),
        make_quarantine_entry(6, ORDERS, 6),
        make_quarantine_entry(7, PRODUCTS, 1, resource_pk="7"),
    ]
    assert run(
        quarantine.quarantine_resolve, bronze_orders=bronze_rows, quarantine=entries
    ) == [
        (1, "superseded", EXPORT_TIME, True),
        (2, "open", None, False),
        (3, "wont_fix", utc_datetime(2), False),
        *((entry_id, "open", None, False) for entry_id in (5, 6, 7)),
    ]


def test_revalidation_closes_only_open_entries_with_valid_rows(run):
    bronze_rows = landed(
        record(ORDERS, 1), record(ORDERS, "x", status="lost"), "[]", record(ORDERS, 4)
    )
    entries = [
        *(make_quarantine_entry(n, ORDERS, n) for n in (1, 2, 3, 9)),
        make_quarantine_entry(4, ORDERS, 4, status="wont_fix"),
    ]
    entries.append(make_quarantine_entry(10, ORDERS, 1, bronze_table="returns"))
    assert run(
        quarantine.quarantine_revalidate, bronze_orders=bronze_rows, quarantine=entries
    ) == [
        (1, "orders", 1, 0, "revalidated", EXPORT_TIME),
        (2, "orders", 2, 2, "open", None),
        (3, "orders", 3, 1, "open", None),
        (9, "orders", 9, None, "open", None),
        (10, "returns", 1, None, "open", None),
    ]


def test_customer_base_counts_versions_valid_at_month_start(run):
    bronze_rows = make_daily_bronze_rows(
        record(CUSTOMERS, 1, utc_datetime(1, month=7)),
        record(
            CUSTOMERS, 2, utc_datetime(1, month=7) + ONE_MICROSECOND, is_active=False
        ),
        record(CUSTOMERS, 1, utc_datetime(10, month=7), country="Peru"),
        record(CUSTOMERS, 1, utc_datetime(1, month=8), country=None),
    )
    assert run(silver.customer_base_over_time, bronze_customers=bronze_rows) == [
        (date(2026, 7, 1), "Norway", 1, 1, 0),
        (date(2026, 8, 1), None, 1, 1, 1),
        (date(2026, 8, 1), "Norway", 1, 0, 0),
        (date(2026, 9, 1), None, 1, 1, 0),
        (date(2026, 9, 1), "Norway", 1, 0, 0),
    ]


def test_customer_changes_distinguish_null_from_empty_and_skip_unchanged_and_late_versions(
    run,
):
    bronze_rows = make_daily_bronze_rows(
        record(CUSTOMERS, 1, utc_datetime(1), city=None),
        record(CUSTOMERS, 1, utc_datetime(3), city=None),
        record(CUSTOMERS, 1, utc_datetime(2), city="Late"),
        record(
            CUSTOMERS,
            1,
            utc_datetime(4),
            city="",
            country="norway",
            is_active=False,
            signup_date=date(2025, 6, 2),
        ),
    )
    assert run(silver.customer_changes, bronze_customers=bronze_rows) == [
        (1, utc_datetime(4), "city", None, ""),
        (1, utc_datetime(4), "country", "Norway", "norway"),
        (1, utc_datetime(4), "is_active", "true", "false"),
        (1, utc_datetime(4), "signup_date", "2025-06-01", "2025-06-02"),
    ]


def test_revenue_comparison_zero_fills_empty_periods_and_avoids_division_by_zero(run):
    order_dates = {
        1: utc_datetime(1, month=4) - ONE_MICROSECOND,
        2: utc_datetime(2, month=4),
        3: utc_datetime(9, month=4),
        4: utc_datetime(1).replace(year=2000) - ONE_MICROSECOND,
    }
    statuses = {1: None, 2: "shipped", 3: "returned", 4: "shipped"}
    orders = landed(
        *(
            record(ORDERS, key, order_date=order_date, status=statuses[key])
            for key, order_date in order_dates.items()
        )
    )
    items = landed(
        *(
            record(ORDER_ITEMS, key, order_id=key, quantity=5 - key)
            for key in order_dates
        )
    )
    assert run(
        reports.revenue_vs_previous_period,
        bronze_orders=orders,
        bronze_order_items=items,
    ) == [
        ("day", date(2026, 3, 31), 40, None, None, None),
        ("day", date(2026, 4, 1), 0, 40, -40, -100),
        ("day", date(2026, 4, 2), 30, 0, 30, None),
        ("month", date(2026, 3, 1), 40, None, None, None),
        ("month", date(2026, 4, 1), 30, 40, -10, -25),
        ("quarter", date(2026, 1, 1), 40, None, None, None),
        ("quarter", date(2026, 4, 1), 30, 40, -10, -25),
        ("year", date(2026, 1, 1), Decimal(70), None, None, None),
    ]


def test_reliability_computes_row_counts_and_durations_from_successful_runs_only(run):
    ledger = [
        attempt(1, rows_loaded=5),
        attempt(
            2,
            rows_loaded=None,
            try_number=2,
            finished_at=utc_datetime(1, 2) - timedelta(seconds=0.5),
        ),
        attempt(
            3, rows_loaded=2, rows_rejected=1, finished_at=None, source_system="other"
        ),
        attempt(4, rows_loaded=100, status="failed", finished_at=utc_datetime(2)),
        attempt(5, status="killed", finished_at=None, started_at=utc_datetime(2)),
    ]
    assert run(health.run_reliability, run_ledger=ledger) == [
        (date(2026, 1, 1), "ingestion", "orders", 4, 3, 1, 1, 1, 7, 1, 29.75, 60),
        (date(2026, 1, 2), "ingestion", "orders", 1, 0, 0, 1, 0, 0, 0, None, None),
    ]


def test_unmatched_fact_audit_reports_all_applicable_reasons(run):
    orders = landed(
        record(ORDERS, 1, order_date=utc_datetime(5)),
        record(ORDERS, 2, order_date=utc_datetime(5) - ONE_MICROSECOND),
        record(
            ORDERS, 3, order_date=utc_datetime(1).replace(year=2100), customer_id=None
        ),
    )
    assert run(
        quality.unmatched_fact_audit,
        bronze_customers=landed(record(CUSTOMERS, 1, utc_datetime(5))),
        bronze_products=landed(record(PRODUCTS, 1)),
        bronze_orders=orders,
        bronze_order_items=landed(
            record(ORDER_ITEMS, 1), record(ORDER_ITEMS, 2, order_id=8, product_id=9)
        ),
        bronze_shipments=landed(
            record(SHIPMENTS, 1), record(SHIPMENTS, 2, order_id=None)
        ),
    ) == [
        ("order_items", 2, "no_order", 8),
        ("order_items", 2, "no_product", 9),
        ("orders", 2, "before_first_version", 1),
        ("orders", 3, "no_customer", None),
        ("orders", 3, "no_date", None),
        ("shipments", 2, "no_order", None),
    ]
