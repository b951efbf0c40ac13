"""Cross-check every built-in query against its reference SQL run in DuckDB."""

from __future__ import annotations

from inspect import getmembers, isfunction

import pytest

from tallyhouse.operators import point_in_time, skew
from tallyhouse.queries import (
    gold,
    health,
    ingestion,
    operations,
    quality,
    quarantine,
    reports,
    silver,
    streams,
    validation,
)
from tallyhouse.queries.cross_checks import cross_check_names, cross_check_sql
from tallyhouse.session import map_concurrently
from tests.support import assert_same_table, run_in_duckdb

QUERIES = {
    name: function
    for module in (
        ingestion,
        validation,
        quarantine,
        silver,
        gold,
        quality,
        health,
        reports,
        streams,
        operations,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and name in cross_check_names()
}
ORDERED_BY_KEY = [
    "bronze_arrival_audit",
    "category_performance",
    "check_history",
    "customer_history_rebuild",
    "customers_snapshot",
    "ingestion_batch_stats",
    "revenue_by_country",
]
EMPTY_INPUT_QUERIES = [
    "bronze_validation",
    "check_summary",
    "dq_fact_grain",
    "dq_not_null",
    "global_checks_daily",
    "pending_orders",
    "quarantine_release",
    "ready_gate",
    "silver_full_refresh",
    "stream_daily_revenue",
    "stream_source_checks",
    "transform_dimensions",
    "validation_catch_up",
    "warehouse_refresh",
]


def check(spark, export_dir, query_name):
    assert_same_table(
        QUERIES[query_name](spark, export_dir),
        run_in_duckdb(export_dir, cross_check_sql(query_name)),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_shop_and_edge_case_data(
    spark, shop_export, odd_export, name
):
    map_concurrently(
        spark,
        [shop_export, odd_export],
        lambda export_dir: check(spark, export_dir, name),
    )


@pytest.mark.parametrize("name", ORDERED_BY_KEY)
def test_query_matches_sql_with_hot_keys(spark, odd_export, monkeypatch, name):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(point_in_time, "FEW_VERSIONS", 1)
    check(spark, odd_export, name)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_matches_sql_on_empty_input(spark, empty_export, name):
    check(spark, empty_export, name)
