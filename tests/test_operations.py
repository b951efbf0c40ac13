"""Tests for the pre-transform health gate, publishing, selective rebuilds, and releasing quarantined rows."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tallyhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from tallyhouse.plans.gate import evaluate_health_gate
from tallyhouse.plans.rebuild import rebuild_tables
from tallyhouse.plans.release import release_revalidated
from tallyhouse.plans.transform import ALL_TABLES, transform
from tallyhouse.queries import operations
from tallyhouse.queries.cross_checks import cross_check_sql
from tallyhouse.schemas import INGESTION
from tallyhouse.sources.catalog import PUBLISHED_TABLES, Schemas, publish_to
from tallyhouse.sources.export import Export
from tallyhouse.sources.warehouse import Warehouse
from tests.odd_export import write_export
from tests.support import (
    FakeShopSource,
    utc_datetime,
    make_quarantine_entry,
    get_executed_plan,
    landed,
    record,
    rows,
    run_in_duckdb,
    crash_before_commit,
)

NOW = utc_datetime(25)


@pytest.mark.parametrize(
    ("unhealthy", "held"),
    [
        ([], ()),
        ([ORDERS], ("orders",)),
        ([ORDER_ITEMS, CUSTOMERS], ("orders",)),
        ([CUSTOMERS, PRODUCTS], ("dimensions",)),
        (ENTITIES, ("dimensions", "orders", "shipments")),
    ],
)
def test_health_gate_requires_both_order_sources_and_either_dimension_source(
    warehouse, unhealthy, held
):
    for entity in ENTITIES:
        warehouse.signal(entity, entity not in unhealthy, cursor=0)
    assert evaluate_health_gate(warehouse).held == held


def test_new_session_reads_last_committed_build_from_catalog(spark, tmp_path):
    def ingest_and_transform(*orders):
        warehouse.bronze(ORDERS).land(
            FakeShopSource(spark).put(ORDERS, *orders).changes(ORDERS), NOW
        )
        transform(
            warehouse,
            NOW,
            ["silver_orders", "fct_orders"],
            horizon=warehouse.landed(),
            tested=(),
        )

    def read_published(name):
        return rows(spark.newSession().table(name), "order_id", "status")

    warehouse = Warehouse(spark, str(tmp_path / "it's a shop, 100%"))
    ingest_and_transform(record(ORDERS, 1), record(ORDERS, 2**30))
    publish_to(warehouse, Schemas("shop_silver", "shop_gold"))
    with crash_before_commit("gold/fct_orders"):
        ingest_and_transform(record(ORDERS, 1, utc_datetime(2), status="shipped"))
    assert read_published("shop_gold.fct_orders") == [
        (1, "processing"),
        (2**30, "processing"),
    ]

    ingest_and_transform()
    for name in ("shop_gold.fct_orders", "shop_silver.orders"):
        assert read_published(name) == [(1, "shipped"), (2**30, "processing")]


@pytest.mark.parametrize("fixture", ["odd_export", "empty_export"])
def test_published_table_profiles_match_duckdb(spark, request, fixture):
    export = request.getfixturevalue(fixture)
    expected = []
    for name, labels in PUBLISHED_TABLES.items():
        table = run_in_duckdb(export, cross_check_sql(name))
        expected += [
            (*labels, column, table.num_rows, table[column].null_count)
            for column in table.column_names
        ]
    profile_df = operations.warehouse_publish(spark, export)
    assert rows(profile_df.drop("data_type")) == sorted(expected)


def test_rebuild_updates_only_selected_tables_and_rejects_unknown_tables(
    spark, warehouse, odd_export
):
    Export(spark, odd_export).hand_over(warehouse)
    transform(warehouse, NOW, tested=())
    history = rows(warehouse.history.read())
    versions_before = {name: warehouse.stored(name).version() for name in ALL_TABLES}
    with pytest.raises(ValueError, match="silver_returns"):
        rebuild_tables(warehouse, ["silver_shipments", "silver_returns"], NOW)

    selected = {"silver_orders", "customers_snapshot", "dim_product"}
    results_df = rebuild_tables(warehouse, selected, NOW)
    assert {
        name
        for name in ALL_TABLES
        if warehouse.stored(name).version() != versions_before[name]
    } == selected
    assert rows(results_df.select("table_name").distinct()) == [
        ("dim_product",),
        ("silver_orders",),
    ]
    assert rows(warehouse.history.read()) == history


@pytest.mark.parametrize(("year", "failed"), [(2026, 0), (1999, 1)])
def test_rebuild_reports_dropped_rows_and_failed_tests(spark, tmp_path, year, failed):
    valid_order = record(ORDERS, 1, order_date=utc_datetime(1).replace(year=year))
    export = write_export(
        tmp_path,
        bronze_orders=landed(
            valid_order,
            record(ORDERS, 1, utc_datetime(2), status="lost"),
            record(ORDERS, 2, status="lost"),
        ),
        bronze_order_items=landed(record(ORDER_ITEMS, 1, order_id=2)),
        bronze_products=landed(record(PRODUCTS, 1, price="-1")),
    )
    assert rows(operations.warehouse_rebuild_selected(spark, export)) == [
        ("dim_customer", False, 1, 1, 0, None, failed),
        ("dim_product", False, 2, 2, 0, None, failed),
        ("fct_order_items", True, 1, 0, 1, 0, failed),
        ("fct_orders", True, 2, 1, 2, failed, failed),
        ("silver_order_items", True, 1, 1, 0, 0, failed),
        ("silver_orders", True, 2, 1, 2, 0, failed),
        ("silver_products", False, 1, 1, 0, None, failed),
        ("silver_shipments", False, 0, 0, 0, None, failed),
    ]


def test_silver_rebuild_needs_no_extra_pass_to_count_bronze_rows(
    spark, warehouse, tmp_path
):
    bronze_rows = landed(*(record(ORDERS, key) for key in (1, 1, 2, None)))
    Export(
        spark, write_export(tmp_path / "export", bronze_orders=bronze_rows)
    ).hand_over(warehouse)
    with patch("tallyhouse.plans.rebuild.run_declared_tests"):
        with patch.object(
            type(spark.range(0)),
            "collect",
            side_effect=AssertionError("a pass besides the write"),
        ):
            rebuild_tables(warehouse, ["silver_orders"], NOW)
    assert rows(
        warehouse.table("silver_orders"), "order_id", "bronze_ingestion_id"
    ) == [(1, 2), (2, 3)]


def test_rebuild_counts_unselected_table_without_reading_columns(spark, tmp_path):
    export = write_export(
        tmp_path,
        bronze_products=landed(record(PRODUCTS, 1), record(PRODUCTS, 2, sku=None)),
    )
    report_df = operations.warehouse_rebuild_selected(
        spark, export, ["silver_products"]
    )
    [scan] = [
        line
        for line in get_executed_plan(report_df).splitlines()
        if "/gold/dim_product/" in line
    ]
    assert "ReadSchema: struct<>" in scan
    counts = rows(
        report_df.filter("table_name LIKE '%product%'"),
        "rebuilt",
        "rows_before",
        "rows_after",
        "rows_dropped",
    )
    assert counts == [(False, 3, 3, 0), (True, 2, 1, 1)]


def test_release_reingests_each_latest_record_once_after_crash(
    spark, warehouse, tmp_path
):
    bronze_rows = landed(
        record(ORDERS, 1, utc_datetime(2)),
        record(ORDERS, 1, utc_datetime(2), status="shipped"),
        record(ORDERS, 2, utc_datetime(4)),
        record(ORDERS, 2, utc_datetime(3)),
        record(ORDERS, 3, utc_datetime(5), status="lost"),
        record(ORDERS, 4, utc_datetime(5)),
    )
    entries = [
        *(
            make_quarantine_entry(n, ORDERS, n, status="revalidated")
            for n in (2, 3, 4, 5)
        ),
        make_quarantine_entry(6, ORDERS, 6),
    ]
    Export(
        spark,
        write_export(
            tmp_path / "export", bronze_orders=bronze_rows, quarantine=entries
        ),
    ).hand_over(warehouse)
    watermark = warehouse.checkpoints.get(INGESTION, "orders")
    with crash_before_commit("silver/orders", 2):
        release_revalidated(warehouse, ORDERS, NOW)

    outcomes_df = release_revalidated(warehouse, ORDERS, NOW)
    assert rows(outcomes_df, "ingestion_id", "silver_updated_at") == [
        (2, utc_datetime(2)),
        (3, utc_datetime(4)),
        (4, utc_datetime(4)),
        (5, None),
    ]
    assert rows(warehouse.bronze(ORDERS).read(after=6), "payload") == [
        (bronze_rows[1]["payload"],),
        (bronze_rows[2]["payload"],),
    ]
    assert rows(warehouse.silver(ORDERS).read(), "order_id", "status") == [
        (1, "shipped"),
        (2, "processing"),
    ]
    assert warehouse.checkpoints.get(INGESTION, "orders") == watermark
