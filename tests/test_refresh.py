"""End-to-end tests of refresh cycles through the library API and the CLI."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tallyhouse import cli
from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SHIPMENTS
from tallyhouse.expectations import WAREHOUSE_TESTS
from tallyhouse.operators import parsing
from tallyhouse.operators.health import ChecksTriggeredError
from tallyhouse.plans import monitoring
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.reporting import REPORTS
from tallyhouse.plans.transform import ALL_TABLES
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    FakeShopSource,
    utc_datetime,
    record,
    rows,
    crash_before_commit,
)


def create_initial_shop(spark):
    shop = (
        FakeShopSource(spark)
        .put(CUSTOMERS, record(CUSTOMERS, 1))
        .put(PRODUCTS, record(PRODUCTS, 1))
    )
    return shop.put(ORDERS, record(ORDERS, 1, order_date=utc_datetime(2))).put(
        ORDER_ITEMS, record(ORDER_ITEMS, 1)
    )


def apply_first_week_changes(shop):
    shop.put(CUSTOMERS, record(CUSTOMERS, 1, utc_datetime(5), country="Chile"))
    shop.put(
        ORDERS,
        record(ORDERS, 2, utc_datetime(6), order_date=utc_datetime(6)),
        record(ORDERS, 1, utc_datetime(7), status="lost"),
    )
    shop.put(
        ORDER_ITEMS, record(ORDER_ITEMS, 2, utc_datetime(6), order_id=2, quantity=3)
    )
    shop.put(
        SHIPMENTS,
        record(
            SHIPMENTS,
            3,
            utc_datetime(6),
            order_id=99,
            shipped_at=utc_datetime(4),
            delivered_at=utc_datetime(6),
        ),
    )
    return shop.put(
        SHIPMENTS,
        record(SHIPMENTS, 1, utc_datetime(6)),
        record(SHIPMENTS, 2, utc_datetime(6)),
    )


def collect_warehouse_tables(warehouse):
    table_names = [*ALL_TABLES, "bronze_orders", "quarantine"]
    return {
        name: rows(warehouse.table(name)) for name in table_names if name != "dim_date"
    }


@pytest.fixture(scope="module")
def second_cycle(spark, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    shop = create_initial_shop(spark)
    refresh(spark, shop, warehouse_dir, utc_datetime(3))
    return refresh(
        spark,
        apply_first_week_changes(shop),
        warehouse_dir,
        utc_datetime(10),
        test_everything=True,
    )


def test_refresh_propagates_changes_to_reports(second_cycle):
    warehouse = second_cycle.warehouse
    revenue_df = REPORTS["revenue_by_country"](warehouse, utc_datetime(10))
    assert rows(revenue_df, "country", "revenue") == [("Chile", 30), ("Norway", 10)]
    assert rows(warehouse.table("silver_orders"), "order_id", "status") == [
        (1, "processing"),
        (2, "processing"),
    ]
    assert rows(warehouse.table("run_ledger"), "status") == [("success",)] * 20
    assert warehouse.validated() == warehouse.landed()


def test_failed_tests_and_triggered_checks_are_recorded_without_blocking_refresh(
    second_cycle,
):
    results_df = second_cycle.warehouse.table("test_results")
    assert results_df.count() == 2 * len(WAREHOUSE_TESTS)
    assert rows(results_df.filter("failures > 0")) == [
        ("fct_orders", "order_id", "unique", 1, utc_datetime(10)),
        ("fct_orders", "order_sk", "unique", 1, utc_datetime(10)),
        ("silver_shipments", "order_id", "relationships", 1, utc_datetime(10)),
    ]
    triggered_df = second_cycle.warehouse.table("check_results").filter("triggered")
    assert rows(triggered_df, "name", "resource") == [
        ("rejection_rate_percentage", "orders")
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_returns_rows_from_warehouse(second_cycle, name):
    assert rows(REPORTS[name](second_cycle.warehouse, utc_datetime(10)))


def test_no_table_references_superseded_paths(second_cycle):
    warehouse = second_cycle.warehouse
    active_files = [
        file for name in ALL_TABLES for file in warehouse.table(name).inputFiles()
    ]
    superseded_paths = warehouse.superseded_paths()
    assert any("/gold/fct_orders/" in path for path in superseded_paths)
    assert not any(path in file for path in superseded_paths for file in active_files)


def test_refresh_recovers_from_crash_at_each_stage_and_is_idempotent(
    spark, tmp_path, second_cycle
):
    warehouse_dir = str(tmp_path)
    shop = create_initial_shop(spark)
    orders_before = rows(
        refresh(spark, shop, warehouse_dir, utc_datetime(3)).warehouse.table(
            "fct_orders"
        )
    )
    apply_first_week_changes(shop)
    for table in (
        "bronze/orders",
        "meta/checkpoints",
        "meta/quarantine",
        "silver/orders",
        "gold/fct_orders",
    ):
        with crash_before_commit(table):
            refresh(spark, shop, warehouse_dir, utc_datetime(10))
        assert (
            rows(Warehouse(spark, warehouse_dir).table("fct_orders")) == orders_before
        )
    warehouse = refresh(spark, shop, warehouse_dir, utc_datetime(10)).warehouse
    assert collect_warehouse_tables(warehouse) == collect_warehouse_tables(
        second_cycle.warehouse
    )

    version_before = warehouse.gold("fct_orders").version()
    warehouse.ledger.compact(beyond_hours=-1)
    assert collect_warehouse_tables(
        refresh(spark, shop, warehouse_dir, utc_datetime(10)).warehouse
    ) == collect_warehouse_tables(second_cycle.warehouse)
    assert warehouse.gold("fct_orders").version() == version_before


def test_initial_load_parses_each_log_once_and_leaves_no_scratch_table_dependency(
    spark, warehouse
):
    shop = (
        create_initial_shop(spark)
        .put(CUSTOMERS, record(CUSTOMERS, 2, email=None))
        .put(ORDERS, record(ORDERS, None))
    )
    shop.tables[ORDER_ITEMS][2] = record(ORDER_ITEMS, 1, utc_datetime(2), quantity=5)
    with patch.object(parsing, "with_body", side_effect=parsing.with_body) as parse_spy:
        cycle = refresh(spark, shop, warehouse.folder.uri, utc_datetime(3))
    files_per_call = [
        " ".join(call.args[0].inputFiles()) for call in parse_spy.call_args_list
    ]
    log_names = ("products", "orders", "order_items")
    assert [
        sum(f"/bronze/{name}/" in files for files in files_per_call)
        for name in log_names
    ] == [1, 1, 1]

    counts = [
        (validation.rows_inspected, validation.rows_rejected)
        for _, validation in cycle.ingested.values()
    ]
    assert counts == [(2, 1), (1, 0), (2, 1), (2, 0), (0, 0)]
    assert rows(
        cycle.warehouse.table("fct_order_items"), "order_item_id", "quantity"
    ) == [(1, 5)]
    for customers_df in (
        spark.table("silver_customers"),
        cycle.warehouse.table("silver_customers"),
    ):
        assert rows(customers_df, "customer_id") == [(1,)]


def test_incremental_refresh_tests_gold_in_full_and_skips_earlier_bronze_files(
    spark, warehouse
):
    shop = create_initial_shop(spark)
    refresh(spark, shop, warehouse.folder.uri, utc_datetime(3))
    earlier_bronze_files = {
        file
        for bronze_df in warehouse.logs().values()
        for file in bronze_df.inputFiles()
    }
    with patch.object(
        monitoring, "run_tests", wraps=monitoring.run_tests
    ) as run_tests_spy:
        results_df = refresh(
            spark,
            apply_first_week_changes(shop),
            warehouse.folder.uri,
            utc_datetime(10),
        ).transformed.test_results

    tables, tests = run_tests_spy.call_args.args
    assert not earlier_bronze_files & {
        file for table in tables.values() for file in table.inputFiles()
    }
    assert [
        tables[name].count()
        for name in ("bronze_orders", "silver_order_items", "fct_order_items")
    ] == [2, 1, 2]
    assert {
        test
        for test in WAREHOUSE_TESTS
        if test.table.startswith(("dim", "fct", "bronze"))
    } <= set(tests)
    assert rows(results_df.filter("failures > 0"), "column_name") == [
        ("order_id",),
        ("order_sk",),
    ]


def test_triggered_check_blocks_transforms_with_stop_on_alert(spark, warehouse):
    with pytest.raises(
        ChecksTriggeredError, match="rejection_rate_percentage for orders"
    ):
        refresh(
            spark,
            apply_first_week_changes(create_initial_shop(spark)),
            warehouse.folder.uri,
            utc_datetime(10),
            stop_on_alert=True,
        )
    assert (
        warehouse.table("quarantine").count(),
        warehouse.table("silver_orders").count(),
    ) == (1, 0)


def test_cli_runs_jobs_and_returns_expected_exit_codes(
    spark, odd_export, tmp_path, capsys
):
    def run_cli(command, *args):
        return cli.main(
            [command, str(tmp_path / "warehouse"), *args, "--as-of", "2026-11-01"]
        )

    assert run_cli("adopt", odd_export) == 0
    with pytest.raises(FileExistsError):
        run_cli("adopt", odd_export)
    assert run_cli("ingest", "orders", "--source", odd_export) == cli.EXIT_CHECK_FAILED
    assert "rejection_rate_percentage for orders" in capsys.readouterr().err
    assert run_cli("transform", "orders") == 0
    blocked_output = capsys.readouterr().out
    assert run_cli("transform", "orders", "--ignore-checks") == 0
    assert blocked_output == "orders: held until its sources are healthy\n"
    assert " 0 inserted" not in capsys.readouterr().out.splitlines()[0]
    assert [
        run_cli("rebuild", "fct_orders", *flag) for flag in ([], ["--fail-on-tests"])
    ] == [0, cli.EXIT_TEST_FAILED]
    assert run_cli("rebuild", "dim_date", "--fail-on-tests") == 0
    assert (
        run_cli("publish", "--silver-schema", "cli_silver", "--gold-schema", "cli_gold")
        == 0
    )
    assert spark.newSession().table("cli_gold.fct_orders").count() > 0
    assert run_cli("check") == cli.EXIT_CHECK_FAILED
    assert run_cli("check", "--open-hours", "100000") == 0
    assert (
        run_cli("report", "pending_orders", "--output", str(tmp_path / "pending")) == 0
    )
    assert spark.read.parquet(str(tmp_path / "pending")).first().order_count > 0
    assert [
        run_cli("catch-up", "products"),
        run_cli("triage"),
        run_cli("release", "products"),
    ] == [0] * 3
    assert [run_cli("full-refresh"), run_cli("compact")] == [0] * 2
    assert "/meta/quarantine/" in capsys.readouterr().out
