"""Registry of reports that run against a warehouse's stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.entities import CUSTOMER_ATTRIBUTES, CUSTOMERS
from tallyhouse.operators import audits, fulfilment, history, ledger, quarantine, sales
from tallyhouse.sources.warehouse import Warehouse

Report = Callable[[Warehouse, datetime], DataFrame]

_SALES_TABLES = ("silver_orders", "silver_order_items")


def _make_table_report(report: Callable[..., DataFrame], *tables: str) -> Report:
    return lambda warehouse, as_of: report(*map(warehouse.table, tables))


def _make_log_report(report: Callable[..., DataFrame]) -> Report:
    return lambda warehouse, as_of: report(warehouse.logs())


def _delayed_shipments(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    return fulfilment.delayed_shipments(warehouse.table("silver_shipments"), as_of)


def _revenue_by_period(orders: DataFrame, items: DataFrame) -> DataFrame:
    return sales.revenue_by_period(sales.daily_revenue(orders, items))


def _customer_changes(versions: DataFrame) -> DataFrame:
    return history.attribute_changes(versions, CUSTOMERS.key, CUSTOMER_ATTRIBUTES)


REPORTS: Mapping[str, Report] = {
    "orders_per_day": _make_table_report(fulfilment.orders_per_day, "silver_orders"),
    "pending_orders": _make_table_report(fulfilment.pending_orders, "silver_orders"),
    "delayed_shipments": _delayed_shipments,
    "delivery_time_percentiles": _make_table_report(
        fulfilment.delivery_percentiles, "silver_shipments"
    ),
    "order_status_lookup": _make_table_report(
        fulfilment.order_status, "silver_orders", "silver_shipments", "silver_customers"
    ),
    "daily_revenue": _make_table_report(sales.daily_revenue, *_SALES_TABLES),
    "revenue_vs_previous_period": _make_table_report(
        _revenue_by_period, *_SALES_TABLES
    ),
    "revenue_by_country": _make_table_report(
        sales.revenue_by_country, *_SALES_TABLES, "customers_snapshot"
    ),
    "top_products": _make_table_report(
        sales.top_products, *_SALES_TABLES, "silver_products"
    ),
    "category_performance": _make_table_report(
        sales.category_performance, *_SALES_TABLES, "silver_products"
    ),
    "monthly_distinct_buyers": _make_table_report(
        sales.monthly_buyers, "silver_orders"
    ),
    "customer_changes": _make_table_report(_customer_changes, "customers_snapshot"),
    "unmatched_fact_audit": _make_table_report(
        audits.unmatched_rows,
        *_SALES_TABLES,
        "silver_shipments",
        "silver_products",
        "customers_snapshot",
    ),
    "quarantine_error_profile": _make_table_report(
        quarantine.error_profile, "quarantine"
    ),
    "run_reliability": _make_table_report(ledger.daily_reliability, "run_ledger"),
    "bronze_arrival_audit": _make_log_report(audits.daily_arrivals),
    "bronze_schema_drift": _make_log_report(audits.schema_drift),
    "landing_lag_percentiles": _make_log_report(audits.landing_lag),
}
