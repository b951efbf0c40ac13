"""Reports for operations, finance and customer support. Each report parses only the fields it needs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SHIPMENTS
from tallyhouse.operators import forecasts, fulfilment, sales
from tallyhouse.sources.export import Export

_AMOUNT_COLUMNS = ("order_id", "quantity", "unit_price")
_TRANSIT_COLUMNS = ("carrier", "shipped_at", "delivered_at")


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders placed on each day."""
    return fulfilment.orders_per_day(
        Export(spark, data_dir).current(ORDERS, "order_date")
    )


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many orders are currently pending, and since when."""
    return fulfilment.pending_orders(
        Export(spark, data_dir).current(ORDERS, "status", "order_date")
    )


def delayed_shipments(
    spark: SparkSession, data_dir: str, limit: timedelta = fulfilment.DELIVERY_LIMIT
) -> DataFrame:
    """Report delayed shipments per carrier, whether delivered or still in transit."""
    export = Export(spark, data_dir)
    return fulfilment.delayed_shipments(
        export.current(SHIPMENTS, *_TRANSIT_COLUMNS), export.times.warehouse_time, limit
    )


def order_status_lookup(
    spark: SparkSession,
    data_dir: str,
    order_ids: fulfilment.Ids | None = None,
    customer_ids: fulfilment.Ids | None = None,
) -> DataFrame:
    """Return each order's status, shipments and last update, optionally filtered by order or customer ID."""
    export = Export(spark, data_dir)
    return fulfilment.order_status(
        export.current(ORDERS, "customer_id", "status", "order_date"),
        export.current(SHIPMENTS, "order_id", *_TRANSIT_COLUMNS),
        export.current(CUSTOMERS, "email"),
        order_ids,
        customer_ids,
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and orders by day."""
    export = Export(spark, data_dir)
    orders = export.current(ORDERS, "status", "order_date")
    items = export.current(ORDER_ITEMS, *_AMOUNT_COLUMNS)
    return sales.daily_revenue(orders, items).drop("sold_items")


def revenue_vs_previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue for each day, month, quarter and year with the previous period."""
    return sales.revenue_by_period(daily_revenue(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue, using the customer's country at order time."""
    export = Export(spark, data_dir)
    return sales.revenue_by_country(
        export.current(ORDERS, "customer_id", "status", "order_date"),
        export.current(ORDER_ITEMS, *_AMOUNT_COLUMNS),
        export.customer_history("country"),
    )


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top products by revenue."""
    return sales.top_products(
        *_load_product_sales_inputs(Export(spark, data_dir)), count
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by revenue, including unit and order counts."""
    return sales.category_performance(
        *_load_product_sales_inputs(Export(spark, data_dir))
    )


def monthly_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct buyer counts for each month and its trailing twelve months."""
    return sales.monthly_buyers(
        Export(spark, data_dir).current(ORDERS, "customer_id", "order_date")
    )


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery time percentiles per carrier, for tuning the delay threshold."""
    return fulfilment.delivery_percentiles(
        Export(spark, data_dir).current(SHIPMENTS, *_TRANSIT_COLUMNS)
    )


def delivery_time_model(
    spark: SparkSession, data_dir: str, trained_before: datetime | None = None
) -> DataFrame:
    """Predict transit times for newer shipments, training on the validated part of the log by default."""
    export = Export(spark, data_dir)
    shipments = export.current(SHIPMENTS, *_TRANSIT_COLUMNS)
    return forecasts.predict_transit_days(
        shipments, trained_before or export.times.validated_before
    )


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 5, 1),
    last_trained_day: date = date(2026, 5, 31),
    last_day: date = date(2026, 8, 31),
) -> DataFrame:
    """Forecast daily order volume from its seasonality, to distinguish expected peaks from anomalies."""
    orders = Export(spark, data_dir).current(ORDERS, "order_date")
    return forecasts.forecast_daily_orders(
        orders, first_day, last_trained_day, last_day
    )


def _load_product_sales_inputs(
    export: Export,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        export.current(ORDERS, "status"),
        export.current(ORDER_ITEMS, "product_id", *_AMOUNT_COLUMNS),
        export.current(PRODUCTS, "product_name", "category"),
    )
