"""The star schema: three dimension tables and two fact tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import create_literal_df, alias_exprs
from tallyhouse.functions.keys import (
    CALENDAR_FIRST_DAY,
    CALENDAR_LAST_DAY,
    UNKNOWN_ID,
    UNKNOWN_KEY,
    UNKNOWN_TEXT,
    date_key,
    format_key_timestamp,
    surrogate_key,
)
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP
from tallyhouse.operators.point_in_time import join_as_of
from tallyhouse.operators.skew import join_children, join_parent
from tallyhouse.scratch import stage

# Surrogate key of the customer version starting at valid_from, or of the unknown member if no version matches.
_VERSION_KEY = surrogate_key("customer_id", format_key_timestamp("valid_from"))
_CUSTOMER_KEY = f"IF(valid_from IS NULL, {literal(UNKNOWN_KEY)}, {_VERSION_KEY})"


def dim_customer(history: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per version, plus the unknown member for orders with no matching version."""
    versions = history.selectExpr(
        f"{_CUSTOMER_KEY} AS customer_sk",
        "customer_id",
        "email",
        "first_name",
        "last_name",
        "country",
        "city",
        "is_active",
        "signup_date",
        "valid_to IS NULL AS is_current",
        "valid_from",
        f"coalesce(valid_to, {literal(MAX_TIMESTAMP)}) AS valid_to",
    )
    return _with_member(
        versions,
        customer_sk=UNKNOWN_KEY,
        customer_id=UNKNOWN_ID,
        email=UNKNOWN_TEXT,
        first_name=UNKNOWN_TEXT,
        last_name=UNKNOWN_TEXT,
        country=UNKNOWN_TEXT,
        city=None,
        is_active=False,
        signup_date=MIN_TIMESTAMP.date(),
        is_current=True,
        valid_from=MIN_TIMESTAMP,
        valid_to=MAX_TIMESTAMP,
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product with its current attributes, plus the unknown member."""
    members = products.selectExpr(
        f"{surrogate_key('product_id')} AS product_sk",
        "product_id",
        "sku",
        "product_name",
        "category",
        "price",
    )
    return _with_member(
        members,
        product_sk=UNKNOWN_KEY,
        product_id=UNKNOWN_ID,
        sku=UNKNOWN_TEXT,
        product_name=UNKNOWN_TEXT,
        category=UNKNOWN_TEXT,
        price=Decimal("0.00"),
    )


def dim_date(spark: SparkSession) -> DataFrame:
    """Build the date dimension: one row per calendar day, with weekdays numbered 1 (Monday) to 7 (Sunday)."""
    days = spark.range(
        (CALENDAR_LAST_DAY - CALENDAR_FIRST_DAY).days + 1, numPartitions=1
    )
    return days.selectExpr(
        f"date_add({literal(CALENDAR_FIRST_DAY)}, CAST(id AS INT)) AS full_date"
    ).selectExpr(
        "full_date",
        f"{date_key('full_date')} AS date_sk",
        "day(full_date) AS day_of_month",
        "weekday(full_date) + 1 AS day_of_week",
        "month(full_date) AS month_number",
        "quarter(full_date) AS calendar_quarter",
        "year(full_date) AS calendar_year",
        "weekday(full_date) >= 5 AS is_weekend",
    )


def orders_with_shipments(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return rows at the order fact grain: one per order and shipment, or one for an order with no shipments.

    Orders with multiple shipments intentionally produce multiple rows, which the uniqueness tests report.
    """
    return join_children(
        orders, shipments, "order_id", stored=_has_customer_version(orders)
    )


def items_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return rows at the item fact grain: one per item with a matching order."""
    return join_parent(items, orders, "order_id", "inner")


def prepare_fact_orders(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Stage the order columns the fact tables need, with the ``valid_from`` of the matching customer version.

    Both fact tables accept the result in place of the orders, which avoids repeating the version lookup.
    """
    projected_orders = orders.select(
        "order_id",
        "customer_id",
        "status",
        "payment_method",
        "order_date",
        "updated_at",
    )
    return stage(_with_version_start(projected_orders, history).drop("version")).rows


def fct_orders(
    orders: DataFrame, shipments: DataFrame, history: DataFrame
) -> DataFrame:
    """Return :func:`orders_with_shipments` with foreign keys to the customer version at order time and three dates."""
    return _with_version_start(
        orders_with_shipments(orders, shipments), history
    ).selectExpr(
        f"{surrogate_key('order_id')} AS order_sk",
        "order_id",
        f"{_CUSTOMER_KEY} AS customer_sk",
        "status",
        "payment_method",
        "order_date",
        f"{date_key('order_date')} AS order_date_sk",
        "carrier",
        "shipped_at",
        f"{date_key('shipped_at')} AS shipped_at_sk",
        "delivered_at",
        f"{date_key('delivered_at')} AS delivered_at_sk",
        "updated_at",
    )


def fct_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    """Return :func:`items_with_orders` with foreign keys to the product, order date and customer version at order time."""
    # Hash the customer key last: shuffling its two source columns takes half as many bytes as shuffling the hash.
    order_keys = _with_version_start(orders, history).selectExpr(
        "order_id",
        "customer_id",
        "valid_from",
        f"{date_key('order_date')} AS order_date_sk",
    )
    product_lookup = products.selectExpr("product_id", "true AS _is_listed")
    return join_parent(
        items_with_orders(items, order_keys), product_lookup, "product_id"
    ).selectExpr(
        f"{surrogate_key('order_item_id')} AS order_item_sk",
        "order_item_id",
        "order_id",
        f"{_CUSTOMER_KEY} AS customer_sk",
        f"IF(_is_listed, {surrogate_key('product_id')}, {literal(UNKNOWN_KEY)}) AS product_sk",
        "quantity",
        "unit_price",
        "order_date_sk",
    )


MODELS: Mapping[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "dim_customer": (dim_customer, ("customers_snapshot",)),
    "dim_product": (dim_product, ("silver_products",)),
    "dim_date": (dim_date, ()),
    "fct_orders": (
        fct_orders,
        ("silver_orders", "silver_shipments", "customers_snapshot"),
    ),
    "fct_order_items": (
        fct_order_items,
        (
            "silver_order_items",
            "silver_orders",
            "silver_products",
            "customers_snapshot",
        ),
    ),
}
"""Maps each gold table to its model function and silver input tables."""


def build(
    spark: SparkSession, name: str, silver: Callable[[str], DataFrame]
) -> DataFrame:
    """Build the named gold table, using ``silver`` to load its input tables by name."""
    model, inputs = MODELS[name]
    return model(*map(silver, inputs)) if inputs else model(spark)


def order_totals(order_facts: DataFrame, item_facts: DataFrame) -> DataFrame:
    """Return one row per order, with its row count in each fact table and its total item amount."""
    orders = order_facts.groupBy("order_id").agg(
        *alias_exprs(
            _order="first(struct(customer_sk, status, order_date_sk, updated_at))",
            fact_rows="count(*)",
        )
    )
    items = item_facts.groupBy("order_id").agg(
        *alias_exprs(
            item_rows="count(*)",
            unknown_products=f"count_if(product_sk = {literal(UNKNOWN_KEY)})",
            amount="sum(quantity * unit_price)",
        )
    )
    return orders.join(items, "order_id", "left").selectExpr(
        "order_id",
        "_order.*",
        "fact_rows",
        "coalesce(item_rows, 0) AS item_rows",
        "coalesce(unknown_products, 0) AS unknown_products",
        "CAST(coalesce(amount, 0) AS DECIMAL(38, 2)) AS amount",
    )


def _has_customer_version(orders: DataFrame) -> bool:
    return "valid_from" in orders.columns


def _with_version_start(orders: DataFrame, history: DataFrame) -> DataFrame:
    if _has_customer_version(orders):
        return orders
    versions = history.selectExpr("customer_id", "valid_from", "valid_to")
    return join_as_of(orders, versions, "customer_id", "order_date").selectExpr(
        "*", "version.valid_from"
    )


def _with_member(dimension: DataFrame, **member: Any) -> DataFrame:
    row = [member[column] for column in dimension.columns]
    return dimension.unionByName(
        create_literal_df(dimension.sparkSession, [row], dimension.schema)
    )
