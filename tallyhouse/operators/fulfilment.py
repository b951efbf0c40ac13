"""Order and shipment reports over silver tables, for operations and customer support."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tallyhouse.frames import alias_exprs, union_all
from tallyhouse.functions.sql import is_in, literal, percentiles
from tallyhouse.functions.times import HOUR, MICROSECOND, elapsed, micros_between
from tallyhouse.operators.skew import join_children, join_parent
from tallyhouse.scratch import StagedData, stage

DELIVERY_LIMIT = timedelta(days=7)
_MAX_IN_LIST_IDS = 1000

Ids = DataFrame | Iterable[int]
"""A small iterable of integer ids, or a single-column DataFrame with any number of ids."""


def orders_per_day(orders: DataFrame) -> DataFrame:
    """Count the orders placed on each day, regardless of status."""
    return orders.groupBy(*alias_exprs(order_day="to_date(order_date)")).agg(
        *alias_exprs(order_count="count(*)")
    )


def pending_orders(orders: DataFrame) -> DataFrame:
    """Return one row with the pending order count, the total order count and the oldest pending order's date."""
    return orders.selectExpr(
        "count_if(status = 'processing') AS pending_count",
        "count(*) AS order_count",
        "min(IF(status = 'processing', order_date, NULL)) AS oldest_order_date",
    )


def delayed_shipments(
    shipments: DataFrame, as_of: datetime, limit: timedelta = DELIVERY_LIMIT
) -> DataFrame:
    """Count each carrier's shipments whose transit time exceeds ``limit``, including those still in transit."""
    transit_micros = micros_between(
        "shipped_at", f"coalesce(delivered_at, {literal(as_of)})"
    )
    is_delayed = f"{transit_micros} > {limit // MICROSECOND}"
    return shipments.groupBy("carrier").agg(
        *alias_exprs(
            shipments="count(*)",
            delayed=f"count_if({is_delayed})",
            delayed_undelivered=f"count_if({is_delayed} AND delivered_at IS NULL)",
        )
    )


def delivery_percentiles(shipments: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the hours from shipping to delivery for each carrier."""
    return (
        shipments.filter("delivered_at >= shipped_at")
        .selectExpr(
            "carrier", f"{elapsed('shipped_at', 'delivered_at', HOUR)} AS hours"
        )
        .groupBy("carrier")
        .agg(*alias_exprs(shipments="count(*)", **percentiles("hours", 50, 90, 99)))
    )


def order_tracking(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return one row per order with its status and shipment progress."""
    shipment_progress = shipments.groupBy("order_id").agg(
        *alias_exprs(
            shipments="count(*)",
            shipped="count(shipped_at)",
            delivered="count(delivered_at)",
            last_delivered_at="max(delivered_at)",
            shipments_updated_at="max(updated_at)",
        )
    )
    return orders.join(shipment_progress, "order_id", "left").selectExpr(
        "order_id",
        "status",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("shipments", "shipped", "delivered")
        ),
        "last_delivered_at",
        "greatest(updated_at, shipments_updated_at) AS last_updated_at",
    )


def order_status(
    orders: DataFrame,
    shipments: DataFrame,
    customers: DataFrame,
    order_ids: Ids | None = None,
    customer_ids: Ids | None = None,
) -> DataFrame:
    """Return one row per order and shipment, with the customer's current email.

    An order with no shipments gets a single row. If ids are given, only orders matching ``order_ids`` or
    ``customer_ids`` are returned, and only their shipments and customers are read.
    """
    if order_ids is not None or customer_ids is not None:
        orders = _lookup_orders(orders, order_id=order_ids, customer_id=customer_ids)
        matched_keys = stage(orders.select("order_id", "customer_id"))
        shipments = _filter_by_ids(
            shipments, "order_id", _collect_ids_if_small(matched_keys, "order_id")
        )
        customers = _filter_by_ids(
            customers, "customer_id", _collect_ids_if_small(matched_keys, "customer_id")
        )
    orders = orders.selectExpr(
        "order_id",
        "customer_id",
        "status",
        "order_date",
        "updated_at AS order_updated_at",
    )
    shipped_counts = shipments.groupBy("order_id").agg(
        *alias_exprs(shipped="count(shipped_at)")
    )
    orders = orders.join(shipped_counts, "order_id", "left")
    order_shipments = join_children(orders, shipments, "order_id")
    return join_parent(
        order_shipments, customers.selectExpr("customer_id", "email"), "customer_id"
    ).selectExpr(
        "order_id",
        "shipment_id",
        "customer_id",
        "email",
        "status",
        "order_date",
        "coalesce(shipped > 0, false) AS has_shipped",
        "carrier",
        "shipped_at",
        "delivered_at",
        "order_updated_at",
    )


def _lookup_orders(orders: DataFrame, **ids_by_column: Ids | None) -> DataFrame:
    matches = [
        _filter_by_ids(orders, column, ids)
        for column, ids in ids_by_column.items()
        if ids is not None
    ]
    return union_all(matches).distinct() if len(matches) > 1 else matches[0]


def _filter_by_ids(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Filter by id, using predicate pushdown for an iterable of ids and a semi join for a DataFrame."""
    if isinstance(ids, DataFrame):
        return join_parent(df, ids.toDF(column).distinct(), column, "left_semi")
    return df.filter(is_in(column, ids))


def _collect_ids_if_small(staged: StagedData, column: str) -> Ids:
    ids = staged.rows.select(column).dropna()
    return (
        ids
        if staged.row_count > _MAX_IN_LIST_IDS
        else sorted({value for (value,) in ids.collect()})
    )
