"""Tests for the star schema's dimension and fact tables."""

from __future__ import annotations

from datetime import UTC, date, datetime
from hashlib import md5
from unittest.mock import patch

import pytest

from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SHIPMENTS
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.times import MAX_TIMESTAMP
from tallyhouse.operators import star
from tallyhouse.operators.history import snapshot_history
from tallyhouse.plans.transform import FACTS, transform
from tallyhouse.queries.cross_checks import cross_check_sql
from tallyhouse.sources.export import Export
from tests.support import (
    assert_same_table,
    utc_datetime,
    record,
    rows,
    run_in_duckdb,
    create_silver_df,
)

MOVED_AT = utc_datetime(10, 9).replace(microsecond=250_000)


def md5_key(text):
    return md5(text.encode()).hexdigest()


FIRST_VERSION = md5_key("7-2026-01-05 00:00:00+00")
SECOND_VERSION = md5_key("7-2026-01-10 09:00:00.25+00")


@pytest.fixture
def history(spark):
    versions_df = create_silver_df(
        spark,
        CUSTOMERS,
        record(CUSTOMERS, 7, utc_datetime(5)),
        record(CUSTOMERS, 7, MOVED_AT, country="Chile"),
    )
    return snapshot_history(
        versions_df.selectExpr("*", "updated_at AS ingested_at"), "customer_id"
    )


@pytest.fixture
def orders(spark):
    order_dates = [
        utc_datetime(4),
        utc_datetime(5),
        MOVED_AT,
        None,
        datetime(2100, 1, 1, tzinfo=UTC),
    ]
    return create_silver_df(
        spark,
        ORDERS,
        *(
            record(ORDERS, order_id, customer_id=7, order_date=order_date)
            for order_id, order_date in enumerate(order_dates, 1)
        ),
    )


def test_each_customer_version_has_unique_surrogate_key(history):
    assert rows(
        star.dim_customer(history), "country", "customer_sk", "is_current", "valid_to"
    ) == [
        ("Chile", SECOND_VERSION, True, MAX_TIMESTAMP),
        ("Norway", FIRST_VERSION, False, MOVED_AT),
        ("unknown", "-1", True, MAX_TIMESTAMP),
    ]


def test_surrogate_key_distinguishes_null_and_empty_parts(spark):
    key_inputs = [("NULL", "'a'"), ("'a'", "NULL"), ("''", "'a'"), ("'a'",)]
    [keys] = rows(spark.range(1), *(surrogate_key(*parts) for parts in key_inputs))
    assert len(set(keys)) == 4


def test_dim_date_covers_full_century(spark, empty_export):
    dim_date_df = star.dim_date(spark)
    assert_same_table(
        dim_date_df, run_in_duckdb(empty_export, cross_check_sql("dim_date"))
    )
    assert rows(dim_date_df.filter("date_sk = 20260103")) == [
        (date(2026, 1, 3), 20260103, 3, 6, 1, 1, 2026, True)
    ]


def test_fct_orders_joins_customer_as_of_order_date_with_one_row_per_shipment(
    spark, orders, history
):
    shipment_data = [
        (1, 2, utc_datetime(6)),
        (2, 2, utc_datetime(6)),
        (3, 3, None),
        (4, 99, utc_datetime(6)),
        (5, None, utc_datetime(6)),
    ]
    shipments_df = create_silver_df(
        spark,
        SHIPMENTS,
        *(
            record(SHIPMENTS, shipment_id, order_id=order_id, shipped_at=shipped_at)
            for shipment_id, order_id, shipped_at in shipment_data
        ),
    )
    facts_df = star.fct_orders(orders, shipments_df, history)
    assert rows(
        facts_df, "order_id", "customer_sk", "order_date_sk", "carrier", "shipped_at_sk"
    ) == [
        (1, "-1", 20260104, None, None),
        (2, FIRST_VERSION, 20260105, "Heron", 20260106),
        (2, FIRST_VERSION, 20260105, "Heron", 20260106),
        (3, SECOND_VERSION, 20260110, "Heron", None),
        (4, "-1", None, None, None),
        (5, SECOND_VERSION, None, None, None),
    ]


def test_fct_order_items_requires_matching_order_but_not_product(
    spark, orders, history
):
    item_data = [(1, 2, 1), (2, 3, 99), (3, 1, None), (4, 99, 1), (5, None, 1)]
    items_df = create_silver_df(
        spark,
        ORDER_ITEMS,
        *(
            record(ORDER_ITEMS, item_id, order_id=order_id, product_id=product_id)
            for item_id, order_id, product_id in item_data
        ),
    )
    facts_df = star.fct_order_items(
        items_df,
        orders,
        create_silver_df(spark, PRODUCTS, record(PRODUCTS, 1)),
        history,
    )
    assert rows(facts_df, "order_item_id", "customer_sk", "product_sk") == [
        (1, FIRST_VERSION, md5_key("1")),
        (2, SECOND_VERSION, "-1"),
        (3, "-1", "-1"),
    ]


def test_prepared_orders_produce_same_facts_with_null_and_duplicate_keys(
    spark, orders, history
):
    edge_case_records = [
        record(ORDERS, 2, customer_id=None),
        record(ORDERS, None, customer_id=7),
        record(ORDERS, 6, status=None),
    ]
    orders = orders.union(create_silver_df(spark, ORDERS, *edge_case_records))
    key_pairs = list(enumerate([2, 2, 3, 99, None]))
    shipments_df = create_silver_df(
        spark,
        SHIPMENTS,
        *(
            record(SHIPMENTS, shipment_id, utc_datetime(3), order_id=order_id)
            for shipment_id, order_id in key_pairs
        ),
    )
    items_df = create_silver_df(
        spark,
        ORDER_ITEMS,
        *(
            record(ORDER_ITEMS, item_id, order_id=order_id)
            for item_id, order_id in key_pairs
        ),
    )

    def collect_facts(orders_df):
        item_facts_df = star.fct_order_items(
            items_df, orders_df, create_silver_df(spark, PRODUCTS), history
        )
        return rows(star.fct_orders(orders_df, shipments_df, history)), rows(
            item_facts_df
        )

    assert collect_facts(star.prepare_fact_orders(orders, history)) == collect_facts(
        orders
    )


def test_transform_shares_one_as_of_join_between_fact_tables(
    spark, warehouse, odd_export
):
    Export(spark, odd_export).hand_over(warehouse)
    with patch.object(
        star, "join_as_of", side_effect=star.join_as_of
    ) as join_as_of_spy:
        for _ in range(2):
            transform(
                warehouse, utc_datetime(25), horizon=warehouse.landed(), tested=()
            )
    assert join_as_of_spy.call_count == 1
    for table_name in FACTS:
        assert_same_table(
            warehouse.table(table_name),
            run_in_duckdb(odd_export, cross_check_sql(table_name)),
        )
