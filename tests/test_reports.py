"""Tests for parameterized reports, approximate aggregates, and forecasts."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from math import dist
from statistics import fmean

import pytest

from tallyhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
)
from tallyhouse.operators import forecasts, fulfilment, sales
from tallyhouse.queries import quality, reports
from tallyhouse.queries.cross_checks import cross_check_sql
from tallyhouse.sources.export import Export
from tests.support import utc_datetime, record, rows, run_in_duckdb, create_silver_df


def run_reference_query(export, table, query_template):
    return rows(
        run_in_duckdb(export, query_template.format(f"({cross_check_sql(table)})"))
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_percentiles(values, quantiles, estimates):
    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip(quantiles, estimates, strict=True):
        assert min(values) <= estimate <= max(values)
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.01) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.01) * len(values) - 1
        )


def test_order_status_filters_by_order_or_customer_id(spark):
    orders_df = create_silver_df(
        spark,
        ORDERS,
        *(record(ORDERS, key, customer_id=key // 2) for key in range(1, 6)),
    )
    tables = (
        orders_df,
        create_silver_df(spark, SHIPMENTS, record(SHIPMENTS, 1)),
        create_silver_df(spark, CUSTOMERS),
    )

    def find_order_ids(**id_filters):
        return [
            key
            for (key,) in rows(
                fulfilment.order_status(*tables, **id_filters), "order_id"
            )
        ]

    assert find_order_ids() == [1, 2, 3, 4, 5]
    assert find_order_ids(order_ids=[]) == []
    assert find_order_ids(order_ids=[1, 1, 99]) == [1]
    assert find_order_ids(order_ids=[1, 4], customer_ids=spark.range(2, 3)) == [1, 4, 5]


def test_shipment_delay_threshold_is_exclusive(spark):
    timestamps = [
        (utc_datetime(1), utc_datetime(3)),
        (utc_datetime(1), utc_datetime(3, 0, 1)),
        (utc_datetime(7), None),
        (utc_datetime(8), None),
        (None, utc_datetime(9)),
    ]
    shipments_df = create_silver_df(
        spark,
        SHIPMENTS,
        *(record(SHIPMENTS, 1, shipped_at=s, delivered_at=d) for s, d in timestamps),
    )
    assert rows(
        fulfilment.delayed_shipments(shipments_df, utc_datetime(10), timedelta(days=2))
    ) == [("Heron", 5, 2, 1)]


def test_top_products_groups_unknown_products_and_breaks_ties_by_lowest_id(spark):
    orders_df = create_silver_df(
        spark,
        ORDERS,
        record(ORDERS, 1, status=None),
        record(ORDERS, 2, status="returned"),
    )
    line_items = [(1, 2), (1, 1), (1, 98), (1, None), (2, 2), (3, 2)]
    items_df = create_silver_df(
        spark,
        ORDER_ITEMS,
        *(record(ORDER_ITEMS, 1, order_id=o, product_id=p) for o, p in line_items),
    )
    products_df = create_silver_df(
        spark, PRODUCTS, record(PRODUCTS, 1), record(PRODUCTS, 2)
    )
    top_products_df = sales.top_products(orders_df, items_df, products_df, count=2)
    assert rows(top_products_df, "revenue_rank", "product_id", "revenue") == [
        (1, -1, 20),
        (2, 1, 10),
    ]


@pytest.fixture(params=["shop_export", "odd_export"])
def export(request):
    return request.getfixturevalue(request.param)


def test_delivery_percentiles_are_within_one_percent_rank_error(spark, export):
    query = "SELECT carrier, (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9 AS h FROM {} WHERE h >= 0"
    transit_hours = group_by_key(run_reference_query(export, "silver_shipments", query))
    results = rows(reports.delivery_time_percentiles(spark, export))
    assert {row[0]: row[1] for row in results} == {
        carrier: len(values) for carrier, values in transit_hours.items()
    }
    for carrier, _, *estimates in results:
        assert_percentiles(transit_hours[carrier], (0.5, 0.9, 0.99), estimates)


def test_landing_lag_percentiles_are_within_one_percent_rank_error(spark, export):
    lag_minutes = group_by_key(
        run_reference_query(export, "landing_lags", "SELECT * FROM {}")
    )
    results = {
        row[0]: row[1:] for row in rows(quality.landing_lag_percentiles(spark, export))
    }
    for entity in ENTITIES:
        row_count, late_count, *estimates = results[entity.name]
        lags = lag_minutes[entity.name]
        assert (row_count, late_count) == (
            len(lags),
            sum(lag > entity.freshness_minutes for lag in lags),
        )
        assert_percentiles(lags, (0.5, 0.95, 0.99), estimates)


def test_monthly_buyer_estimates_are_close_to_exact_counts(spark, export):
    query = """SELECT date_trunc('month', order_date)::DATE, customer_id FROM {}
                WHERE order_date IS NOT NULL AND customer_id IS NOT NULL"""
    buyers = group_by_key(run_reference_query(export, "silver_orders", query))
    results = rows(reports.monthly_distinct_buyers(spark, export))
    assert [row[:2] for row in results] == [
        (month, len(buyers[month])) for month in sorted(buyers)
    ]
    for month, _, monthly_count, trailing_year_count in results:
        trailing_year_buyers = {
            key
            for m, keys in buyers.items()
            if month.replace(year=month.year - 1) < m <= month
            for key in keys
        }
        assert (monthly_count, trailing_year_count) == pytest.approx(
            (len(set(buyers[month])), len(trailing_year_buyers)), rel=0.05, abs=2
        )


def test_monthly_buyer_estimates_stay_accurate_at_high_cardinality(spark):
    orders_df = spark.range(900_000).selectExpr(
        "id % 500000 AS customer_id",
        "timestamp(add_months('2025-01-15', int(id DIV 300000) * 6)) AS order_date",
    )
    estimates = [
        count for row in rows(sales.monthly_buyers(orders_df)) for count in row[2:]
    ]
    assert estimates == pytest.approx(
        [300_000, 300_000, 300_000, 500_000, 300_000, 500_000], rel=0.03
    )


def test_transit_predictions_beat_carrier_mean_baseline_on_holdout(spark, shop_export):
    training_query = """SELECT carrier, epoch(delivered_at - shipped_at) / 86400 AS days FROM {}
                WHERE days >= 0 AND delivered_at < '2026-03-01 00:00:00+00'"""
    training_rows = run_reference_query(shop_export, "silver_shipments", training_query)
    means = {
        carrier: fmean(days)
        for carrier, days in group_by_key(training_rows).items()
        if carrier is not None
    }
    global_mean = fmean(days for _, days in training_rows)
    predictions = rows(reports.delivery_time_model(spark, shop_export))
    _, carriers, actual, predicted = zip(
        *(row for row in predictions if row[2] is not None)
    )

    holdout_query = (
        "SELECT shipment_id FROM {} WHERE shipped_at >= '2026-03-01 00:00:00+00'"
    )
    assert [row[:1] for row in predictions] == run_reference_query(
        shop_export, "silver_shipments", holdout_query
    )
    assert dist(actual, predicted) < dist(
        actual, [means.get(carrier, global_mean) for carrier in carriers]
    )
    assert rows(reports.delivery_time_model(spark, shop_export)) == predictions


def test_transit_predictions_use_only_past_deliveries(spark):
    past_shipment = record(
        SHIPMENTS, 1, shipped_at=utc_datetime(1), delivered_at=utc_datetime(4)
    )
    later_shipments = [
        record(SHIPMENTS, 2, shipped_at=utc_datetime(1), delivered_at=utc_datetime(10)),
        record(
            SHIPMENTS, 3, shipped_at=utc_datetime(10), delivered_at=utc_datetime(30)
        ),
        record(
            SHIPMENTS,
            4,
            shipped_at=utc_datetime(12),
            delivered_at=utc_datetime(2),
            carrier=None,
        ),
        record(SHIPMENTS, 5, shipped_at=utc_datetime(12), carrier="New"),
    ]

    def predict(*records):
        predictions_df = forecasts.predict_transit_days(
            create_silver_df(spark, SHIPMENTS, *records), utc_datetime(10)
        )
        return rows(predictions_df, "shipment_id", "actual_days", "predicted_days")

    assert predict(past_shipment, *later_shipments) == [
        (3, 20, 3),
        (4, None, 3),
        (5, None, 3),
    ]
    assert predict(*later_shipments) == [
        (3, 20, None),
        (4, None, None),
        (5, None, None),
    ]


def test_order_forecast_beats_prior_year_baseline_without_data_leakage(
    spark, shop_export
):
    daily_counts = defaultdict(
        int, run_reference_query(shop_export, "orders_per_day", "SELECT * FROM {}")
    )
    days, actual, predicted = zip(
        *rows(reports.order_volume_forecast(spark, shop_export))
    )
    assert list(days) == [date(2026, 6, 1) + timedelta(days=n) for n in range(92)]
    assert list(actual) == [daily_counts[day] for day in days]
    assert dist(actual, predicted) < dist(
        actual, [daily_counts[day - timedelta(days=364)] for day in days]
    )

    training_df = (
        Export(spark, shop_export).current(ORDERS).filter("order_date < '2026-06-01'")
    )
    forecast_df = forecasts.forecast_daily_orders(
        training_df, date(2024, 5, 1), date(2026, 5, 31), date(2026, 8, 31)
    )
    assert rows(forecast_df) == [
        (day, 0, prediction) for day, prediction in zip(days, predicted)
    ]


@pytest.mark.parametrize(
    "order_days", [[], [3], [700] * 50], ids=["no orders", "one order", "one burst"]
)
def test_order_forecast_stays_bounded_on_sparse_data(spark, order_days):
    order_dates = (
        datetime(2024, 5, 1, tzinfo=UTC) + timedelta(days=n) for n in order_days
    )
    orders_df = create_silver_df(
        spark, ORDERS, *(record(ORDERS, 1, order_date=ts) for ts in order_dates)
    )
    forecast_df = forecasts.forecast_daily_orders(
        orders_df, date(2024, 5, 1), date(2026, 5, 31), date(2026, 8, 31)
    )
    assert rows(forecast_df, "count_if(predicted_orders BETWEEN 0 AND 1)") == [(92,)]
