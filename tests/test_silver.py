"""Tests for silver latest-state tables and their incremental merge."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from tallyhouse.entities import CUSTOMERS, ORDERS, PRODUCTS, SHIPMENTS
from tallyhouse.operators.silver import (
    deduplicate_batch,
    compute_change_set,
    compute_current_rows,
    classify_upserts,
)
from tallyhouse.plans.rebuild import backfill_orders, full_refresh
from tallyhouse.plans.transform import SILVER_TABLES, merge_new_rows, transform
from tallyhouse.plans.validation import validate_new_rows
from tests.support import (
    FakeShopSource,
    create_bronze_df,
    utc_datetime,
    make_quarantine_entry,
    create_quarantine_df,
    record,
    rows,
    create_silver_df,
    crash_before_commit,
)


def land(warehouse, entity, *records, at=utc_datetime(20)):
    return (
        warehouse.bronze(entity)
        .land(FakeShopSource(warehouse.spark).put(entity, *records).changes(entity), at)
        .last_id
    )


def test_current_row_is_latest_parseable_non_quarantined_version(spark):
    bronze_df = create_bronze_df(
        spark,
        record(ORDERS, 1, utc_datetime(3), status="newest", payment_method="unlisted"),
        record(ORDERS, 1, utc_datetime(2), status="landed late"),
        record(ORDERS, 2, utc_datetime(2), status="tied"),
        record(ORDERS, 2, utc_datetime(2), status="tied and later", order_date="soon"),
        record(ORDERS, 3, utc_datetime(2), status="survivor"),
        record(ORDERS, 3, utc_datetime(3), status="quarantined, then closed"),
        record(ORDERS, 3, "tomorrow"),
        record(ORDERS, "n/a"),
    )
    quarantine_df = create_quarantine_df(
        spark,
        make_quarantine_entry(1, ORDERS, 6, status="revalidated"),
        make_quarantine_entry(2, PRODUCTS, 1),
    )
    current_df = compute_current_rows(bronze_df, quarantine_df, ORDERS)
    assert rows(
        current_df, "order_id", "bronze_ingestion_id", "status", "order_date"
    ) == [
        (1, 1, "newest", utc_datetime(1)),
        (2, 4, "tied and later", None),
        (3, 5, "survivor", utc_datetime(1)),
    ]


def test_merge_result_matches_change_set_outcomes(spark, warehouse):
    existing_df = create_silver_df(
        spark,
        SHIPMENTS,
        *(
            record(SHIPMENTS, key, utc_datetime(5), shipped_at=utc_datetime(4))
            for key in (1, 2, 3, 4)
        ),
    )
    new_records = [
        record(SHIPMENTS, key, updated_at)
        for key, updated_at in (
            (1, utc_datetime(6)),
            (2, utc_datetime(4)),
            (3, utc_datetime(5)),
            (5, utc_datetime(1)),
            (5, utc_datetime(2)),
        )
    ]

    incoming_df = create_silver_df(spark, SHIPMENTS, *new_records, first_id=11)
    classified_df = classify_upserts(
        deduplicate_batch(incoming_df, "shipment_id"),
        existing_df,
        "shipment_id",
        watch=["shipped_at"],
    )
    assert rows(
        classified_df, "shipment_id", "outcome", "offered", "previous_shipped_at"
    ) == [
        (1, "update", 1, utc_datetime(4)),
        (2, "stale", 1, utc_datetime(4)),
        (3, "update", 1, utc_datetime(4)),
        (5, "insert", 2, None),
    ]
    table = warehouse.silver(SHIPMENTS)
    table.merge(existing_df)
    table.merge(incoming_df)
    merged_rows = rows(table.read(), "shipment_id", "shipped_at")
    assert merged_rows == [
        (1, None),
        (2, utc_datetime(4)),
        (3, None),
        (4, utc_datetime(4)),
        (5, None),
    ]
    bronze_df = create_bronze_df(spark, *new_records, "{", new_records[0], first_id=11)
    changes_df = compute_change_set(
        bronze_df,
        create_quarantine_df(spark, make_quarantine_entry(1, SHIPMENTS, 17)),
        existing_df,
        SHIPMENTS,
    )
    outcomes = [
        outcome for _, outcome in rows(changes_df, "bronze_ingestion_id", "outcome")
    ]
    assert outcomes == [
        "update",
        "stale",
        "update",
        "superseded",
        "insert",
        "unreadable",
        "quarantined",
    ]


@pytest.mark.parametrize("seed", range(3))
def test_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, warehouse, seed
):
    rng = Random(seed)
    keys = [-5, 1, 2, 3, 2**20, 2**33]
    versions = [
        record(ORDERS, rng.choice(keys), utc_datetime(rng.randint(1, 4)))
        for _ in range(24)
    ]
    batch_boundaries = [0, *sorted(rng.sample(range(1, 24), 3)), 24]
    batches = [
        create_silver_df(spark, ORDERS, *versions[start:end], first_id=start)
        for start, end in pairwise(batch_boundaries)
    ]
    table = warehouse.silver(ORDERS)
    for batch_df in rng.sample([*batches, batches[0]], 5):
        table.merge(batch_df)

    sorted_versions = sorted(
        (row["updated_at"], ingestion_id, row["id"])
        for ingestion_id, row in enumerate(versions)
    )
    expected = sorted(
        {key: ingestion_id for _, ingestion_id, key in sorted_versions}.items()
    )
    assert rows(table.read(), "order_id", "bronze_ingestion_id") == expected
    assert table.state().total_rows == len(expected)


def test_interrupted_merge_preserves_table_and_noop_merge_writes_nothing(warehouse):
    table = warehouse.silver(ORDERS)
    merge_new_rows(
        warehouse, ORDERS, land(warehouse, ORDERS, record(ORDERS, 1, utc_datetime(2)))
    )
    max_ingestion_id = land(
        warehouse, ORDERS, record(ORDERS, 1, utc_datetime(3), status="shipped")
    )
    with crash_before_commit("silver/orders"):
        merge_new_rows(warehouse, ORDERS, max_ingestion_id)
    assert rows(table.read(), "status") == [("processing",)]

    assert merge_new_rows(warehouse, ORDERS, max_ingestion_id).offered == 1
    listing_before = table.folder.names()
    assert (
        merge_new_rows(
            warehouse,
            ORDERS,
            land(warehouse, ORDERS, record(ORDERS, 1, utc_datetime(1))),
        ).stale
        == 1
    )
    assert (rows(table.read(), "status"), table.folder.names()) == (
        [("shipped",)],
        listing_before,
    )


def test_transform_stops_at_validation_watermark(warehouse):
    land(warehouse, ORDERS, record(ORDERS, 1))
    validate_new_rows(warehouse, ORDERS, utc_datetime(20))
    land(warehouse, ORDERS, record(ORDERS, 2))
    transform(warehouse, utc_datetime(20), ["silver_orders"])
    assert rows(warehouse.table("silver_orders"), "order_id") == [(1,)]


def test_full_refresh_drops_rows_quarantined_after_merge(spark, warehouse):
    land(warehouse, ORDERS, record(ORDERS, 1), record(ORDERS, 2, status="lost"))
    land(
        warehouse, CUSTOMERS, record(CUSTOMERS, 1), record(CUSTOMERS, 2, email="nobody")
    )
    transform(
        warehouse,
        utc_datetime(20),
        SILVER_TABLES,
        horizon=warehouse.landed(),
        tested=(),
        store_customers=True,
    )
    for entity in (ORDERS, CUSTOMERS):
        validate_new_rows(warehouse, entity, utc_datetime(21))
    assert (
        warehouse.table("silver_orders").count()
        == spark.table("silver_customers").count()
        == 2
    )

    full_refresh(warehouse)
    assert rows(spark.table("silver_customers"), "customer_id") == [(1,)]
    assert (
        merge_new_rows(
            warehouse, ORDERS, land(warehouse, ORDERS, record(ORDERS, 3))
        ).total_rows
        == 2
    )
    assert rows(warehouse.table("silver_orders"), "order_id") == [(1,), (3,)]


def test_backfill_resumes_from_first_incomplete_quarter(warehouse):
    land(
        warehouse,
        ORDERS,
        record(ORDERS, 1, utc_datetime(2)),
        record(ORDERS, 2, utc_datetime(2)),
        at=utc_datetime(31, 23, month=3),
    )
    land(
        warehouse,
        ORDERS,
        record(ORDERS, 1, utc_datetime(1)),
        at=utc_datetime(1, month=4),
    )
    land(
        warehouse,
        ORDERS,
        record(ORDERS, 1, utc_datetime(3), status="shipped"),
        at=utc_datetime(1, month=10),
    )
    with crash_before_commit("silver/orders", 3):
        backfill_orders(warehouse, warehouse.landed())

    steps = backfill_orders(warehouse, warehouse.landed())
    assert [
        (s.quarter_start.month, s.inserted, s.updated, s.stale, s.pending_count)
        for s in steps
    ] == [
        (1, 2, 0, 0, 2),
        (4, 0, 0, 1, 2),
        (10, 0, 1, 0, 1),
    ]
    land(warehouse, ORDERS, record(ORDERS, 3), at=utc_datetime(2, month=10))
    max_ingestion_id = land(
        warehouse, ORDERS, record(ORDERS, 4), at=utc_datetime(2).replace(year=2027)
    )
    assert backfill_orders(warehouse, warehouse.landed()) == steps
    assert merge_new_rows(warehouse, ORDERS, max_ingestion_id).inserted == 2
    with pytest.raises(ValueError):
        backfill_orders(warehouse, warehouse.landed())


def test_customer_quarantined_after_merge_reverts_to_previous_version(warehouse):
    land(
        warehouse,
        CUSTOMERS,
        record(CUSTOMERS, 1, utc_datetime(2)),
        record(CUSTOMERS, 2),
    )
    invalid_records = (
        record(CUSTOMERS, key, utc_datetime(3), email="nobody") for key in (1, 3)
    )
    merge_new_rows(warehouse, CUSTOMERS, land(warehouse, CUSTOMERS, *invalid_records))
    assert warehouse.withdrawn_customers() is None

    validate_new_rows(warehouse, CUSTOMERS, utc_datetime(21))
    assert rows(warehouse.table("silver_customers"), "customer_id", "updated_at") == [
        (1, utc_datetime(2)),
        (2, utc_datetime(1)),
    ]

    merge_new_rows(
        warehouse, CUSTOMERS, land(warehouse, CUSTOMERS, record(CUSTOMERS, 4))
    )
    silver_df = warehouse.silver(CUSTOMERS).read()
    assert rows(silver_df, "customer_id", "updated_at") == [
        (1, utc_datetime(2)),
        (2, utc_datetime(1)),
        (4, utc_datetime(1)),
    ]
    assert warehouse.withdrawn_customers() is None
