"""Tests for JDBC extraction against a Derby database embedded in the Spark session's JVM."""

from __future__ import annotations

import json
from uuid import uuid4

import pytest

from tallyhouse.entities import ORDER_ITEMS, SHIPMENTS
from tallyhouse.sources.operational import DatabaseSource
from tests.support import utc_datetime, get_executed_plan, create_df, record, rows


@pytest.fixture
def database(spark):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return DatabaseSource(
        spark, f"jdbc:derby:memory:shop_{uuid4().hex};create=true", connections=3
    )


def insert(database, entity, *records):
    df = create_df(database.spark, records, entity.source_schema)
    df.write.jdbc(database.url, entity.name, mode="append")
    return df


def test_full_read_is_partitioned_across_connections_and_returns_all_rows(database):
    written_df = insert(
        database,
        ORDER_ITEMS,
        *(
            record(ORDER_ITEMS, key**3, utc_datetime(1 + key % 5))
            for key in range(-3, 20)
        ),
    )
    extracted_df = database.changes(ORDER_ITEMS)
    assert rows(extracted_df) == rows(written_df)
    assert extracted_df.rdd.getNumPartitions() == 3


def test_changes_skewed_toward_latest_ids_are_partitioned_evenly(database):
    insert(
        database,
        ORDER_ITEMS,
        *(record(ORDER_ITEMS, key, utc_datetime(9)) for key in (1, *range(3001, 3030))),
    )
    by_partition = (
        database.changes(ORDER_ITEMS, utc_datetime(5))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
    )
    assert rows(by_partition.count(), "count") == [(10,)] * 3


def test_watermark_filter_is_exclusive_and_pushed_down(database):
    just_after = utc_datetime(2).replace(microsecond=1)
    insert(
        database,
        SHIPMENTS,
        *(
            record(SHIPMENTS, key, ts)
            for key, ts in enumerate([utc_datetime(1), utc_datetime(2), just_after])
        ),
    )
    assert rows(database.changes(SHIPMENTS, utc_datetime(2)), "id") == [(2,)]
    assert "*GreaterThan(updated_at" in get_executed_plan(
        database.changes(SHIPMENTS, utc_datetime(2))
    )
    assert rows(database.changes(SHIPMENTS, utc_datetime(9))) == []
    assert database.changes(SHIPMENTS, column="delivered_at").count() == 3


def test_concurrent_change_is_deferred_to_next_read(database):
    insert(database, SHIPMENTS, record(SHIPMENTS, 1, utc_datetime(2)))
    in_progress_df = database.changes(SHIPMENTS, utc_datetime(1))
    insert(database, SHIPMENTS, record(SHIPMENTS, 2, utc_datetime(3)))
    assert rows(in_progress_df, "id") == [(1,)]
    assert rows(database.changes(SHIPMENTS, utc_datetime(2)), "id") == [(2,)]
