"""Tests for streaming jobs across restarts and micro-batch replays."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from itertools import count
from unittest.mock import patch

import pytest

from tallyhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, SHIPMENTS
from tallyhouse.operators.parsing import parse_fields
from tallyhouse.queries.streams import stream_landing
from tallyhouse.schemas import BRONZE, RUN_LEDGER
from tallyhouse.sources.export import Export
from tallyhouse.streaming import runner
from tallyhouse.streaming.bronze import start_landing, start_validation
from tallyhouse.streaming.health import start_source_health
from tallyhouse.streaming.orders import start_daily_revenue, start_order_tracking
from tallyhouse.streaming.silver import start_customer_history, start_latest_state
from tests.support import (
    FakeShopSource,
    SimulatedCrash,
    attempt,
    utc_datetime,
    landed,
    record,
    rows,
    crash_before_commit,
    write_table,
)

LARGE_ORDER_ID = 2**30


class LandingDirectory:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, directory, schema):
        directory.mkdir()
        self.folder = directory
        self.schema = schema
        self.numbers = count(1)
        self.stream = runner.read_stream(spark, str(directory), schema)

    def deliver(self, *records):
        write_table(self.folder / f"{next(self.numbers)}.parquet", records, self.schema)

    def land(self, *records):
        batch_number = next(self.numbers)
        self.deliver(
            *landed(
                *records, first_id=100 * batch_number, at=utc_datetime(batch_number)
            )
        )


@pytest.fixture
def feed(spark, tmp_path):
    feed_ids = count()
    return lambda schema=BRONZE: LandingDirectory(
        spark, tmp_path / f"feed-{next(feed_ids)}", schema
    )


def run_with_replay(start_query):
    """Crash a query after it applies a micro-batch but before the checkpoint commit, then restart to replay it."""
    original_scope = runner.scratch_scope

    @contextmanager
    def crash_after_batch():
        with original_scope():
            yield
        raise SimulatedCrash("stopped by the test")

    with patch.object(runner, "scratch_scope", crash_after_batch), pytest.raises(
        Exception, match="by the test"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_replayed_batch_is_ingested_exactly_once(warehouse, feed):
    source = feed(ORDERS.source_schema)
    for batch in (
        [record(ORDERS, 5, utc_datetime(9))],
        [record(ORDERS, 5, utc_datetime(1)), record(ORDERS, 6, status="lost")],
    ):
        source.deliver(*batch)
        run_with_replay(lambda: start_landing(source.stream, warehouse, ORDERS))
    bronze_rows = rows(
        parse_fields(warehouse.bronze(ORDERS).read(), ORDERS.fields),
        "ingestion_id",
        "id",
        "updated_at",
    )
    assert [row[1:] for row in bronze_rows] == [
        (5, utc_datetime(9)),
        (5, utc_datetime(1)),
        (6, utc_datetime(1)),
    ]


def test_order_items_round_trip_through_streaming_ingestion(spark, shop_export):
    ingested_df = stream_landing(spark, shop_export)
    source_df = Export(spark, shop_export).source.changes(ORDER_ITEMS)
    assert rows(ingested_df, *source_df.columns) == rows(source_df)
    ingestion_ids, timestamps = zip(*rows(ingested_df, "ingestion_id", "ingested_at"))
    assert ingestion_ids[0] > 0 and len(set(ingestion_ids)) == len(ingestion_ids)
    assert list(timestamps) == sorted(timestamps) and len(set(timestamps)) == 3


@pytest.mark.parametrize(
    ("job", "silver"), [(start_validation, []), (start_latest_state, [(1, "shipped")])]
)
def test_invalid_rows_are_quarantined_once_and_stale_updates_are_ignored(
    warehouse, feed, job, silver
):
    bronze = feed()
    bronze.land(record(ORDERS, 1, utc_datetime(5), status="shipped"), "{")
    run_with_replay(lambda: job(bronze.stream, warehouse, ORDERS))
    bronze.land(
        record(ORDERS, 1, utc_datetime(2)),
        record(ORDERS, 1, utc_datetime(9), status="lost"),
    )
    run_with_replay(lambda: job(bronze.stream, warehouse, ORDERS))
    assert rows(warehouse.quarantine.read(), "errors.type") == [
        (["enum"],),
        (["model_type"],),
    ]
    assert rows(warehouse.silver(ORDERS).read(), "order_id", "status") == silver


def test_history_adds_one_version_per_ingestion_regardless_of_micro_batching(
    warehouse, feed
):
    bronze = feed()
    for batch in (
        [{"country": "Peru"}, {"country": "Cuba"}],
        [{"email": "nobody"}, {"country": "Mali"}],
    ):
        for change in batch:
            bronze.land(
                record(CUSTOMERS, 1, utc_datetime(next(bronze.numbers)), **change)
            )
        run_with_replay(lambda: start_customer_history(bronze.stream, warehouse))
    assert [
        row[1] for row in rows(warehouse.history.read(), "valid_from", "country")
    ] == ["Peru", "Cuba", "Mali"]
    assert warehouse.quarantine.read().count() == 1


def test_order_tracking_handles_late_orders_and_reassigned_shipments(warehouse, feed):
    orders, shipments = feed(), feed()

    def start_query():
        return start_order_tracking(orders.stream, shipments.stream, warehouse)

    shipments.land(record(SHIPMENTS, 1, shipped_at=utc_datetime(2)))
    start_query().awaitTermination()
    assert rows(warehouse.table("order_tracking")) == []

    orders.land(record(ORDERS, 1), record(ORDERS, LARGE_ORDER_ID))
    start_query().awaitTermination()
    assert rows(warehouse.table("order_tracking"), "order_id", "shipped") == [
        (1, 1),
        (LARGE_ORDER_ID, 0),
    ]

    shipments.land(
        record(
            SHIPMENTS,
            1,
            utc_datetime(3),
            order_id=LARGE_ORDER_ID,
            shipped_at=utc_datetime(2),
        )
    )
    with crash_before_commit("gold/order_tracking"):
        start_query().awaitTermination()
    run_with_replay(start_query)
    assert rows(warehouse.table("order_tracking"), "order_id", "shipped") == [
        (1, 0),
        (LARGE_ORDER_ID, 1),
    ]


def test_revenue_is_retracted_for_cancelled_and_returned_orders(warehouse, feed):
    orders, items = feed(), feed()

    def start_query():
        return start_daily_revenue(orders.stream, items.stream, warehouse)

    orders.land(
        record(ORDERS, 1),
        record(ORDERS, 2, order_date=utc_datetime(2)),
        record(ORDERS, LARGE_ORDER_ID),
    )
    items.land(
        *(record(ORDER_ITEMS, key, order_id=key) for key in (1, 2, LARGE_ORDER_ID))
    )
    start_query().awaitTermination()
    assert rows(warehouse.table("daily_revenue")) == [
        (date(2026, 1, 1), 2, 20),
        (date(2026, 1, 2), 1, 10),
    ]

    orders.land(
        record(ORDERS, 1, utc_datetime(3), status="cancelled"),
        record(ORDERS, 2, utc_datetime(3), status="returned"),
    )
    with crash_before_commit("gold/daily_revenue"):
        start_query().awaitTermination()
    run_with_replay(start_query)
    assert rows(warehouse.table("daily_revenue")) == [(date(2026, 1, 1), 1, 10)]


def test_late_arriving_run_breaks_streak_and_attempts_are_counted_once(warehouse, feed):
    ledger = feed(RUN_LEDGER)
    ledger.deliver(
        *(attempt(run_number, rows_extracted=0) for run_number in (1, 2, 4, 5))
    )
    run_with_replay(lambda: start_source_health(ledger.stream, warehouse))
    assert rows(warehouse.table("source_health"), "attempts", "streak", "ready") == [
        (4, 3, False)
    ]

    ledger.deliver(attempt(3, rows_extracted=8))
    run_with_replay(lambda: start_source_health(ledger.stream, warehouse))
    assert rows(warehouse.table("source_health"), "attempts", "streak", "ready") == [
        (5, 2, True)
    ]


def test_running_stream_reads_new_bronze_commits(spark, warehouse):
    bronze_log = warehouse.bronze(ORDERS)
    bronze_log.land(
        FakeShopSource(spark).put(ORDERS, record(ORDERS, 1)).changes(ORDERS),
        utc_datetime(2),
    )
    query = start_latest_state(
        runner.read_log_stream(bronze_log), warehouse, ORDERS, every="1 second"
    )
    try:
        bronze_log.land(
            FakeShopSource(spark).put(ORDERS, record(ORDERS, 2)).changes(ORDERS),
            utc_datetime(3),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(warehouse.silver(ORDERS).read(), "order_id") == [(1,), (2,)]


def test_bronze_stream_recovers_after_empty_write_is_discarded(spark, warehouse):
    bronze_log = warehouse.bronze(ORDERS)
    bronze_log.land(
        FakeShopSource(spark).put(ORDERS, record(ORDERS, 1)).changes(ORDERS),
        utc_datetime(2),
    )
    empty_write = bronze_log.table.draft(bronze_log.read().limit(0))
    with crash_before_commit("silver/orders"):
        start_latest_state(
            runner.read_log_stream(bronze_log), warehouse, ORDERS
        ).awaitTermination()
    empty_write.discard()
    start_latest_state(
        runner.read_log_stream(bronze_log), warehouse, ORDERS
    ).awaitTermination()
    assert rows(warehouse.silver(ORDERS).read(), "order_id") == [(1,)]


def collect_stream_batches(warehouse, entity, **options):
    """Stream the bronze log from the last checkpoint and return the rows of each micro-batch."""
    batches = []
    stream = runner.read_log_stream(warehouse.bronze(entity), **options)
    stream_dir = runner.stream_folder(warehouse, "probe")
    runner.start(
        stream,
        stream_dir,
        lambda batch_df, _: batches.append(rows(batch_df)),
        every=None,
    ).awaitTermination()
    return batches


def test_uncommitted_ingestion_is_never_streamed(spark, warehouse):
    bronze_log = warehouse.bronze(ORDERS)
    source = FakeShopSource(spark).put(ORDERS, record(ORDERS, 1, status="lost"))
    with crash_before_commit("bronze/orders"):
        bronze_log.land(source.changes(ORDERS), utc_datetime(2))
    assert collect_stream_batches(warehouse, ORDERS) == []

    bronze_log.land(
        source.put(ORDERS, record(ORDERS, 1)).changes(ORDERS), utc_datetime(2)
    )
    assert collect_stream_batches(warehouse, ORDERS) == [rows(bronze_log.read())]
    start_latest_state(
        runner.read_log_stream(bronze_log), warehouse, ORDERS
    ).awaitTermination()
    assert (
        rows(warehouse.silver(ORDERS).read(), "order_id"),
        rows(warehouse.quarantine.read()),
    ) == ([(1,)], [])


def test_external_bronze_log_is_streamed_once_without_splitting_commits(
    spark, warehouse, odd_export
):
    Export(spark, odd_export).hand_over(warehouse, [ORDERS])
    bronze_log = warehouse.bronze(ORDERS)
    external_rows = rows(bronze_log.read())
    for key in (1, 2, 3):
        bronze_log.land(
            FakeShopSource(spark).put(ORDERS, record(ORDERS, key)).changes(ORDERS),
            utc_datetime(2),
        )
    batches = collect_stream_batches(warehouse, ORDERS, landings_per_batch=2)
    assert [len(batch) for batch in batches] == [len(external_rows) + 1, 2]
    assert [row for batch in batches for row in batch] == rows(bronze_log.read())
    assert collect_stream_batches(warehouse, ORDERS) == []
