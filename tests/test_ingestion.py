"""Tests for extraction, bronze ingestion, validation runs and their checkpoints."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from tallyhouse.entities import ENTITIES, ORDERS, SHIPMENTS
from tallyhouse.operators.parsing import parse_fields
from tallyhouse.operators.progress import pending_rows
from tallyhouse.plans.drill import simulate_restart
from tallyhouse.plans.validation import ValidationResult, catch_up, validate_new_rows
from tallyhouse.queries import ingestion as queries
from tallyhouse.queries.cross_checks import cross_check_sql
from tallyhouse.schemas import CHECKPOINTS, INGESTION, VALIDATION
from tallyhouse.sources.checkpoints import CheckpointStore
from tests.odd_export import write_export
from tests.support import (
    FakeShopSource,
    SimulatedCrash,
    utc_datetime,
    create_df,
    landed,
    record,
    rows,
    run_in_duckdb,
    stop_at_call,
)

NOW = utc_datetime(25)


@pytest.fixture
def shop(spark):
    return FakeShopSource(spark).put(
        ORDERS, record(ORDERS, 1, utc_datetime(2)), record(ORDERS, 2, utc_datetime(3))
    )


def get_bronze_versions(warehouse, entity=ORDERS):
    versions = rows(
        parse_fields(warehouse.bronze(entity).read(), entity.fields),
        "ingestion_id",
        "id",
        "updated_at",
    )
    return [version[1:] for version in versions]


def make_checkpoint(stage=INGESTION, resource="orders", **values):
    return {"stage": stage, "source_system": "shop_db", "resource": resource, **values}


def test_incremental_read_skips_files_from_earlier_batches(warehouse, shop):
    bronze_table = warehouse.bronze(ORDERS)
    first_batch = bronze_table.land(shop.changes(ORDERS), NOW)
    earlier_files = set(bronze_table.read().inputFiles())
    second_batch = bronze_table.land(shop.changes(ORDERS, utc_datetime(2)), NOW)

    for _ in range(2):
        assert bronze_table.last_landing() == second_batch
        assert bronze_table.read(first_batch.last_id).count() == 1
        assert not earlier_files & set(
            bronze_table.read(first_batch.last_id).inputFiles()
        )
        assert bronze_table.read(second_batch.last_id).count() == 0
        assert bronze_table.read(up_to=first_batch.last_id).count() == 2


def test_simulate_restart_fails_and_retries_run(spark, warehouse, shop):
    runs_df = simulate_restart(
        spark, shop, warehouse.folder.uri, ORDERS, [utc_datetime(2), None, None], 2, NOW
    )
    assert rows(runs_df, "run_no", "rows_landed", "watermark") == [
        (1, 1, utc_datetime(2)),
        (2, 1, utc_datetime(3)),
        (3, 0, utc_datetime(3)),
    ]
    attempts = rows(warehouse.ledger.read(), "status", "try_number")
    assert attempts == [("failed", 1), *[("success", 1)] * 2, ("success", 2)]


def test_task_retry_does_not_duplicate_rows_or_inflate_counts(spark, warehouse):
    @udf("bigint")
    def fail_on_first_attempt(key):
        if key % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return key

    flaky_df = spark.range(2000, numPartitions=4).select(
        fail_on_first_attempt("id").alias("id"), lit(NOW).alias("updated_at")
    )
    bronze_table = warehouse.bronze(ORDERS)
    batch = bronze_table.land(flaky_df, NOW)
    written_stats = rows(
        bronze_table.read(),
        "count(DISTINCT payload)",
        "count(DISTINCT ingestion_id)",
        "max(ingestion_id)",
    )
    assert written_stats == [(2000, 2000, batch.last_id)]
    assert batch.row_count == bronze_table.read().count() == 2000


def test_validation_after_crash_does_not_duplicate_quarantine_entries(warehouse, shop):
    shop.put(ORDERS, record(ORDERS, 3, status="lost"))
    last_id = warehouse.bronze(ORDERS).land(shop.changes(ORDERS), NOW).last_id
    with patch.object(
        CheckpointStore, "set", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        validate_new_rows(warehouse, ORDERS, NOW)

    assert validate_new_rows(warehouse, ORDERS, NOW) == ValidationResult(
        0, last_id, 3, 1, entries_added=0
    )
    assert validate_new_rows(warehouse, ORDERS, NOW) == ValidationResult(
        last_id, last_id
    )
    assert warehouse.quarantine.read().count() == 1


def test_full_batches_are_counted_without_scanning_data(warehouse, shop):
    bronze_table = warehouse.bronze(ORDERS)
    assert bronze_table.extent(0) == (0, None)
    first_end_id, second_end_id = (
        bronze_table.land(shop.changes(ORDERS), NOW).last_id for _ in range(2)
    )
    with patch.object(type(bronze_table), "read", side_effect=SimulatedCrash):
        assert [
            bronze_table.extent(0),
            bronze_table.extent(first_end_id, second_end_id),
        ] == [(4, second_end_id), (2, second_end_id)]
    assert [
        bronze_table.extent(first_end_id - 1),
        bronze_table.extent(0, first_end_id),
        bronze_table.extent(second_end_id),
    ] == [(3, second_end_id), (2, first_end_id), (0, None)]


def test_catch_up_resumes_from_first_unfinished_month(warehouse, shop):
    shop.put(ORDERS, record(ORDERS, 3, status="lost"))
    for month in (1, 2, 4):
        warehouse.bronze(ORDERS).land(
            shop.changes(ORDERS), utc_datetime(5, month=month)
        )
    with stop_at_call(CheckpointStore, "set", 2):
        catch_up(warehouse, ORDERS, NOW)

    steps = catch_up(warehouse, ORDERS, NOW)
    assert [(step.landing_month, step.rows_left) for step in steps] == [
        (date(2026, 2, 1), 3),
        (date(2026, 4, 1), 0),
    ]
    assert catch_up(warehouse, ORDERS, NOW) == []
    assert warehouse.quarantine.read().count() == 3


@pytest.mark.parametrize("position", [True, "2026-01-01", 1.0, None, date(2026, 1, 1)])
def test_checkpoint_must_be_timestamp_or_integer(warehouse, position):
    with pytest.raises(TypeError):
        warehouse.checkpoints.set(INGESTION, "orders", position)


def test_checkpoint_set_and_upsert_are_last_write_wins(spark, warehouse):
    checkpoints = warehouse.checkpoints
    assert checkpoints.get(VALIDATION, "orders").position is None
    checkpoints.set(VALIDATION, "orders", 200)
    unchanged_checkpoint = checkpoints.set(INGESTION, "orders", utc_datetime(1))
    upsert_rows = [
        make_checkpoint(VALIDATION, checkpoint_num=100),
        make_checkpoint(VALIDATION, "products", checkpoint_num=7),
    ]
    checkpoints.upsert(create_df(spark, upsert_rows, CHECKPOINTS))
    checkpoints.set(VALIDATION, "products", 0)

    for _ in range(2):
        assert checkpoints.get(INGESTION, "orders") == unchanged_checkpoint
        assert checkpoints.get(VALIDATION, "products").position == 0
        stored_rows = rows(checkpoints.read(), "resource", "checkpoint_num")
        assert stored_rows == [("orders", None), ("orders", 100), ("products", 0)]
        checkpoints.upsert(create_df(spark, [], CHECKPOINTS))


@pytest.mark.parametrize(
    "bad_rows",
    [
        [make_checkpoint()],
        [make_checkpoint(checkpoint_ts=utc_datetime(1), checkpoint_num=1)],
        [make_checkpoint(checkpoint_ts=utc_datetime(1))] * 2,
    ],
    ids=["neither", "both", "twice"],
)
def test_checkpoint_must_have_exactly_one_value(spark, warehouse, shop, bad_rows):
    invalid_df = create_df(spark, bad_rows, CHECKPOINTS)
    with pytest.raises(Exception, match="exactly one value"):
        warehouse.checkpoints.upsert(invalid_df)
    with pytest.raises(ValueError):
        pending_rows(invalid_df, "shop_db", {ORDERS: shop.changes(ORDERS)}, {})
    assert rows(warehouse.checkpoints.read()) == []


def test_checkpoint_upsert_rejects_wrong_column_types(spark, warehouse):
    wrong_type_df = create_df(spark, [], CHECKPOINTS).selectExpr(
        "* EXCEPT (checkpoint_num)", "'7' AS checkpoint_num"
    )
    with pytest.raises(TypeError):
        warehouse.checkpoints.upsert(wrong_type_df)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_source_changes_round_trip_through_bronze(spark, shop_export, entity):
    result_df = getattr(queries, f"ingest_{entity.name}")(spark, shop_export)
    columns = entity.source_schema.names
    expected_sql = f"""
        SELECT {", ".join(columns)},
               id NOT IN (SELECT id FROM ({cross_check_sql("valid_source_rows")}) WHERE resource = '{entity.name}'),
               max(updated_at) OVER ()
        FROM src_{entity.name} WHERE updated_at > '2026-09-01 00:00:00+00'"""
    assert rows(result_df, *columns, "rejected", "watermark") == rows(
        run_in_duckdb(shop_export, expected_sql)
    )

    [(previous_max_id,)] = rows(
        run_in_duckdb(
            shop_export, f"SELECT max(ingestion_id) FROM bronze_{entity.name}"
        )
    )
    assert rows(
        result_df,
        f"min(ingestion_id) > {previous_max_id}",
        "count(DISTINCT ingestion_id) = count(*)",
    ) == [(True, True)]


def test_ingestion_run_also_validates_backlog(spark, warehouse, tmp_path):
    backlog = landed(
        record(ORDERS, 1, status="lost"), record(ORDERS, 2), at=utc_datetime(1, month=6)
    )
    export_dir = write_export(
        tmp_path / "export",
        bronze_orders=backlog,
        src_orders=[record(ORDERS, 3, utc_datetime(1, month=10))],
    )
    with patch("tallyhouse.queries.trial.empty_warehouse", return_value=warehouse):
        assert rows(queries.ingest_orders(spark, export_dir), "id", "rejected") == [
            (3, False)
        ]
    assert rows(warehouse.quarantine.read(), "resource_pk") == [("1",)]
    assert rows(warehouse.ledger.read(), "sum(rows_inspected)") == [(3,)]


def test_extraction_defaults_to_watermark_from_export_metadata(spark, tmp_path):
    export_dir = write_export(
        tmp_path,
        src_shipments=[
            record(SHIPMENTS, n, delivered_at=utc_datetime(n)) for n in (4, 5, 6)
        ],
    )
    (tmp_path / "export.json").write_text('{"warehouse_time": "2026-01-05"}')
    assert rows(queries.extract_incremental(spark, export_dir), "id") == [(6,)]
    assert queries.extract_incremental(spark, export_dir, watermark=None).count() == 3
