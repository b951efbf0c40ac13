"""Run the streaming jobs against an export's tables.

Each table is replayed in three time slices, and the job restarts from its checkpoint for each. Bronze logs are
tailed the same way as live logs. Other tables arrive as files, newest first, to simulate an out-of-order feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    SHIPMENTS,
    Entity,
)
from tallyhouse.operators.parsing import parse_fields
from tallyhouse.queries.trial import seed_warehouse_from_export, empty_warehouse
from tallyhouse.sources.export import Export
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.bronze import start_landing, start_validation
from tallyhouse.streaming.health import start_source_health
from tallyhouse.streaming.orders import start_daily_revenue, start_order_tracking
from tallyhouse.streaming.replay import StartJob, replay_logs, replay_table
from tallyhouse.streaming.silver import start_customer_history, start_latest_state

# Replay slice boundaries, as offsets before the export time. The ledger retains only recent runs.
_TABLE_CUTOFF_AGES = (timedelta(days=450), timedelta(days=200))
_LEDGER_CUTOFF_AGES = (timedelta(days=3), timedelta(hours=3))


def stream_landing(
    spark: SparkSession, data_dir: str, entity: Entity = ORDER_ITEMS
) -> DataFrame:
    """Ingest a stream of source rows exactly once across restarts and return the resulting bronze log."""
    export = Export(spark, data_dir)
    warehouse = empty_warehouse(spark)
    job = partial(start_landing, warehouse=warehouse, entity=entity)
    cutoffs = _cuts(export, _TABLE_CUTOFF_AGES)
    replay_table(
        export.source.changes(entity),
        "updated_at",
        cutoffs,
        warehouse.folder / "inbox",
        job,
    )
    ingested = parse_fields(warehouse.bronze(entity).read(), entity.fields)
    return ingested.selectExpr(
        *entity.source_schema.names, "ingestion_id", "ingested_at", "payload"
    )


def stream_validation(
    spark: SparkSession, data_dir: str, entity: Entity = ORDER_ITEMS
) -> DataFrame:
    """Validate a stream of bronze rows and return the new quarantine entries."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export, entities=())
    last_existing_id = warehouse.quarantine.last_entry_id()
    _replay_into_job(
        export, warehouse, partial(start_validation, entity=entity), entity
    )
    error_list_expr = "array_join(transform(errors, e -> concat(coalesce(get(e.loc, 0), ''), ':', e.type)), ',')"
    new_entries = warehouse.quarantine.read().filter(
        f"quarantine_id > {last_existing_id}"
    )
    return new_entries.selectExpr(
        "ingestion_id", "resource_pk", f"{error_list_expr} AS error_list", "status"
    )


def stream_latest_state(
    spark: SparkSession, data_dir: str, entity: Entity = ORDERS
) -> DataFrame:
    """Maintain a silver table from the bronze stream, validating each micro-batch before merging it."""
    export = Export(spark, data_dir)
    warehouse = empty_warehouse(spark)
    _replay_into_job(
        export, warehouse, partial(start_latest_state, entity=entity), entity
    )
    return warehouse.silver(entity).read()


def stream_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 customer history from the bronze stream."""
    export = Export(spark, data_dir)
    warehouse = empty_warehouse(spark)
    _replay_into_job(export, warehouse, start_customer_history, CUSTOMERS)
    history = warehouse.history.read()
    return history.selectExpr(
        "customer_id",
        "valid_from",
        "valid_to",
        "bronze_ingestion_id",
        *CUSTOMER_ATTRIBUTES,
    )


def stream_order_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's status and shipment progress from the order and shipment streams."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export, entities=())
    _replay_into_job(export, warehouse, start_order_tracking, ORDERS, SHIPMENTS)
    return warehouse.table("order_tracking")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue totals from the order and order item streams."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export, entities=())
    _replay_into_job(export, warehouse, start_daily_revenue, ORDERS, ORDER_ITEMS)
    return warehouse.table("daily_revenue")


def stream_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each source's health and readiness from the run ledger stream."""
    export = Export(spark, data_dir)
    warehouse = empty_warehouse(spark)
    job = partial(start_source_health, warehouse=warehouse)
    cutoffs = _cuts(export, _LEDGER_CUTOFF_AGES)
    replay_table(
        export.run_ledger(), "started_at", cutoffs, warehouse.folder / "inbox", job
    )
    return warehouse.table("source_health")


def _cuts(export: Export, ages: Sequence[timedelta]) -> list[datetime]:
    return [export.times.warehouse_time - age for age in ages]


def _replay_into_job(
    export: Export, warehouse: Warehouse, start_job: StartJob, *entities: Entity
) -> None:
    replay_logs(
        export,
        warehouse,
        entities,
        _cuts(export, _TABLE_CUTOFF_AGES),
        partial(start_job, warehouse=warehouse),
    )
