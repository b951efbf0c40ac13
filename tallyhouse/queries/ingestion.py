"""Incremental extraction, bronze ingestion and checkpoints."""

from __future__ import annotations

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    SOURCE_SYSTEM,
    Entity,
)
from tallyhouse.frames import union_all
from tallyhouse.functions.sql import literal, quoted
from tallyhouse.operators.audits import future_dated
from tallyhouse.operators.parsing import parse_fields
from tallyhouse.operators.progress import pending_rows, derive_checkpoints
from tallyhouse.plans.drill import simulate_restart
from tallyhouse.plans.ingestion import ingest
from tallyhouse.plans.repair import repair
from tallyhouse.queries.trial import seed_warehouse_from_export, empty_warehouse
from tallyhouse.schemas import INGESTION
from tallyhouse.scratch import scratch_folder
from tallyhouse.session import map_concurrently
from tallyhouse.sources.export import Export


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and health-check the customers that changed since the watermark."""
    return ingest_entity(spark, data_dir, CUSTOMERS)


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and health-check the products that changed since the watermark."""
    return ingest_entity(spark, data_dir, PRODUCTS)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and health-check the orders that changed since the watermark."""
    return ingest_entity(spark, data_dir, ORDERS)


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and health-check the order items that changed since the watermark."""
    return ingest_entity(spark, data_dir, ORDER_ITEMS)


def ingest_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and health-check the shipments that changed since the watermark."""
    return ingest_entity(spark, data_dir, SHIPMENTS)


def ingest_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Run ingestion once and return the new bronze rows with a ``rejected`` flag and the updated watermark."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export, [entity])
    bronze_log = warehouse.bronze(entity)
    previous_max_id = bronze_log.last_landing().last_id
    ingest(warehouse, export.source, entity, export.times.source_time)

    quarantined_df = warehouse.quarantine.read_log(entity, previous_max_id).selectExpr(
        "ingestion_id", "true AS has_entry"
    )
    watermark = warehouse.checkpoints.get(INGESTION, entity.name).position
    return (
        parse_fields(bronze_log.read(previous_max_id), entity.fields)
        .join(quarantined_df, "ingestion_id", "left")
        .selectExpr(
            *entity.source_schema.names,
            "ingestion_id",
            "payload",
            "has_entry IS NOT NULL AS rejected",
            f"{literal(watermark)} AS watermark",
        )
    )


def ingestion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all sources from scratch in four runs, interrupting and retrying the second, and count rows per run."""
    export = Export(spark, data_dir)
    warehouse_uri = scratch_folder(spark).uri
    cutoffs = [export.times.validated_before, export.times.warehouse_time, None, None]

    def run_simulation(entity: Entity) -> DataFrame:
        return simulate_restart(
            spark,
            export.source,
            warehouse_uri,
            entity,
            cutoffs,
            2,
            export.times.source_time,
        )

    return union_all(map_concurrently(spark, ENTITIES, run_simulation))


def extract_incremental(
    spark: SparkSession,
    data_dir: str,
    entity: Entity = SHIPMENTS,
    column: str = "delivered_at",
    watermark: datetime | Literal["stored"] | None = "stored",
) -> DataFrame:
    """Return the rows above ``watermark`` (all rows if None) with the next watermark. Defaults to new deliveries."""
    export = Export(spark, data_dir)
    changes_df = export.source.changes(
        entity,
        export.times.warehouse_time if watermark == "stored" else watermark,
        column,
    )
    return changes_df.withColumn(
        "next_watermark", changes_df.selectExpr(f"max({quoted(column)})").scalar()
    )


def checkpoint_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert checkpoints for all sources from the run ledger and bronze logs, and return the checkpoint table."""
    export = Export(spark, data_dir)
    warehouse = empty_warehouse(spark)
    warehouse.checkpoints.upsert(
        derive_checkpoints(export.run_ledger(), export.logs(), warehouse.source_system)
    )
    return warehouse.checkpoints.read().drop("updated_at")


def checkpoint_pending(
    spark: SparkSession, data_dir: str, never_ingested: Entity = PRODUCTS
) -> DataFrame:
    """Return the rows pending ingestion or validation, treating ``never_ingested`` as having no watermark yet."""
    export = Export(spark, data_dir)
    checkpoints = export.checkpoints().filter(
        f"NOT (stage = {literal(INGESTION)} AND resource = {literal(never_ingested.name)})"
    )
    sources = {entity: export.source.changes(entity) for entity in ENTITIES}
    return pending_rows(checkpoints, SOURCE_SYSTEM, sources, export.logs())


def future_dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows that would advance the watermark into the future and cause later changes to be skipped."""
    export = Export(spark, data_dir)
    as_of = export.times.source_time
    return union_all(
        future_dated(export.source.changes(entity), entity, as_of)
        for entity in ENTITIES
    )


def source_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-ingest and merge changes missed by the watermark, and return each mismatch with its repair status."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export)
    as_of = export.times.source_time
    return union_all(
        map_concurrently(
            spark,
            ENTITIES,
            lambda entity: repair(warehouse, export.source, entity, as_of),
        )
    )
