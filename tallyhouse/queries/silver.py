"""Silver-layer queries for the latest state of each entity and for customer history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    Entity,
)
from tallyhouse.frames import create_literal_df
from tallyhouse.operators.extraction import filter_by_ingestion_id
from tallyhouse.operators.history import (
    attribute_changes,
    full_history,
    monthly_customer_base,
)
from tallyhouse.operators.silver import compute_change_set, compute_current_rows
from tallyhouse.plans.rebuild import backfill_orders, full_refresh
from tallyhouse.plans.transform import merge_new_rows, snapshot_customers
from tallyhouse.queries.trial import seed_warehouse_from_export
from tallyhouse.scratch import stage
from tallyhouse.sources.export import Export


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each customer, computed from the full bronze log."""
    return Export(spark, data_dir).current(CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each product, built by incremental merge."""
    return merge_in_two_runs(spark, data_dir, PRODUCTS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each order, built by incremental merge."""
    return merge_in_two_runs(spark, data_dir, ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each order item, built by incremental merge."""
    return merge_in_two_runs(spark, data_dir, ORDER_ITEMS)


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed record for each shipment, built by incremental merge."""
    return merge_in_two_runs(spark, data_dir, SHIPMENTS)


def merge_in_two_runs(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Build a silver table from the validated part of its bronze log, then merge in the backlog."""
    warehouse = seed_warehouse_from_export(Export(spark, data_dir), [entity])
    for high_watermarks in (warehouse.validated(), warehouse.landed()):
        merge_new_rows(warehouse, entity, high_watermarks[entity.name])
    return warehouse.silver(entity).read()


def silver_change_set(
    spark: SparkSession, data_dir: str, entity: Entity = ORDERS
) -> DataFrame:
    """Return the merge action for each backlog row against a silver table built from the validated rows."""
    export = Export(spark, data_dir)
    bronze = export.bronze(entity)
    quarantine = export.quarantine()
    validated = filter_by_ingestion_id(bronze, up_to=export.cursor(entity))
    target = stage(
        compute_current_rows(validated, quarantine, entity, columns=()),
        last_id="max(bronze_ingestion_id)",
    )
    changes = compute_change_set(
        filter_by_ingestion_id(bronze, target.measured["last_id"]),
        quarantine,
        target.rows,
        entity,
    )
    return changes.withColumnRenamed("bronze_ingestion_id", "ingestion_id")


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five silver tables from bronze and return a row count reconciliation."""
    warehouse = seed_warehouse_from_export(Export(spark, data_dir))
    return create_literal_df(
        spark,
        map(vars, full_refresh(warehouse, warehouse.landed())),
        """resource STRING, bronze_rows BIGINT, quarantined BIGINT, unreadable BIGINT, outdated BIGINT,
           silver_rows BIGINT, max_ingestion_id BIGINT, max_updated_at TIMESTAMP""",
    )


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty silver orders table one quarter at a time and return metrics for each merge."""
    warehouse = seed_warehouse_from_export(Export(spark, data_dir), [ORDERS])
    return create_literal_df(
        spark,
        map(vars, backfill_orders(warehouse, warehouse.landed())),
        """quarter_start DATE, rows_read BIGINT, inserted BIGINT, updated BIGINT, stale BIGINT,
           total_rows BIGINT, pending_count BIGINT""",
    )


def customers_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history from the validated batches, then extend it with the later ones."""
    warehouse = seed_warehouse_from_export(Export(spark, data_dir), [CUSTOMERS])
    for high_watermarks in (warehouse.validated(), warehouse.landed()):
        snapshot_customers(warehouse, high_watermarks[CUSTOMERS.name])
    return warehouse.history.read().drop("ingested_at")


def customer_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild customer history from all versions, including late arrivals, and flag those the snapshots missed."""
    history = full_history(
        Export(spark, data_dir).usable(CUSTOMERS, *CUSTOMER_ATTRIBUTES), CUSTOMERS.key
    )
    return history.selectExpr(
        "customer_id",
        "valid_from",
        "valid_to",
        "bronze_ingestion_id",
        *CUSTOMER_ATTRIBUTES,
        "in_snapshot",
    )


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's attribute changes over time."""
    history = stage(Export(spark, data_dir).customer_history(*CUSTOMER_ATTRIBUTES)).rows
    return attribute_changes(history, CUSTOMERS.key, CUSTOMER_ATTRIBUTES)


def customer_base_over_time(
    spark: SparkSession, data_dir: str, years: int = 2
) -> DataFrame:
    """Count customers per country at the start of each month over the last ``years`` years."""
    export = Export(spark, data_dir)
    today = export.times.warehouse_time.date()
    first_month = date(today.year - years, today.month, 1)
    return monthly_customer_base(
        export.customer_history("country", "is_active"), first_month, today
    )
