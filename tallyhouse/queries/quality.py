"""Data quality tests and audits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS, SHIPMENTS
from tallyhouse.expectations import META_TESTS, SOURCE_TESTS, WAREHOUSE_TESTS
from tallyhouse.frames import union_all
from tallyhouse.operators import audits, star
from tallyhouse.operators.quality import grain, run_tests
from tallyhouse.scratch import StagedData, stage
from tallyhouse.session import run_concurrently, map_concurrently
from tallyhouse.sources.export import Export


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared not-null tests on every layer of the warehouse."""
    return _run_warehouse_tests(Export(spark, data_dir), "not_null")


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared uniqueness tests on every layer of the warehouse."""
    return _run_warehouse_tests(Export(spark, data_dir), "unique")


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run referential integrity tests for fact keys without a dimension row and orphaned silver rows."""
    return _run_warehouse_tests(Export(spark, data_dir), "relationships")


def dq_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the source tables against their database constraints, which files do not enforce."""
    source = Export(spark, data_dir).source
    return run_tests(
        {f"src_{entity.name}": source.changes(entity) for entity in ENTITIES},
        SOURCE_TESTS,
    )


def dq_meta_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the key and status constraints of the quarantine and the run ledger."""
    export = Export(spark, data_dir)
    tables = {"quarantine": export.quarantine(), "run_ledger": export.run_ledger()}
    return run_tests(tables, META_TESTS).drop("column_name")


def dq_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fact table has one row per business key. Dimension lookups add no rows, so they are skipped."""
    export = Export(spark, data_dir)
    orders, items, shipments = (
        export.current(entity, "order_id")
        for entity in (ORDERS, ORDER_ITEMS, SHIPMENTS)
    )
    return grain(
        "fct_orders", star.orders_with_shipments(orders, shipments), "order_id"
    ).unionByName(
        grain("fct_order_items", star.items_with_orders(items, orders), "order_item_id")
    )


def unmatched_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why rows are dropped from the fact tables, map to an unknown member or have no date key."""
    export = Export(spark, data_dir)
    orders, history = run_concurrently(
        spark,
        lambda: stage(export.current(ORDERS, "customer_id", "order_date")).rows,
        lambda: export.customer_history("customer_id"),
    )
    return audits.unmatched_rows(
        orders,
        export.current(ORDER_ITEMS, "order_id", "product_id"),
        export.current(SHIPMENTS, "order_id"),
        export.current(PRODUCTS, "product_id"),
        history,
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source deletes and changes missed by watermark-based extraction."""
    export = Export(spark, data_dir)
    return union_all(
        audits.reconcile(
            export.source.changes(entity),
            export.current(entity),
            entity,
            export.times.warehouse_time,
        )
        for entity in ENTITIES
    )


def ingestion_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, ID range, watermark and quarantined row count of each ingestion batch."""
    export = Export(spark, data_dir)
    return audits.landing_stats(export.logs(), export.quarantine())


def bronze_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new, updated, late-arriving and duplicate bronze rows."""
    return audits.daily_arrivals(Export(spark, data_dir).logs())


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys and JSON types over time to detect schema drift, since new columns are ingested silently."""
    return audits.schema_drift(Export(spark, data_dir).logs())


def landing_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source-to-bronze latency percentiles with each entity's freshness target."""
    return audits.landing_lag(Export(spark, data_dir).logs())


def _run_warehouse_tests(export: Export, rule: str) -> DataFrame:
    """Run the declared tests for one rule. Silver is materialized once; only the tested gold columns are computed."""
    spark = export.spark
    *staged_silver, history = run_concurrently(
        spark,
        *(partial(stage, export.current(entity)) for entity in ENTITIES),
        partial(_stage_customer_history, export),
    )
    tables = {"quarantine": export.quarantine(), "customers_snapshot": history.rows}
    for entity, silver in zip(ENTITIES, staged_silver):
        tables |= {
            f"bronze_{entity.name}": export.bronze(entity),
            f"silver_{entity.name}": silver.rows,
        }
    tables |= zip(
        star.MODELS,
        map_concurrently(
            spark, star.MODELS, partial(star.build, spark, silver=tables.get)
        ),
    )
    return run_tests(tables, [test for test in WAREHOUSE_TESTS if test.rule == rule])


def _stage_customer_history(export: Export) -> StagedData:
    return stage(export.customer_history())
