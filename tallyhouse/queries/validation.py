"""Validate bronze logs against data contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    Contract,
    Entity,
    Field,
    Rule,
)
from tallyhouse.frames import create_literal_df
from tallyhouse.functions.kinds import DATETIME, INT, text_matching
from tallyhouse.functions.sql import literal
from tallyhouse.operators.extraction import filter_by_ingestion_id
from tallyhouse.operators.validation import (
    NOT_AN_OBJECT_ERROR,
    explode_errors,
    validate,
)
from tallyhouse.plans.validation import catch_up, validate_new_rows
from tallyhouse.queries.trial import seed_warehouse_from_export
from tallyhouse.session import map_concurrently
from tallyhouse.sources.export import Export
from tallyhouse.sources.ledger import Run

STRICT_SHIPMENTS = Contract(
    fields=(
        Field("order_id", INT),
        Field(
            "carrier",
            text_matching("(?s)(?! ).++(?<! )", "a name without surrounding spaces"),
        ),
        Field("shipped_at", DATETIME, nullable=True),
        Field("delivered_at", DATETIME, nullable=True),
    ),
    rules=(
        Rule(
            "delivered_unshipped",
            ("shipped_at", "delivered_at"),
            "delivered_at IS NULL OR shipped_at IS NOT NULL",
        ),
        Rule(
            "delivered_early",
            ("shipped_at", "delivered_at"),
            "delivered_at >= shipped_at",
        ),
    ),
)


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract violations in the unvalidated customer payloads."""
    return backlog_errors(spark, data_dir, CUSTOMERS)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract violations in the unvalidated product payloads."""
    return backlog_errors(spark, data_dir, PRODUCTS)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract violations in the unvalidated order payloads."""
    return backlog_errors(spark, data_dir, ORDERS)


def validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract violations in the unvalidated order item payloads."""
    return backlog_errors(spark, data_dir, ORDER_ITEMS)


def validate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contract violations in the unvalidated shipment payloads."""
    return backlog_errors(spark, data_dir, SHIPMENTS)


def backlog_errors(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Validate the bronze rows after the log's cursor and return one row per invalid field."""
    export = Export(spark, data_dir)
    return explode_errors(
        validate(
            filter_by_ingestion_id(export.bronze(entity), export.cursor(entity)),
            entity.contract,
        )
    )


def validate_custom_contract(
    spark: SparkSession,
    data_dir: str,
    entity: Entity = SHIPMENTS,
    contract: Contract = STRICT_SHIPMENTS,
) -> DataFrame:
    """Return each bronze row's field and rule violations under a custom contract (strict shipments by default)."""
    errors = explode_errors(validate(Export(spark, data_dir).bronze(entity), contract))
    rule_expr = f"IF(error_type = {literal(NOT_AN_OBJECT_ERROR)}, 'object', coalesce(nullif(field, ''), error_type))"
    return errors.selectExpr("ingestion_id", f"{rule_expr} AS rule")


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rows after each log's cursor, quarantine the failures, and report the counts."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export)
    run = Run()

    def validate_entity(entity: Entity) -> dict:
        result = validate_new_rows(warehouse, entity, export.times.warehouse_time, run)
        return {"bronze_table": entity.name, **vars(result)}

    return create_literal_df(
        spark,
        map_concurrently(spark, ENTITIES, validate_entity),
        """bronze_table STRING, cursor_before BIGINT, rows_inspected BIGINT, rows_rejected BIGINT,
           entries_added BIGINT, cursor_after BIGINT""",
    )


def validation_catch_up(
    spark: SparkSession, data_dir: str, entity: Entity = ORDERS
) -> DataFrame:
    """Validate a log's backlog in separately committed monthly batches and return metrics for each."""
    export = Export(spark, data_dir)
    steps = catch_up(
        seed_warehouse_from_export(export, [entity], quarantine=False),
        entity,
        export.times.warehouse_time,
    )
    return create_literal_df(
        spark,
        [
            {"round_no": round_no, **vars(step), **vars(step.validated)}
            for round_no, step in enumerate(steps, start=1)
        ],
        """round_no INT, landing_month DATE, cursor_before BIGINT, cursor_after BIGINT, rows_inspected BIGINT,
           rows_rejected BIGINT, rows_left BIGINT""",
    )
