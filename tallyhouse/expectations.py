"""Data test definitions for each layer of the warehouse."""

from __future__ import annotations

from tallyhouse.entities import ENTITIES, ORDER_STATUSES, PAYMENT_METHODS, Entity
from tallyhouse.operators.quality import (
    DataTest,
    Relationship,
    RowTest,
    Unique,
    accepted_values,
    not_null,
    unique,
)
from tallyhouse.schemas import ATTEMPT_KEY, BRONZE, QUARANTINE_STATUSES, RUN_STATUSES

# Silver columns that no downstream consumer requires to be non-null.
_NULLABLE_SILVER_COLUMNS = {"city", "is_active", "sku", "shipped_at", "delivered_at"}


def _build_bronze_and_silver_tests(entity: Entity) -> list[DataTest]:
    bronze = f"bronze_{entity.name}"
    silver = f"silver_{entity.name}"
    return [
        *not_null(bronze, BRONZE.names),
        Unique(bronze, "ingestion_id"),
        *not_null(
            silver,
            (
                name
                for name in entity.silver_schema.names
                if name not in _NULLABLE_SILVER_COLUMNS
            ),
        ),
        *unique(silver, ["bronze_ingestion_id", entity.key]),
    ]


def _build_source_key_tests(entity: Entity) -> list[DataTest]:
    table = f"src_{entity.name}"
    return [
        *not_null(table, (field.name for field in entity.fields if not field.nullable)),
        Unique(table, "id"),
    ]


WAREHOUSE_TESTS: tuple[DataTest, ...] = (
    *(test for entity in ENTITIES for test in _build_bronze_and_silver_tests(entity)),
    Unique("silver_customers", "email"),
    *not_null(
        "quarantine",
        [
            "quarantine_id",
            "bronze_table",
            "ingestion_id",
            "errors",
            "status",
            "quarantined_at",
        ],
    ),
    Unique("quarantine", "quarantine_id"),
    *not_null(
        "dim_customer",
        ["customer_sk", "customer_id", "is_current", "valid_from", "valid_to"],
    ),
    Unique("dim_customer", "customer_sk"),
    Unique("dim_customer", "customer_id", where="is_current"),
    *not_null("dim_product", ["product_sk", "product_id"]),
    *unique("dim_product", ["product_sk", "product_id"]),
    *not_null(
        "dim_date",
        ["full_date", "date_sk", "day_of_month", "day_of_week", "is_weekend"],
    ),
    *not_null("dim_date", ["month_number", "calendar_quarter", "calendar_year"]),
    *unique("dim_date", ["date_sk", "full_date"]),
    *not_null("fct_orders", ["order_sk", "order_id", "customer_sk", "order_date_sk"]),
    *unique("fct_orders", ["order_sk", "order_id"]),
    Relationship("fct_orders", "customer_sk", "dim_customer", "customer_sk"),
    Relationship("fct_orders", "order_date_sk", "dim_date", "date_sk"),
    Relationship("fct_orders", "shipped_at_sk", "dim_date", "date_sk"),
    Relationship("fct_orders", "delivered_at_sk", "dim_date", "date_sk"),
    *not_null(
        "fct_order_items",
        [
            "order_item_sk",
            "order_item_id",
            "customer_sk",
            "product_sk",
            "order_date_sk",
        ],
    ),
    *unique("fct_order_items", ["order_item_sk", "order_item_id"]),
    Relationship("fct_order_items", "customer_sk", "dim_customer", "customer_sk"),
    Relationship("fct_order_items", "product_sk", "dim_product", "product_sk"),
    Relationship("fct_order_items", "order_date_sk", "dim_date", "date_sk"),
    Relationship("silver_orders", "customer_id", "silver_customers", "customer_id"),
    Relationship("silver_order_items", "order_id", "silver_orders", "order_id"),
    Relationship("silver_order_items", "product_id", "silver_products", "product_id"),
    Relationship("silver_shipments", "order_id", "silver_orders", "order_id"),
)

# Constraints declared by the source database. They are stricter than the data contracts, which allow a zero
# quantity and a delivery before shipment.
SOURCE_TESTS: tuple[DataTest, ...] = (
    *(test for entity in ENTITIES for test in _build_source_key_tests(entity)),
    Unique("src_customers", "email"),
    Unique("src_products", "sku"),
    RowTest("src_products", "price", "not_negative", "price < 0"),
    Relationship("src_orders", "customer_id", "src_customers", "id"),
    accepted_values("src_orders", "status", ORDER_STATUSES),
    accepted_values("src_orders", "payment_method", PAYMENT_METHODS),
    Relationship("src_order_items", "order_id", "src_orders", "id"),
    Relationship("src_order_items", "product_id", "src_products", "id"),
    RowTest("src_order_items", "quantity", "positive", "quantity <= 0"),
    RowTest("src_order_items", "unit_price", "not_negative", "unit_price < 0"),
    Relationship("src_shipments", "order_id", "src_orders", "id"),
    RowTest(
        "src_shipments",
        "delivered_at",
        "needs_shipped",
        "delivered_at IS NOT NULL AND shipped_at IS NULL",
    ),
    RowTest(
        "src_shipments",
        "delivered_at",
        "not_before_shipped",
        "delivered_at < shipped_at",
    ),
)

META_TESTS: tuple[DataTest, ...] = (
    Unique("quarantine", "quarantine_id", rule="primary_key"),
    Unique("quarantine", "bronze_table, ingestion_id", rule="unique_row"),
    accepted_values("quarantine", "status", QUARANTINE_STATUSES, rule="status_domain"),
    RowTest(
        "quarantine",
        "resolved_at",
        "resolution",
        "(status = 'open') <> (resolved_at IS NULL)",
    ),
    Unique("run_ledger", ", ".join(ATTEMPT_KEY), rule="primary_key"),
    accepted_values("run_ledger", "status", RUN_STATUSES, rule="status_domain"),
)
