"""The shop's five entities. Each definition drives extraction, validation, type casting and merging."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.functions.kinds import (
    BOOL,
    DATE,
    DATETIME,
    EMAIL,
    INT,
    MONEY,
    TEXT,
    FieldType,
    one_of,
)
from tallyhouse.schemas import BRONZE

SOURCE_SYSTEM = "shop_db"

# Accepted values for an order's status and payment method.
ORDER_STATUSES = ("processing", "shipped", "delivered", "cancelled", "returned")
PAYMENT_METHODS = ("credit_card", "paypal", "apple_pay", "bank_transfer", "google_pay")


@dataclass(frozen=True)
class Field:
    """A required payload field. Its key must be present even if the value is nullable."""

    name: str
    kind: FieldType
    nullable: bool = False
    non_negative: bool = False
    renamed_to: str | None = None

    @property
    def column(self) -> str:
        """The field's column name in silver."""
        return self.renamed_to or self.name


@dataclass(frozen=True)
class Rule:
    """A SQL condition on the typed values of ``fields``, evaluated only if each field is individually valid.

    As with a CHECK constraint, false violates the rule but null does not.
    """

    name: str
    fields: tuple[str, ...]
    condition: str


@dataclass(frozen=True)
class Contract:
    """The data contract that a payload must satisfy. Undeclared keys are ignored."""

    fields: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()

    def __post_init__(self) -> None:
        names = [field.name for field in self.fields]
        columns = {name.lower() for name in names}
        if not names or len(columns) < len(names):
            raise ValueError("a contract needs at least one field, and each field once")
        if conflicts := columns & {*BRONZE.names, "is_valid"}:
            raise ValueError(
                f"fields become columns next to those of bronze, so none can be named {sorted(conflicts)}"
            )
        for rule in self.rules:
            if unknown_fields := set(rule.fields) - set(names):
                raise ValueError(
                    f"rule {rule.name} names fields outside the contract: {sorted(unknown_fields)}"
                )


ID = Field("id", INT)
CREATED_AT = Field("created_at", DATETIME)
UPDATED_AT = Field("updated_at", DATETIME)


@dataclass(frozen=True)
class Entity:
    """A source table with ``id``, ``created_at`` and ``updated_at`` columns plus its own attributes."""

    name: str
    key: str
    """The name of the ``id`` column in silver."""
    freshness_minutes: int
    """Freshness SLA: the maximum time for a source change to reach the warehouse."""
    attributes: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()

    @property
    def fields(self) -> tuple[Field, ...]:
        return (
            replace(ID, renamed_to=self.key),
            *self.attributes,
            CREATED_AT,
            UPDATED_AT,
        )

    @property
    def contract(self) -> Contract:
        return Contract(self.fields, self.rules)

    @property
    def source_schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.kind.data_type) for field in self.fields]
        )

    @property
    def silver_schema(self) -> StructType:
        columns = [
            StructField(field.column, field.kind.data_type) for field in self.fields
        ]
        return StructType([StructField("bronze_ingestion_id", LongType()), *columns])


CUSTOMERS = Entity(
    "customers",
    key="customer_id",
    freshness_minutes=360,
    attributes=(
        Field("email", EMAIL),
        Field("first_name", TEXT),
        Field("last_name", TEXT),
        Field("country", TEXT),
        Field("city", TEXT, nullable=True),
        Field("is_active", BOOL),
        Field("signup_date", DATE),
    ),
)
PRODUCTS = Entity(
    "products",
    key="product_id",
    freshness_minutes=360,
    attributes=(
        Field("sku", TEXT),
        Field("name", TEXT, renamed_to="product_name"),
        Field("category", TEXT),
        Field("price", MONEY, non_negative=True),
    ),
)
ORDERS = Entity(
    "orders",
    key="order_id",
    freshness_minutes=5,
    attributes=(
        Field("customer_id", INT),
        Field("status", one_of(*ORDER_STATUSES)),
        Field("payment_method", one_of(*PAYMENT_METHODS)),
        Field("order_date", DATETIME),
    ),
)
ORDER_ITEMS = Entity(
    "order_items",
    key="order_item_id",
    freshness_minutes=5,
    attributes=(
        Field("order_id", INT),
        Field("product_id", INT),
        Field("quantity", INT, non_negative=True),
        Field("unit_price", MONEY, non_negative=True),
    ),
)
SHIPMENTS = Entity(
    "shipments",
    key="shipment_id",
    freshness_minutes=15,
    attributes=(
        Field("order_id", INT),
        Field("carrier", TEXT),
        Field("shipped_at", DATETIME, nullable=True),
        Field("delivered_at", DATETIME, nullable=True),
    ),
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, SHIPMENTS)

CUSTOMER_ATTRIBUTES = tuple(field.name for field in CUSTOMERS.attributes)
