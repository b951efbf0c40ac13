"""Transform bronze into silver, build the star schema, and run data quality tests."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.entities import CUSTOMERS, ENTITIES, Entity
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import from_micros, next_monotonic_timestamp, to_micros
from tallyhouse.operators import star
from tallyhouse.plans.monitoring import run_declared_tests
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import run_concurrently, map_concurrently
from tallyhouse.sources.catalog import get_published_schemas, republish
from tallyhouse.sources.silver import MergeResult
from tallyhouse.sources.warehouse import ReadLimits, Warehouse

SILVER_TABLES = (
    *(f"silver_{entity.name}" for entity in ENTITIES),
    "customers_snapshot",
)
DIMENSIONS = ("dim_customer", "dim_product", "dim_date")
FACTS = ("fct_orders", "fct_order_items")
ALL_TABLES = (*SILVER_TABLES, *DIMENSIONS, *FACTS)

# Tables that are scheduled together because their sources share a polling interval.
DIMENSION_TABLES = (
    "silver_customers",
    "silver_products",
    "customers_snapshot",
    "dim_customer",
    "dim_product",
)
ORDER_TABLES = ("silver_orders", "silver_order_items", *FACTS)
SHIPMENT_TABLES = ("silver_shipments",)


@dataclass(frozen=True)
class TransformResult:
    merges: Mapping[str, MergeResult]
    """Merge results keyed by entity name."""
    test_results: DataFrame


def transform(
    warehouse: Warehouse,
    as_of: datetime,
    tables: Collection[str] = ALL_TABLES,
    *,
    horizon: ReadLimits | None = None,
    tested: Collection[str] | None = None,
    snapshot_each_landing: bool = True,
    store_customers: bool = False,
) -> TransformResult:
    """Refresh ``tables``, silver first, then run the data quality tests for ``tested`` (default: ``tables``).

    Bronze is read up to the validation checkpoint unless ``horizon`` overrides it. Current customer records are
    registered as the ``silver_customers`` view; ``store_customers`` also merges them into a backing table, and is
    always enabled for a warehouse published to a catalog. Building a fact also rebuilds any stale dimensions,
    so that all of its foreign keys resolve.
    """
    validate_table_names(tables)
    horizon = horizon or warehouse.validated()
    store_customers = store_customers or get_published_schemas(warehouse) is not None
    entities_to_merge = [
        e
        for e in ENTITIES
        if f"silver_{e.name}" in tables and (store_customers or e is not CUSTOMERS)
    ]
    tasks = [
        partial(merge_new_rows, warehouse, entity, horizon[entity.name])
        for entity in entities_to_merge
    ]
    if "customers_snapshot" in tables:
        taken_at = None if snapshot_each_landing else as_of
        tasks.append(
            partial(snapshot_customers, warehouse, horizon[CUSTOMERS.name], taken_at)
        )
    merges = dict(
        zip(
            (entity.name for entity in entities_to_merge),
            run_concurrently(warehouse.spark, *tasks),
        )
    )

    views = (
        {"silver_customers": register_customers(warehouse, horizon)}
        if "silver_customers" in tables
        else {}
    )
    has_facts = any(name in tables for name in FACTS)
    gold_tables = [
        name
        for name in (*DIMENSIONS, *FACTS)
        if name in tables or (has_facts and name in DIMENSIONS)
    ]
    build_gold(warehouse, *gold_tables)
    republish(warehouse, {*tables, *gold_tables})
    return TransformResult(
        merges,
        run_declared_tests(
            warehouse, tables if tested is None else tested, as_of, views
        ),
    )


def validate_table_names(tables: Collection[str]) -> None:
    if unknown := set(tables) - set(ALL_TABLES):
        raise ValueError(f"no such tables: {sorted(unknown)}")


def merge_new_rows(warehouse: Warehouse, entity: Entity, up_to: int) -> MergeResult:
    """Upsert the bronze rows above the silver table's maximum ``bronze_ingestion_id``.

    The checkpoint is derived from the table, so the two stay consistent after an interruption. The customers table
    materializes the customers view, so it also drops rows that were quarantined after being merged.
    """
    table = warehouse.silver(entity)
    metadata_fn = None
    if entity is CUSTOMERS:
        metadata_fn = partial(
            _quarantine_cursor_metadata, warehouse.quarantine.last_entry_id(entity)
        )
        if warehouse.withdrawn_customers() is not None:
            return table.merge(
                warehouse.customers_view({entity.name: up_to}),
                from_scratch=True,
                notes=metadata_fn,
            )
    state = table.state()
    updates_df = warehouse.usable_rows(entity, state.max_ingestion_id, up_to)
    return state if updates_df is None else table.merge(updates_df, notes=metadata_fn)


def snapshot_customers(
    warehouse: Warehouse,
    up_to: int,
    taken_at: datetime | None = None,
    from_scratch: bool = False,
) -> None:
    """Extend the customer history with one snapshot per new bronze batch, or a single snapshot at ``taken_at``."""
    metadata = {} if from_scratch else warehouse.history.notes()
    up_to = min(up_to, warehouse.bronze(CUSTOMERS).last_landing().last_id)
    updates_df = warehouse.usable_rows(CUSTOMERS, metadata.get("last_id"), up_to)
    if updates_df is None:
        return
    if taken_at is not None:
        taken_at = next_monotonic_timestamp(
            from_micros(metadata.get("taken_at")), taken_at
        )
        updates_df = updates_df.selectExpr(
            "* EXCEPT (ingested_at)", f"{literal(taken_at)} AS ingested_at"
        )
    warehouse.history.extend(
        updates_df,
        from_scratch=from_scratch,
        last_id=up_to,
        taken_at=to_micros(taken_at),
    )


def register_customers(warehouse: Warehouse, horizon: ReadLimits) -> DataFrame:
    customers = warehouse.reopened().customers_view(horizon)
    customers.createOrReplaceTempView("silver_customers")
    return customers


def build_gold(warehouse: Warehouse, *names: str, force: bool = False) -> None:
    """Fully rebuild each named dimension or fact whose silver inputs have changed since its last build.

    When both facts are rebuilt, they share a single lookup of each order's customer version.
    """
    versions = {name: _input_versions(warehouse, name) for name in names}
    to_rebuild = [
        name
        for name in names
        if force or warehouse.gold(name).notes().get("built_from") != versions[name]
    ]
    shared_inputs = {}

    def read_silver(name: str) -> DataFrame:
        return shared_inputs[name] if name in shared_inputs else warehouse.table(name)

    def build_table(name: str) -> None:
        warehouse.gold(name).replace(
            star.build(warehouse.spark, name, read_silver), built_from=versions[name]
        )

    def build_facts() -> None:
        facts = [name for name in to_rebuild if name in FACTS]
        if len(facts) > 1:
            shared_inputs["silver_orders"] = star.prepare_fact_orders(
                read_silver("silver_orders"), read_silver("customers_snapshot")
            )
        map_concurrently(warehouse.spark, facts, build_table)

    with scratch_scope():
        run_concurrently(
            warehouse.spark,
            *(partial(build_table, name) for name in to_rebuild if name not in FACTS),
            build_facts,
        )


def _input_versions(warehouse: Warehouse, name: str) -> list[str | None]:
    _, inputs = star.MODELS[name]
    # Part names sort in write order, so the maximum identifies the last write that changed a table's rows.
    return [max(warehouse.stored(source).parts(), default=None) for source in inputs]


def _quarantine_cursor_metadata(
    last_entry_id: int, _merged: MergeResult
) -> dict[str, int]:
    return {"last_entry_id": last_entry_id}
