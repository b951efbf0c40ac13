"""Rebuild tables from bronze with a full refresh or a quarter-by-quarter backfill."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.entities import CUSTOMERS, ENTITIES, ORDERS, Entity
from tallyhouse.frames import alias_exprs
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import from_micros
from tallyhouse.operators.silver import IS_UPSERT, deduplicate_batch, usable_rows
from tallyhouse.plans.monitoring import run_declared_tests
from tallyhouse.plans.transform import (
    DIMENSIONS,
    FACTS,
    build_gold,
    validate_table_names,
    register_customers,
    snapshot_customers,
)
from tallyhouse.session import run_concurrently, map_concurrently
from tallyhouse.sources.catalog import get_published_schemas, republish
from tallyhouse.sources.silver import MergeResult
from tallyhouse.sources.warehouse import ReadLimits, Warehouse


@dataclass(frozen=True)
class RebuildResult:
    """Metrics for a rebuilt table. If the bronze log was counted, ``bronze_rows`` is the sum of the next four counts."""

    resource: str
    bronze_rows: int | None
    quarantined: int | None
    unreadable: int | None
    outdated: int
    silver_rows: int
    max_ingestion_id: int | None
    max_updated_at: datetime | None


@dataclass(frozen=True)
class BackfillStep:
    quarter_start: date
    rows_read: int
    inserted: int
    updated: int
    stale: int
    total_rows: int
    pending_count: int


def full_refresh(
    warehouse: Warehouse,
    horizon: ReadLimits | None = None,
    entities: Sequence[Entity] = ENTITIES,
    count_logs: bool = True,
) -> list[RebuildResult]:
    """Rebuild the entities' silver tables from bronze and the current quarantine, preserving customer history.

    This removes rows that were quarantined after being merged into silver. Computing ``bronze_rows``,
    ``quarantined`` and ``unreadable`` takes an extra scan of each bronze log; they are None unless ``count_logs`` is set.
    """
    horizon = horizon or warehouse.validated()
    results = map_concurrently(
        warehouse.spark,
        entities,
        lambda entity: _rebuild_silver_table(
            warehouse, entity, horizon[entity.name], count_logs
        ),
    )
    if CUSTOMERS in entities:
        register_customers(warehouse, horizon)
    republish(warehouse, [f"silver_{entity.name}" for entity in entities])
    return results


def rebuild_tables(
    warehouse: Warehouse,
    tables: Collection[str],
    as_of: datetime,
    horizon: ReadLimits | None = None,
) -> DataFrame:
    """Rebuild only the named silver and gold tables from scratch, silver first, and return their test results.

    Their existing data is discarded; customer history is rebuilt with one snapshot per ingestion batch. Unknown
    table names are rejected before any writes. Incremental runs can resume from the rebuilt tables.
    """
    validate_table_names(tables)
    horizon = horizon or warehouse.validated()
    entities = [entity for entity in ENTITIES if f"silver_{entity.name}" in tables]
    full_refresh(warehouse, horizon, entities, count_logs=False)
    if "customers_snapshot" in tables:
        snapshot_customers(warehouse, horizon[CUSTOMERS.name], from_scratch=True)
    gold_tables = [name for name in (*DIMENSIONS, *FACTS) if name in tables]
    build_gold(warehouse, *gold_tables, force=True)
    republish(warehouse, tables)
    views = {"silver_customers": warehouse.customers_view(horizon)}
    return run_declared_tests(warehouse, tables, as_of, views)


def backfill_orders(
    warehouse: Warehouse, horizon: ReadLimits | None = None
) -> list[BackfillStep]:
    """Replay the bronze order log into an empty silver table, with one merge per ingestion quarter.

    Each merge commits the progress report together with its rows, so an interrupted backfill resumes at the first
    incomplete quarter and still returns every step. Rows ingested after the first call are left to the regular
    incremental merges.
    """
    table = warehouse.silver(ORDERS)
    if table.state().total_rows and "backfill" not in table.notes():
        raise ValueError("silver orders is neither empty nor being backfilled")
    up_to = table.notes().get("up_to", (horizon or warehouse.validated())[ORDERS.name])
    bronze = warehouse.bronze(ORDERS).read(up_to=up_to)
    per_quarter = bronze.groupBy(*alias_exprs(start="trunc(ingested_at, 'quarter')"))
    quarters = per_quarter.agg(
        *alias_exprs(row_count="count(*)", first_id="min(ingestion_id)")
    ).collect()

    def load_completed_steps() -> list[BackfillStep]:
        return [
            BackfillStep(date.fromisoformat(day), *rest)
            for day, *rest in table.notes().get("backfill", [])
        ]

    def merge_quarter(
        start: date, rows_read: int, first_id: int, completed_steps: list[BackfillStep]
    ) -> None:
        def build_commit_metadata(result: MergeResult) -> dict[str, list]:
            pending_count = (
                completed_steps[-1].pending_count if completed_steps else 0
            ) + result.measured["newly_pending"]
            counts = (
                result.inserted,
                result.updated,
                result.stale,
                result.total_rows,
                pending_count,
            )
            rows = map(
                astuple, [*completed_steps, BackfillStep(start, rows_read, *counts)]
            )
            return {
                "backfill": [[day.isoformat(), *rest] for day, *rest in rows],
                "up_to": up_to,
            }

        pending_after, pending_before = (
            f"count_if({IS_UPSERT} AND {column} = 'processing')"
            for column in ("status", "previous_status")
        )
        first_day = literal(start)
        rows = bronze.filter(
            f"ingested_at >= {first_day} AND ingested_at < add_months({first_day}, 3)"
        )
        table.merge(
            usable_rows(
                rows, warehouse.quarantine.read_log(ORDERS, first_id - 1), ORDERS
            ),
            watch=["status"],
            measures={"newly_pending": f"{pending_after} - {pending_before}"},
            notes=build_commit_metadata,
        )

    for start, row_count, first_id in sorted(quarters):
        completed_steps = load_completed_steps()
        if not completed_steps or start > completed_steps[-1].quarter_start:
            merge_quarter(start, row_count, first_id, completed_steps)
    return load_completed_steps()


def _rebuild_silver_table(
    warehouse: Warehouse, entity: Entity, up_to: int, count_logs: bool
) -> RebuildResult:
    bronze = warehouse.bronze(entity).read(up_to=up_to)
    quarantine_entries = warehouse.quarantine.read_log(entity)
    table = warehouse.silver(entity)
    usable = usable_rows(
        warehouse.rows_to_type(entity, up_to=up_to), quarantine_entries, entity
    )
    max_updated_at_sql = "unix_micros(max(updated_at))"

    def count_bronze_rows() -> tuple:
        if not count_logs:
            return None, None
        quarantined_ids = quarantine_entries.selectExpr(
            "ingestion_id", "true AS has_entry"
        ).distinct()
        return (
            bronze.join(quarantined_ids, "ingestion_id", "left")
            .selectExpr("count(*)", "count(has_entry)")
            .collect()[0]
        )

    def write_table() -> tuple:
        result = table.merge(
            usable, from_scratch=True, measures={"newest": max_updated_at_sql}
        )
        return (
            result.offered,
            result.total_rows,
            result.max_ingestion_id,
            result.measured["newest"],
        )

    def reset_view() -> tuple:
        # With no materialized rows, the view reads all of bronze.
        table.commit_ranges(None, table.ranges())
        latest_rows = deduplicate_batch(usable, entity.key)
        return latest_rows.selectExpr(
            "nvl(sum(offered), 0)",
            "count(*)",
            "max(bronze_ingestion_id)",
            max_updated_at_sql,
        ).collect()[0]

    is_view = entity is CUSTOMERS and not get_published_schemas(warehouse)
    (bronze_rows, quarantined), (usable_count, silver_rows, max_id, max_micros) = (
        run_concurrently(
            warehouse.spark, count_bronze_rows, reset_view if is_view else write_table
        )
    )
    unreadable = bronze_rows - quarantined - usable_count if count_logs else None
    outdated = usable_count - silver_rows
    return RebuildResult(
        entity.name,
        bronze_rows,
        quarantined,
        unreadable,
        outdated,
        silver_rows,
        max_id,
        from_micros(max_micros),
    )
