"""Recover changes missed by watermark-based extraction without re-ingesting the full table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.entities import Entity
from tallyhouse.operators.audits import reconcile
from tallyhouse.operators.extraction import encode_payloads, to_bronze
from tallyhouse.operators.validation import flag_valid_rows
from tallyhouse.plans.ingestion import finish_pending_landing
from tallyhouse.plans.transform import merge_new_rows
from tallyhouse.plans.validation import validate_new_rows
from tallyhouse.scratch import stage
from tallyhouse.sources.operational import Source
from tallyhouse.sources.warehouse import Warehouse


def repair(
    warehouse: Warehouse, source: Source, entity: Entity, as_of: datetime
) -> DataFrame:
    """Re-ingest and merge source rows that are missing, stale or different in silver.

    Returns the findings of :func:`~tallyhouse.operators.audits.reconcile` with a ``repaired`` flag. Rows deleted
    at the source or newer in silver are left unchanged. Invalid rows are skipped, since every repair would only
    quarantine them again. The repair is idempotent and does not advance the watermark.
    """
    watermark = finish_pending_landing(warehouse, entity).position
    if watermark is None:
        raise ValueError(f"{entity.name} has never been ingested")
    bronze = warehouse.bronze(entity)
    silver = warehouse.silver(entity)

    def update_silver() -> int:
        cursor = validate_new_rows(warehouse, entity, as_of).cursor_after
        merge_new_rows(warehouse, entity, cursor)
        return cursor

    cursor_before_repair = update_silver()
    source_rows = source.changes(entity)
    findings = stage(reconcile(source_rows, silver.read(), entity, watermark)).rows
    ids_to_repair = findings.filter(
        "finding IN ('missing', 'stale', 'differs')"
    ).selectExpr("entity_id AS id")
    rows_to_repair = stage(source_rows.join(ids_to_repair, "id", "left_semi")).rows
    valid_rows = flag_valid_rows(
        to_bronze(encode_payloads(rows_to_repair), 0, as_of), entity.contract
    ).filter("is_valid")
    if bronze.land(
        rows_to_repair.join(valid_rows, "id", "left_semi"), as_of, origin="repair"
    ):
        update_silver()

    repaired_rows = silver.read().filter(
        f"bronze_ingestion_id > {cursor_before_repair}"
    )
    repaired_flags = repaired_rows.selectExpr(
        f"{entity.key} AS entity_id", "true AS repaired"
    )
    return findings.join(repaired_flags, "entity_id", "left").selectExpr(
        *findings.columns, "repaired IS TRUE AS repaired"
    )
