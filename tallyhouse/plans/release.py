"""Release incorrectly quarantined rows into silver.

A quarantine entry permanently excludes its bronze row, regardless of the entry's status. The payload of a
revalidated entry is therefore re-ingested, unchanged, as a new row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.entities import Entity
from tallyhouse.operators.quarantine import (
    join_entries_to_bronze,
    classify_revalidated_rows,
)
from tallyhouse.operators.skew import join_parent
from tallyhouse.plans.ingestion import finish_pending_landing
from tallyhouse.plans.transform import merge_new_rows
from tallyhouse.plans.validation import validate_new_rows
from tallyhouse.scratch import stage
from tallyhouse.sources.warehouse import Warehouse


def release_revalidated(
    warehouse: Warehouse, entity: Entity, as_of: datetime, validate: bool = True
) -> DataFrame:
    """Re-ingest and merge revalidated bronze rows that would be current had they not been quarantined.

    For each revalidated entry with a matching bronze row, returns ``ingestion_id``, ``entity_id``, ``outcome`` (see
    :func:`~tallyhouse.operators.quarantine.classify_revalidated_rows`) and the id's resulting ``silver_updated_at``.
    Silver is updated first, so a rerun sees a released row as superseded by its own copy, even after an interruption.
    If ``validate`` is false, any validation backlog is merged unvalidated. The watermark is not advanced.
    """
    bronze = warehouse.bronze(entity)
    silver = warehouse.silver(entity)

    def update_silver() -> None:
        if validate:
            validate_new_rows(warehouse, entity, as_of)
        merge_new_rows(warehouse, entity, bronze.last_landing().last_id)

    finish_pending_landing(warehouse, entity)
    update_silver()
    revalidated_ids = (
        warehouse.quarantine.read_log(entity)
        .filter("status = 'revalidated'")
        .select("ingestion_id")
    )
    outcomes = stage(
        classify_revalidated_rows(
            join_entries_to_bronze(bronze.read(), revalidated_ids.distinct()),
            silver.read(),
            entity,
        )
    ).rows
    if bronze.land_again(
        outcomes.filter("outcome IN ('inserted', 'updated')"), as_of, origin="release"
    ):
        update_silver()

    silver_timestamps = silver.read().selectExpr(
        f"{entity.key} AS entity_id", "updated_at AS silver_updated_at"
    )
    return join_parent(outcomes.drop("payload"), silver_timestamps, "entity_id")
