"""Streaming jobs that ingest rows into bronze and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.entities import Entity
from tallyhouse.functions.times import now
from tallyhouse.operators.validation import flag_valid_rows, select_rejected_rows
from tallyhouse.scratch import stage
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import Stream, start, stream_folder


def start_landing(
    rows: DataFrame, warehouse: Warehouse, entity: Entity, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch of source rows to the entity's bronze log exactly once."""
    log = warehouse.bronze(entity)

    def ingest_batch(batch_df: DataFrame, batch_name: str) -> None:
        if log.last_landing().origin != batch_name:
            log.land(batch_df, now(), batch_name)

    return start(
        rows, stream_folder(warehouse, f"landing_{entity.name}"), ingest_batch, every
    )


def start_validation(
    bronze: Stream, warehouse: Warehouse, entity: Entity, every: str | None = None
) -> StreamingQuery:
    """Quarantine invalid bronze rows as they arrive, skipping those that already have an entry."""

    def validate_batch(batch_df: DataFrame, _batch_name: str) -> None:
        quarantine_invalid(
            flag_valid_rows(batch_df, entity.contract).filter("NOT is_valid"),
            warehouse,
            entity,
        )

    return start(
        bronze,
        stream_folder(warehouse, f"validation_{entity.name}"),
        validate_batch,
        every,
    )


def quarantine_invalid(
    flagged_df: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataFrame:
    """Quarantine the rows flagged as invalid, and return the staged batch so it need not be parsed again."""
    staged_batch = stage(
        flagged_df.selectExpr(
            "* EXCEPT (payload)", "IF(is_valid, NULL, payload) AS payload"
        ),
        first_invalid="min(IF(is_valid, NULL, ingestion_id))",
    )
    if (first_invalid_id := staged_batch.measured["first_invalid"]) is not None:
        rejected_df = select_rejected_rows(staged_batch.rows, entity.contract)
        warehouse.quarantine.add(rejected_df, entity, now(), after=first_invalid_id - 1)
    return staged_batch.rows
