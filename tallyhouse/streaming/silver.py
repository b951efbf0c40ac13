"""Bronze-to-silver streaming jobs. Each validates its own batches, so it cannot run ahead of a validation job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.entities import CUSTOMERS, Entity
from tallyhouse.operators.silver import select_valid_rows
from tallyhouse.operators.validation import flag_valid_rows
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.bronze import quarantine_invalid
from tallyhouse.streaming.runner import Stream, start, stream_folder


def start_latest_state(
    bronze: Stream, warehouse: Warehouse, entity: Entity, every: str | None = None
) -> StreamingQuery:
    """Upsert a bronze stream into the entity's silver table. A late row never overwrites a newer version."""

    def upsert_batch(batch_df: DataFrame, _batch_name: str) -> None:
        warehouse.silver(entity).merge(_validate_batch(batch_df, warehouse, entity))

    return start(
        bronze, stream_folder(warehouse, f"latest_{entity.name}"), upsert_batch, every
    )


def start_customer_history(
    bronze: Stream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the customer history with one snapshot per ingestion batch, regardless of micro-batch boundaries."""

    def update_history(batch_df: DataFrame, _batch_name: str) -> None:
        warehouse.history.extend(_validate_batch(batch_df, warehouse, CUSTOMERS))

    return start(
        bronze, stream_folder(warehouse, "customer_history"), update_history, every
    )


def _validate_batch(
    batch_df: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataFrame:
    return select_valid_rows(
        quarantine_invalid(
            flag_valid_rows(batch_df, entity.contract), warehouse, entity
        ),
        entity,
    )
