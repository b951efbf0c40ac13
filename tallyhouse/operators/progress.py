"""Track checkpoints and pending rows for each stage and source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.entities import Entity
from tallyhouse.frames import alias_exprs, union_all
from tallyhouse.functions.sql import is_in, literal
from tallyhouse.functions.times import from_micros
from tallyhouse.operators.extraction import Logs, extract, union_logs
from tallyhouse.operators.ledger import INGESTION_SUCCEEDED, RECENCY_SORT_KEY
from tallyhouse.schemas import CHECKPOINT_KEY, INGESTION, VALIDATION

Position = datetime | int
"""The ingestion watermark, or the last ingestion id processed by validation."""

_POSITION_TYPES = {
    INGESTION: (datetime, "a timestamp"),
    VALIDATION: (int, "an integer"),
}


def decode_position(
    stage: str, checkpoint_micros: int | None, checkpoint_num: int | None
) -> Position:
    """The position in a checkpoint row, which must have exactly one value, of the type that its stage uses."""
    if (checkpoint_micros is None) == (checkpoint_num is None):
        raise ValueError(
            f"a checkpoint of {stage} must have exactly one of checkpoint_ts and checkpoint_num"
        )
    position = (
        from_micros(checkpoint_micros) if checkpoint_num is None else checkpoint_num
    )
    expected_type, description = _POSITION_TYPES.get(stage, (object, ""))
    if not isinstance(position, expected_type):
        raise TypeError(
            f"a checkpoint of {stage} must be {description}, but {position} is stored"
        )
    return position


def derive_checkpoints(ledger: DataFrame, logs: Logs, source_system: str) -> DataFrame:
    """Derive checkpoints for all sources from the watermark of the latest run that loaded rows and each log's max id.

    The latest run is used even if its watermark is lower, since watermarks are deliberately rewound to re-extract data.
    """
    watermarks = (
        ledger.filter(
            f"{INGESTION_SUCCEEDED} AND rows_loaded > 0 AND watermark IS NOT NULL"
        )
        .groupBy(*CHECKPOINT_KEY)
        .agg(*alias_exprs(checkpoint_ts=f"max_by(watermark, {RECENCY_SORT_KEY})"))
    )
    ingestion_ids = union_logs(logs).selectExpr(
        "bronze_table AS resource", "ingestion_id"
    )
    cursors = ingestion_ids.groupBy("resource").agg(
        *alias_exprs(
            stage=literal(VALIDATION),
            source_system=literal(source_system),
            checkpoint_num="max(ingestion_id)",
        )
    )
    return watermarks.unionByName(cursors, allowMissingColumns=True)


def pending_rows(
    checkpoints: DataFrame,
    source_system: str,
    sources: Mapping[Entity, DataFrame],
    logs: Logs,
) -> DataFrame:
    """Return the source rows pending ingestion and the bronze rows pending validation.

    A stage without a checkpoint starts from the beginning. The positions, two per entity, are inlined as literals
    so that the scans skip already processed data.
    """
    positions = _collect_positions(
        checkpoints, source_system, {entity.name for entity in (*sources, *logs)}
    )

    def select_pending(
        stage: str, entity: Entity, df: DataFrame, cursor_column: str
    ) -> DataFrame:
        pending = extract(df, positions.get((stage, entity.name)), cursor_column)
        return pending.selectExpr(
            f"{literal(stage)} AS stage", f"{literal(entity.name)} AS resource", "*"
        )

    to_ingest = [
        select_pending(
            INGESTION,
            entity,
            df.selectExpr("id AS row_id", "updated_at AS row_time"),
            "row_time",
        )
        for entity, df in sources.items()
    ]
    to_validate = [
        select_pending(
            VALIDATION,
            entity,
            df.selectExpr("ingestion_id AS row_id", "ingested_at AS row_time"),
            "row_id",
        )
        for entity, df in logs.items()
    ]
    return union_all([*to_ingest, *to_validate])


def _collect_positions(
    checkpoints: DataFrame, source_system: str, resources: Iterable[str]
) -> dict[tuple[str, str], Position]:
    matching_checkpoints = checkpoints.filter(
        f"source_system = {literal(source_system)} AND {is_in('stage', _POSITION_TYPES)}"
        f" AND {is_in('resource', sorted(resources))}"
    )
    per_key = matching_checkpoints.groupBy("stage", "resource").agg(
        *alias_exprs(
            copies="count(*)",
            micros="unix_micros(max(checkpoint_ts))",
            number="max(checkpoint_num)",
        )
    )
    positions = {}
    for (
        stage,
        resource,
        checkpoint_count,
        checkpoint_micros,
        checkpoint_num,
    ) in per_key.collect():
        if checkpoint_count > 1:
            raise ValueError(
                f"{stage} of {resource} has {checkpoint_count} checkpoints"
            )
        positions[stage, resource] = decode_position(
            stage, checkpoint_micros, checkpoint_num
        )
    return positions
