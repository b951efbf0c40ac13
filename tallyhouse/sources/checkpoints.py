"""The checkpoint table, which stores one position per stage and source."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import IntegralType, NullType, TimestampType

from tallyhouse.files import Location
from tallyhouse.frames import create_literal_df, alias_exprs
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import from_micros, now, to_micros
from tallyhouse.operators.progress import Position, decode_position
from tallyhouse.schemas import CHECKPOINT_KEY, CHECKPOINTS
from tallyhouse.scratch import scratch_scope, stage
from tallyhouse.sources.tables import MetadataRecord, Table


@dataclass(frozen=True)
class Checkpoint:
    """A stage's position in a source. The defaults represent a source the stage has not processed yet."""

    position: Position | None = None
    revision: int | None = None
    """Changes on every write, even if the position is unchanged."""


class CheckpointStore:
    """Checkpoint storage with last-write-wins semantics, even if the new position is lower.

    A job's checkpoint is a single row, so it is stored in its own metadata record. Reading or writing that record
    needs no Spark job, and jobs on different sources do not conflict. :meth:`upsert` writes checkpoints in bulk
    to a Parquet table, merging in the individual records as of that write.
    """

    def __init__(self, folder: Location, source_system: str) -> None:
        self.folder = folder
        self.source_system = source_system
        self._bulk = Table(folder / "bulk", CHECKPOINTS)

    def get(self, stage: str, resource: str) -> Checkpoint:
        """Return the checkpoint, raising if the stored position has the wrong type for the stage."""
        key = [stage, self.source_system, resource]
        record = self._single(key).notes()
        is_current = record.get("bulk_version") == self._bulk.version()
        values = (
            record.get("values")
            if is_current
            else _get_checkpoint_values(self._bulk.read(), key)
        )
        if values is None:
            return Checkpoint()
        micros, number, revision = values
        return Checkpoint(decode_position(stage, micros, number), revision)

    def set(self, stage: str, resource: str, position: Position) -> Checkpoint:
        if isinstance(position, bool) or not isinstance(position, Position):
            raise TypeError(
                f"a checkpoint is a timestamp or an integer, not {position!r}"
            )
        key = [stage, self.source_system, resource]
        revision = to_micros(now())
        micros, number = (
            (to_micros(position), None)
            if isinstance(position, datetime)
            else (None, position)
        )
        self._single(key).write(
            key=key,
            values=[micros, number, revision],
            bulk_version=self._bulk.version(),
        )
        return Checkpoint(position, revision)

    def read(self) -> DataFrame:
        updates = []
        for name in self.folder.names():
            record = MetadataRecord(self.folder / name).notes()
            if "key" in record and record["bulk_version"] == self._bulk.version():
                micros, number, revision = record["values"]
                updates.append(
                    (*record["key"], from_micros(micros), number, from_micros(revision))
                )
        return _upsert_checkpoints(
            self._bulk.read(),
            create_literal_df(self.folder.spark, updates, CHECKPOINTS),
        )

    def upsert(self, checkpoints: DataFrame) -> None:
        """Upsert checkpoints by key. Each row must set exactly one of ``checkpoint_ts`` and ``checkpoint_num``."""
        for name, expected_type in (
            ("checkpoint_ts", TimestampType),
            ("checkpoint_num", IntegralType),
        ):
            if not isinstance(
                actual_type := checkpoints.schema[name].dataType,
                (expected_type, NullType),
            ):
                raise TypeError(
                    f"a checkpoint is a timestamp or an integer, but {name} is {actual_type.simpleString()}"
                )
        has_single_value = (
            "count(*) = 1 AND count(checkpoint_ts) + count(checkpoint_num) = 1"
        )
        error_expr = f"raise_error(concat_ws(' ', 'expected exactly one value for', {', '.join(CHECKPOINT_KEY)}))"
        validated = checkpoints.groupBy(*CHECKPOINT_KEY).agg(
            *alias_exprs(
                checkpoint_ts="CAST(max(checkpoint_ts) AS TIMESTAMP)",
                checkpoint_num="CAST(max(checkpoint_num) AS BIGINT)",
                updated_at=f"IF({has_single_value}, {literal(now())}, {error_expr})",
            )
        )
        with scratch_scope():
            self._bulk.replace(_upsert_checkpoints(self.read(), stage(validated).rows))

    def _single(self, key: list[str]) -> MetadataRecord:
        return MetadataRecord(
            self.folder / "+".join(quote(part, safe="") for part in key)
        )


def _get_checkpoint_values(checkpoints: DataFrame, key: list[str]) -> Row | None:
    matches = checkpoints.filter(
        " AND ".join(
            f"{name} = {literal(value)}" for name, value in zip(CHECKPOINT_KEY, key)
        )
    )
    return matches.selectExpr(
        "unix_micros(checkpoint_ts)", "checkpoint_num", "unix_micros(updated_at)"
    ).first()


def _upsert_checkpoints(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return existing.join(updates, list(CHECKPOINT_KEY), "left_anti").unionByName(
        updates
    )
