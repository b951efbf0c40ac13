"""Schemas and status values for the tables shared by all entities."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INGESTION = "ingestion"
VALIDATION = "validation"

RUN_STATUSES = ("running", "success", "failed")
RESOLVED_STATUSES = ("revalidated", "superseded", "wont_fix")
QUARANTINE_STATUSES = ("open", *RESOLVED_STATUSES)

SOURCE_KEY = ("source_system", "resource")
CHECKPOINT_KEY = ("stage", *SOURCE_KEY)
ATTEMPT_KEY = ("run_id", "task_id", "try_number")

_STRING = StringType()
_LONG = LongType()
_TIMESTAMP = TimestampType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BRONZE = _struct(ingestion_id=_LONG, ingested_at=_TIMESTAMP, payload=_STRING)

QUARANTINE = _struct(
    quarantine_id=_LONG,
    source_system=_STRING,
    resource=_STRING,
    resource_pk=_STRING,
    bronze_table=_STRING,
    ingestion_id=_LONG,
    errors=ArrayType(_struct(type=_STRING, loc=ArrayType(_STRING), msg=_STRING)),
    status=_STRING,
    quarantined_at=_TIMESTAMP,
    resolved_at=_TIMESTAMP,
)

CHECKPOINTS = _struct(
    stage=_STRING,
    source_system=_STRING,
    resource=_STRING,
    checkpoint_ts=_TIMESTAMP,
    checkpoint_num=_LONG,
    updated_at=_TIMESTAMP,
)

RUN_LEDGER = _struct(
    run_id=_STRING,
    dag_id=_STRING,
    task_id=_STRING,
    try_number=IntegerType(),
    stage=_STRING,
    source_system=_STRING,
    resource=_STRING,
    status=_STRING,
    started_at=_TIMESTAMP,
    finished_at=_TIMESTAMP,
    rows_extracted=_LONG,
    rows_loaded=_LONG,
    rows_inspected=_LONG,
    rows_rejected=_LONG,
    watermark=_TIMESTAMP,
    error_message=_STRING,
)

START_EVENT_COLUMNS = ("started_at", "dag_id", "stage", *SOURCE_KEY)
END_EVENT_COLUMNS = (
    "finished_at",
    "status",
    "rows_extracted",
    "rows_loaded",
    "rows_inspected",
    "rows_rejected",
    "watermark",
    "error_message",
)
START_EVENTS = StructType(
    [RUN_LEDGER[name] for name in (*ATTEMPT_KEY, *START_EVENT_COLUMNS)]
)
END_EVENTS = StructType(
    [RUN_LEDGER[name] for name in (*ATTEMPT_KEY, *END_EVENT_COLUMNS)]
)

TEST_RESULTS = _struct(
    table_name=_STRING,
    column_name=_STRING,
    rule=_STRING,
    failures=_LONG,
    tested_at=_TIMESTAMP,
)

CHECK_RESULTS = _struct(
    name=_STRING,
    source_system=_STRING,
    resource=_STRING,
    observed_value=DoubleType(),
    threshold=DoubleType(),
    triggered=BooleanType(),
    detail=_STRING,
    checked_at=_TIMESTAMP,
)
