"""Watermark-based incremental extraction of source rows and their conversion to bronze rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.entities import Entity
from tallyhouse.frames import add_unique_ids, union_all
from tallyhouse.functions import payloads
from tallyhouse.functions.sql import literal, quoted
from tallyhouse.schemas import BRONZE

Logs = Mapping[Entity, DataFrame]


def extract(
    df: DataFrame, watermark: datetime | int | None = None, column: str = "updated_at"
) -> DataFrame:
    """Return the rows whose ``column`` is strictly greater than the watermark, or all rows if there is no watermark.

    The filter is pushed down to the Parquet or JDBC scan. Deletes, and updates that leave the column unchanged,
    are not captured.
    """
    return (
        df
        if watermark is None
        else df.filter(f"{quoted(column)} > {literal(watermark)}")
    )


def encode_payloads(df: DataFrame, watermark_column: str = "updated_at") -> DataFrame:
    """Encode all columns of each source row into a ``payload`` and return it with the row's ``watermark``."""
    return df.selectExpr(
        f"{payloads.encode(df.schema)} AS payload",
        f"CAST({quoted(watermark_column)} AS TIMESTAMP) AS watermark",
    )


def to_bronze(encoded: DataFrame, after_id: int, ingested_at: datetime) -> DataFrame:
    """Convert payloads to bronze rows with ids greater than ``after_id``, preserving any extra columns."""
    return add_unique_ids(encoded, "_row_no").selectExpr(
        f"{after_id}L + 1 + _row_no AS ingestion_id",
        f"{literal(ingested_at)} AS ingested_at",
        "* EXCEPT (_row_no)",
    )


def filter_by_ingestion_id(
    df: DataFrame, after: int | None = None, up_to: int | None = None
) -> DataFrame:
    """Return the rows where ``after < ingestion_id <= up_to``. Both bounds are optional."""
    df = extract(df, after, "ingestion_id")
    return df if up_to is None else df.filter(f"ingestion_id <= {literal(up_to)}")


def union_logs(logs: Logs) -> DataFrame:
    """Union bronze logs, adding a ``bronze_table`` column that identifies each row's table."""
    return union_all(
        log.selectExpr(f"{literal(entity.name)} AS bronze_table", *BRONZE.names)
        for entity, log in logs.items()
    )
