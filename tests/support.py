"""Test data builders and result comparison helpers. All names and addresses are fictional."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.entities import Entity
from tallyhouse.files import Location
from tallyhouse.operators.extraction import extract
from tallyhouse.schemas import BRONZE, QUARANTINE, RUN_LEDGER

Record = Mapping[str, Any]


def utc_datetime(
    number: int, hour: int = 0, minute: int = 0, month: int = 1
) -> datetime:
    return datetime(2026, month, number, hour, minute, tzinfo=UTC)


_DEFAULT_FIELD_VALUES = {
    "customers": {
        "email": "mira@shop.example",
        "first_name": "Mira",
        "last_name": "Voss",
        "country": "Norway",
        "city": "Bergen",
        "is_active": True,
        "signup_date": date(2025, 6, 1),
    },
    "products": {
        "sku": "KT-1",
        "name": "Kettle",
        "category": "Kitchen",
        "price": Decimal("24.50"),
    },
    "orders": {
        "customer_id": 1,
        "status": "processing",
        "payment_method": "paypal",
        "order_date": utc_datetime(1),
    },
    "order_items": {
        "order_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": Decimal("10.00"),
    },
    "shipments": {
        "order_id": 1,
        "carrier": "Heron",
        "shipped_at": None,
        "delivered_at": None,
    },
}


def record(
    entity: Entity, key: Any, updated_at: Any = utc_datetime(1), **fields: Any
) -> dict[str, Any]:
    """Build a source row from valid defaults, with ``fields`` as overrides."""
    return {
        "id": key,
        **_DEFAULT_FIELD_VALUES[entity.name],
        "created_at": utc_datetime(1),
        "updated_at": updated_at,
        **fields,
    }


def serialize_payload(payload: Record | str) -> str:
    return payload if isinstance(payload, str) else json.dumps(payload, default=str)


def landed(
    *payloads: Record | str, first_id: int = 1, at: datetime = utc_datetime(20)
) -> list[Record]:
    """Build the bronze rows for a single ingestion batch."""
    numbered = enumerate(payloads, first_id)
    return [
        {"ingestion_id": n, "ingested_at": at, "payload": serialize_payload(payload)}
        for n, payload in numbered
    ]


def make_quarantine_entry(
    number: int, entity: Entity, ingestion_id: int, **fields: Any
) -> Record:
    return {
        "quarantine_id": number,
        "source_system": "shop_db",
        "resource": entity.name,
        "bronze_table": entity.name,
        "ingestion_id": ingestion_id,
        "errors": [],
        "status": "open",
        "quarantined_at": utc_datetime(1),
        **fields,
    }


def attempt(number: int, stage: str = "ingestion", **fields: Any) -> Record:
    """Build a run ledger row for a successful attempt. A higher ``number`` gives a later finish time."""
    return {
        "run_id": f"run-{number}",
        "task_id": stage,
        "try_number": 1,
        "stage": stage,
        "source_system": "shop_db",
        "resource": "orders",
        "status": "success",
        "started_at": utc_datetime(1, number),
        "finished_at": utc_datetime(1, number, 1),
        **fields,
    }


def create_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, records: Iterable[Record], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def write_table(path: Path, records: Iterable[Record], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(records, schema), path)


def create_bronze_df(
    spark: SparkSession, *payloads: Record | str, first_id: int = 1
) -> DataFrame:
    return create_df(spark, landed(*payloads, first_id=first_id), BRONZE)


def create_quarantine_df(spark: SparkSession, *entries: Record) -> DataFrame:
    return create_df(spark, entries, QUARANTINE)


def create_run_ledger_df(spark: SparkSession, *attempts: Record) -> DataFrame:
    return create_df(spark, attempts, RUN_LEDGER)


def create_silver_df(
    spark: SparkSession, entity: Entity, *records: Record, first_id: int = 1
) -> DataFrame:
    silver_rows = [
        {
            "bronze_ingestion_id": ingestion_id,
            **{field.column: row[field.name] for field in entity.fields},
        }
        for ingestion_id, row in enumerate(records, first_id)
    ]
    return create_df(spark, silver_rows, entity.silver_schema)


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.selectExpr(*(columns or "*")).toArrow()
    tuples = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        tuples,
        key=lambda row: [
            (v is not None, repr(v) if isinstance(v, list | dict) else v) for v in row
        ],
    )


def run_in_duckdb(export_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(export_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Doubles use a tolerance because summation order can vary."""
    table = actual.toArrow()
    assert list(zip(table.schema.names, table.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert rows(table) == [
        tuple(
            pytest.approx(value, rel=1e-11) if isinstance(value, float) else value
            for value in row
        )
        for row in rows(expected)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """A job failure injected by a test."""


@contextmanager
def stop_at_call(
    owner: Any, method: str, number: int, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Make ``method`` fail from the ``number``-th call matching ``when`` onward, and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_or_crash(*args: Any, **kwargs: Any) -> Any:
        if when(*args) and next(call_counter) >= number:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, call_or_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def crash_before_commit(
    table_path: str, number: int = 1
) -> AbstractContextManager[None]:
    """Inject a crash between writing a table's files and committing them, and expect the block to raise."""
    return stop_at_call(
        Location, "write_json", number, lambda file, _: f"/{table_path}/" in file.uri
    )


class FakeShopSource:
    """In-memory source tables that a test can modify between runs."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.tables: dict[Entity, dict[int, Record]] = defaultdict(dict)

    def put(self, entity: Entity, *records: Record) -> FakeShopSource:
        self.tables[entity].update({row["id"]: row for row in records})
        return self

    def changes(
        self,
        entity: Entity,
        watermark: datetime | None = None,
        column: str = "updated_at",
    ) -> DataFrame:
        return extract(
            create_df(self.spark, self.tables[entity].values(), entity.source_schema),
            watermark,
            column,
        )
