"""Generate a small edge-case export that still satisfies its key constraints. All data, even malformed text, is synthetic.

IDs and timestamps come from small pools, so ties, duplicates and boundary values are common. IDs are sparse so that
the stored tables span several ID ranges, and ingestion timestamps do not always increase with ingestion IDs.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random
from typing import Any

from tallyhouse.entities import ENTITIES, ORDER_STATUSES, PAYMENT_METHODS, Entity
from tallyhouse.schemas import BRONZE, QUARANTINE, RUN_LEDGER
from tests.support import Record, serialize_payload, write_table

_EXPORT_TIME = datetime(2026, 9, 1, tzinfo=UTC)
_ONE_MICROSECOND = timedelta(microseconds=1)
_IDS = [-7, 0, *range(1, 12), 2**20, 50_000_866, 2**40 + 1]
_BOUNDARY_TIMESTAMPS = [
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2026, 3, 1, tzinfo=UTC),
    _EXPORT_TIME - timedelta(days=7),
    _EXPORT_TIME,
]
_TIMESTAMPS = [
    *(
        boundary + offset * _ONE_MICROSECOND
        for boundary in _BOUNDARY_TIMESTAMPS
        for offset in (-1, 0, 1)
    ),
    *(
        datetime(2024, 7, 1, 9, 30, 20, 250_000, tzinfo=UTC) + timedelta(days=47 * step)
        for step in range(19)
    ),
]
_TEXTS = [
    "Lund",
    "lund",
    " Lund",
    "Lund ",
    "",
    "unknown",
    "Malmö",
    "Malmö",
    'a "b"\t\\\n',
    "\U0001f600",
    "7",
]
_AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.10", "5.00", "5.00", "19.99", "99999999.99", "-3.50")
]
_VALUES_BY_FIELD: dict[str, list[Any]] = {
    "email": [
        *["a@b.example"] * 2,
        "A@b.example",
        "o'x+y@c-d.e.example",
        "k@l.example",
        "a@b",
        "a..b@c.example",
    ],
    "city": [*_TEXTS, None, None],
    "is_active": [True, False],
    "signup_date": [date(2024, 2, 29), date(1999, 12, 31)],
    "price": _AMOUNTS,
    "unit_price": _AMOUNTS,
    "quantity": [0, 1, 1, 2, 3, 2_000_000_000, -1],
    "status": [*ORDER_STATUSES, "processing", "delivered", "Cancelled"],
    "payment_method": [*PAYMENT_METHODS, *PAYMENT_METHODS, "cash"],
    "order_date": [
        *_TIMESTAMPS,
        datetime(1999, 12, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2100, 1, 1, tzinfo=UTC),
    ],
    "shipped_at": [*_TIMESTAMPS, *[None] * 8],
    "delivered_at": [*_TIMESTAMPS, *[None] * 16],
    "created_at": _TIMESTAMPS,
    "updated_at": _TIMESTAMPS,
    **dict.fromkeys(["customer_id", "order_id", "product_id"], [*_IDS, 1, 1, 1, 404]),
}
_INVALID_VALUES = [
    None,
    True,
    "",
    "n/a",
    1.5,
    "7.0",
    3,
    [],
    "2026",
    "2026-02-30",
    "-0.001",
    " 7",
    "2026-01-01T24:00:00",
]


def write_edge_case_export(export_dir: Path, seed: int) -> str:
    rng = Random(seed)
    logs = {entity: _generate_bronze_log(rng, entity) for entity in ENTITIES}
    for entity, (log, versions) in logs.items():
        write_table(export_dir / f"bronze_{entity.name}.parquet", log, BRONZE)
        write_table(
            export_dir / f"src_{entity.name}.parquet",
            _generate_source_rows(rng, entity, versions),
            entity.source_schema,
        )
    bronze_refs = [
        (entity.name, row["ingestion_id"])
        for entity, (log, _) in logs.items()
        for row in log
    ]
    bronze_refs = [*rng.sample(bronze_refs, 80), ("Orders", 5), ("orders", 10**15)]
    write_table(
        export_dir / "quarantine.parquet",
        [
            _generate_quarantine_entry(rng, index, *ref)
            for index, ref in enumerate(bronze_refs)
        ],
        QUARANTINE,
    )
    write_table(
        export_dir / "run_ledger.parquet",
        [_generate_task_attempt(rng, index) for index in range(300)],
        RUN_LEDGER,
    )
    return str(export_dir)


def write_export(export_dir: Path, **tables: Iterable[Record]) -> str:
    """Write an export from rows keyed by table name. Omitted tables are written empty."""
    schemas = {"quarantine": QUARANTINE, "run_ledger": RUN_LEDGER}
    for entity in ENTITIES:
        schemas |= {
            f"bronze_{entity.name}": BRONZE,
            f"src_{entity.name}": entity.source_schema,
        }
    for name in {*schemas, *tables}:
        write_table(export_dir / f"{name}.parquet", tables.get(name, []), schemas[name])
    return str(export_dir)


def _generate_row(rng: Random, entity: Entity, key: int) -> dict[str, Any]:
    return {
        field.name: rng.choice(_VALUES_BY_FIELD.get(field.name, _TEXTS))
        for field in entity.fields
    } | {"id": key}


def _generate_source_rows(
    rng: Random, entity: Entity, versions: list[Record]
) -> list[Record]:
    latest_by_id = {
        row["id"]: row for row in sorted(versions, key=lambda row: row["updated_at"])
    }
    rows = []
    for key in [*rng.sample(_IDS, len(_IDS) - 2), 77]:
        new_row = _generate_row(rng, entity, key)
        latest_row = latest_by_id.get(key, new_row)
        rows.append(
            rng.choice(
                [
                    new_row,
                    latest_row,
                    latest_row,
                    new_row | {"updated_at": latest_row["updated_at"]},
                ]
            )
        )
    return rows


def _generate_bronze_log(
    rng: Random, entity: Entity
) -> tuple[list[Record], list[Record]]:
    versions = [
        _generate_row(rng, entity, rng.choice([*_IDS, *[1] * 8])) for _ in range(90)
    ]
    ingestion_times = sorted(
        rng.choices(
            [time for time in _TIMESTAMPS if time <= _EXPORT_TIME], k=len(versions)
        )
    )
    log: list[Record] = []
    for index, (version, ingestion_time) in enumerate(
        zip(versions, ingestion_times), start=1
    ):
        payload = (
            rng.choice(log)["payload"]
            if log and rng.random() < 0.08
            else _generate_payload(rng, version)
        )
        ingested_at = (
            rng.choice(ingestion_times) if rng.random() < 0.02 else ingestion_time
        )
        log.append(
            {"ingestion_id": index**4, "ingested_at": ingested_at, "payload": payload}
        )
    rng.shuffle(log)
    return log, versions


def _generate_payload(rng: Random, row: Record) -> str:
    fields = {}
    for name, value in rng.sample(list(row.items()), len(row)):
        draw = rng.random()
        if draw < 0.03:
            fields[name] = rng.choice(_INVALID_VALUES)
        elif draw > 0.04:
            fields[name] = _randomize_value_format(rng, value) if draw < 0.3 else value
    if rng.random() < 0.2:
        fields["extra"] = {"id": 999, "updated_at": "2030-01-01T00:00:00Z"}
    payload = serialize_payload(fields)
    corrupted_payloads = [
        payload[:-9],
        f"[{payload}]",
        serialize_payload({"id": "shadowed"})[:-1] + ", " + payload[1:],
        "null",
        payload + " x",
        "{}",
    ]
    return rng.choice(corrupted_payloads) if rng.random() < 0.1 else payload


def _randomize_value_format(rng: Random, value: Any) -> Any:
    match value:
        case bool():
            return rng.choice([1, "Yes", "ON"] if value else [0, "f", "off"])
        case int():
            return rng.choice([float(value), str(value)])
        case Decimal():
            return rng.choice([float(value), f"{value}4", f"{value}5"])
        case datetime():
            non_utc_time = value.astimezone(timezone(timedelta(hours=5.5)))
            return rng.choice([value.replace(tzinfo=None), non_utc_time]).isoformat()
    return value


def _generate_quarantine_entry(
    rng: Random, index: int, table: str, ingestion_id: int
) -> Record:
    errors = [
        {"type": "missing", "loc": ["id"], "msg": "absent"},
        {"type": "enum", "loc": ["status", "inner"], "msg": None},
        {"type": None, "loc": [None], "msg": ""},
        {"type": "model_type", "loc": [], "msg": "no object"},
        {"type": "missing", "loc": None, "msg": ""},
        None,
    ]
    return {
        "quarantine_id": 3 * index - 5,
        "source_system": "shop_db",
        "resource": table,
        "resource_pk": rng.choice(
            [*map(str, _IDS), None, "1.0", "01", "+1", " 1", "n/a"]
        ),
        "bronze_table": table,
        "ingestion_id": ingestion_id,
        "errors": rng.choices(errors, k=rng.randrange(4)),
        "status": rng.choice(
            ["open", "open", "open", "OPEN", "wont_fix", "revalidated"]
        ),
        "quarantined_at": rng.choice(_TIMESTAMPS),
        "resolved_at": rng.choice([*_TIMESTAMPS, *[None] * 8]),
    }


def _generate_task_attempt(rng: Random, index: int) -> Record:
    started_at = _EXPORT_TIME - timedelta(
        minutes=rng.choice([0, 5, 15, 16, 200, 360, 1500, 1501, 5000, 9000])
    )
    finished_at = started_at + timedelta(seconds=rng.choice([0, 0, 0.5, 60, 1200, -1]))
    source_system = rng.choice(["shop_db", "Shop_db", "it's %s ${x}", "quiet"])
    return {
        "run_id": f"run-{index // 4}",
        "dag_id": rng.choice([None, "timer"]),
        "task_id": f"task-{index % 2}",
        "try_number": 1 + index // 2 % 2,
        "stage": rng.choice(
            ["ingestion", "ingestion", "ingestion", "validation", "validation", "other"]
        ),
        "source_system": source_system,
        "resource": rng.choice(["orders", "customers", "shipments", "returns"]),
        "status": rng.choice([*["success"] * 7, "failed", "running", "Success"]),
        "started_at": started_at,
        "finished_at": None if rng.random() < 0.1 else finished_at,
        "rows_extracted": rng.choice(
            [0, 0, 0, 0, None, -1, 0 if source_system == "quiet" else 9]
        ),
        "rows_loaded": rng.choice([0, 9, None]),
        "rows_inspected": rng.choice([0, 20, 100, 800, 20_000, None]),
        "rows_rejected": rng.choice([0, 1, 5, 29, 41, 1001, None]),
        "watermark": rng.choice([*_TIMESTAMPS, *[None] * 8]),
        "error_message": rng.choice([None, "line one\nline two"]),
    }
