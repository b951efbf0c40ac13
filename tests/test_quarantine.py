"""Tests for the quarantine table."""

from __future__ import annotations

from functools import partial

import pytest

from tallyhouse.entities import ENTITIES, ORDERS, PRODUCTS
from tallyhouse.schemas import QUARANTINE
from tallyhouse.session import map_concurrently
from tallyhouse.sources.quarantine import AppendResult
from tests.support import utc_datetime, create_df, rows


def add(warehouse, entity, *ingestion_ids, at=utc_datetime(1)):
    rejected_df = create_df(
        warehouse.spark,
        [{"ingestion_id": n, "errors": []} for n in ingestion_ids],
        QUARANTINE,
    )
    return warehouse.quarantine.add(
        rejected_df.select("ingestion_id", "resource_pk", "errors"), entity, at
    )


def resolve(warehouse, *resolutions):
    records = [
        {"quarantine_id": quarantine_id, "status": status}
        for quarantine_id, status in resolutions
    ]
    return warehouse.quarantine.resolve(
        create_df(warehouse.spark, records, "quarantine_id BIGINT, status STRING"),
        utc_datetime(5),
    )


def test_add_preserves_existing_entry_even_when_resolved(warehouse):
    assert add(warehouse, ORDERS, 1) == AppendResult(1, 1)
    assert (
        resolve(
            warehouse,
            (warehouse.quarantine.last_entry_id(), "wont_fix"),
            (-1, "superseded"),
        )
        == 1
    )
    assert add(warehouse, ORDERS, 1, 2, at=utc_datetime(9)) == AppendResult(2, 1)
    assert add(warehouse, PRODUCTS, 1) == AppendResult(1, 1)
    assert add(warehouse, PRODUCTS) == AppendResult(0, 0)
    entries_df = warehouse.quarantine.read()
    assert rows(
        entries_df,
        "bronze_table",
        "ingestion_id",
        "status",
        "quarantined_at",
        "resolved_at",
    ) == [
        ("orders", 1, "wont_fix", utc_datetime(1), utc_datetime(5)),
        ("orders", 2, "open", utc_datetime(9), None),
        ("products", 1, "open", utc_datetime(1), None),
    ]


def test_add_deduplicates_rows_within_batch(warehouse):
    assert add(warehouse, ORDERS, 1, 1).entries_added == 1
    assert warehouse.quarantine.read().count() == 1


def test_concurrent_appends_assign_unique_entry_ids(spark, warehouse):
    for first_id in (1, 4):
        map_concurrently(spark, ENTITIES, partial(add_three, warehouse, first_id))
    entries_before = rows(warehouse.quarantine.read())
    assert len({entry[0] for entry in entries_before}) == len(entries_before) == 30

    assert resolve(warehouse) == 0
    assert rows(warehouse.quarantine.read()) == entries_before
    assert rows(warehouse.quarantine.read_log(ORDERS, after=4), "ingestion_id") == [
        (5,),
        (6,),
    ]


def add_three(warehouse, first_id, entity):
    add(warehouse, entity, *range(first_id, first_id + 3))


def test_incremental_read_skips_older_files_and_other_entities(warehouse):
    for entity, ingestion_id in ((ORDERS, 1), (PRODUCTS, 9), (ORDERS, 2)):
        add(warehouse, entity, ingestion_id)
    new_entries_df = warehouse.quarantine.read_log(ORDERS, after=1)
    assert (rows(new_entries_df, "ingestion_id"), len(new_entries_df.inputFiles())) == (
        [(2,)],
        1,
    )


@pytest.mark.parametrize(
    "statuses", [["open"], ["Superseded"], [None], ["superseded", "wont_fix"]]
)
def test_resolve_rejects_invalid_or_conflicting_statuses(warehouse, statuses):
    add(warehouse, ORDERS, 1)
    with pytest.raises(Exception, match="can only be resolved|conflicting"):
        resolve(
            warehouse,
            *((warehouse.quarantine.last_entry_id(), status) for status in statuses),
        )
    assert rows(warehouse.quarantine.read(), "status") == [("open",)]
