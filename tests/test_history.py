"""Tests for SCD Type 2 history and point-in-time joins."""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest

from tallyhouse.entities import CUSTOMERS
from tallyhouse.functions.times import MAX_TIMESTAMP, EPOCH, MICROSECOND
from tallyhouse.operators.history import full_history, snapshot_history
from tallyhouse.operators.point_in_time import join_as_of
from tallyhouse.operators.silver import parse_bronze_rows
from tallyhouse.plans.transform import snapshot_customers
from tallyhouse.schemas import BRONZE
from tests.support import FakeShopSource, utc_datetime, create_df, landed, record, rows

VERSION_COLUMNS = ("customer_id", "valid_from", "valid_to", "bronze_ingestion_id")


def create_customers_df(spark, changes):
    """Build parsed customer rows from ``(ingestion_id, ingested_day, customer_id, updated_day)`` tuples."""
    bronze_rows = [
        landed(
            record(CUSTOMERS, key, utc_datetime(updated_day)),
            first_id=ingestion_id,
            at=utc_datetime(ingested_day),
        )[0]
        for ingestion_id, ingested_day, key, updated_day in changes
    ]
    return parse_bronze_rows(create_df(spark, bronze_rows, BRONZE), CUSTOMERS)


def replay_snapshots(changes):
    versions_by_key = {}
    for snapshot_day in sorted({change[1] for change in changes}):
        visible_changes = sorted(
            (updated_day, ingestion_id, key)
            for ingestion_id, ingested_day, key, updated_day in changes
            if ingested_day <= snapshot_day
        )
        for key, (updated_day, ingestion_id) in {
            key: (updated_day, ingestion_id)
            for updated_day, ingestion_id, key in visible_changes
        }.items():
            if (
                key not in versions_by_key
                or utc_datetime(updated_day) > versions_by_key[key][-1][0]
            ):
                versions_by_key.setdefault(key, []).append(
                    (utc_datetime(updated_day), ingestion_id)
                )
    return sorted(
        (key, start, end, ingestion_id)
        for key, versions in versions_by_key.items()
        for (start, ingestion_id), (end, _) in pairwise([*versions, (None, None)])
    )


def generate_arrivals(seed):
    rng = Random(seed)
    ingested_days = sorted(rng.choices(range(1, 15), k=60))
    return [
        (
            ingestion_id,
            day,
            rng.choice([1, 1, 1, 2, 2**30, ingestion_id + 10]),
            day + rng.randint(0, 4),
        )
        for ingestion_id, day in enumerate(ingested_days)
    ]


def test_single_pass_history_matches_sequential_snapshots(spark, either_scan):
    changes = generate_arrivals(0)
    expected = replay_snapshots(changes)
    assert (
        rows(
            snapshot_history(create_customers_df(spark, changes), "customer_id"),
            *VERSION_COLUMNS,
        )
        == expected
    )

    full_history_df = full_history(create_customers_df(spark, changes), "customer_id")
    assert rows(full_history_df.filter("in_snapshot"), "customer_id", "valid_from") == [
        row[:2] for row in expected
    ]
    assert rows(full_history_df, "customer_id", "valid_from") == sorted(
        {(key, utc_datetime(updated_day)) for _, _, key, updated_day in changes}
    )


def test_stored_history_never_modifies_closed_versions(spark, warehouse):
    changes = generate_arrivals(1)
    closed_versions = set()
    for first_day, last_day in ((1, 4), (5, 9), (5, 9), (10, 14)):
        warehouse.history.extend(
            create_customers_df(
                spark, [c for c in changes if first_day <= c[1] <= last_day]
            )
        )
        stored_versions = rows(warehouse.history.read(), *VERSION_COLUMNS)
        assert stored_versions == replay_snapshots(
            [c for c in changes if c[1] <= last_day]
        )
        assert closed_versions <= set(stored_versions)
        closed_versions = {
            version for version in stored_versions if version[2] is not None
        }


def test_split_or_out_of_order_batches_produce_same_history(spark, warehouse):
    changes = generate_arrivals(2)
    for offset in (2, 0, 1):
        warehouse.history.extend(create_customers_df(spark, changes[offset::3]))
    assert rows(warehouse.history.read(), *VERSION_COLUMNS) == replay_snapshots(changes)


def test_snapshot_skips_intermediate_states_and_ignores_timestamp_ties(
    spark, warehouse
):
    def ingest_and_snapshot(*city_updates):
        for updated_day, city in city_updates:
            shop = FakeShopSource(spark).put(
                CUSTOMERS, record(CUSTOMERS, 1, utc_datetime(updated_day), city=city)
            )
            last_id = (
                warehouse.bronze(CUSTOMERS)
                .land(shop.changes(CUSTOMERS), utc_datetime(20))
                .last_id
            )
        snapshot_customers(warehouse, last_id, taken_at=utc_datetime(20))

    ingest_and_snapshot((1, "Oslo"))
    ingest_and_snapshot((2, "Turku"), (3, "Riga"))
    ingest_and_snapshot((3, "Tartu"))
    assert rows(warehouse.history.read(), "valid_from", "valid_to", "city") == [
        (utc_datetime(1), utc_datetime(3), "Oslo"),
        (utc_datetime(3), None, "Riga"),
    ]


@pytest.mark.parametrize("seed", range(2))
def test_as_of_join_matches_brute_force_lookup(spark, seed):
    rng = Random(seed)
    versions = []
    for key, count in ((1, 3), (2, 150), (3, 80), (4, 80)):
        durations = (int(2 ** rng.uniform(0, 46)) * MICROSECOND for _ in range(count))
        starts = list(accumulate(durations, initial=EPOCH - timedelta(days=400)))
        intervals = list(pairwise(starts if key == 4 else [*starts, None]))
        versions += [
            (key, *interval) for interval in (intervals[::2] if key == 3 else intervals)
        ]
    timestamps = [
        start + offset * MICROSECOND
        for _, start, _ in versions
        for offset in (-1, 0, 1)
    ]
    facts = [
        (key, ts)
        for key in (1, 2, 3, 4, 5, None)
        for ts in (*timestamps, None, EPOCH.replace(year=5000))
    ]

    def find_version_start(key, ts):
        matches = (
            start
            for version_key, start, end in versions
            if version_key == key and ts and start <= ts < (end or MAX_TIMESTAMP)
        )
        return next(matches, None)

    joined_df = join_as_of(
        spark.createDataFrame(
            [(n, *fact) for n, fact in enumerate(facts)], "n INT, key INT, at TIMESTAMP"
        ),
        spark.createDataFrame(
            versions, "key INT, valid_from TIMESTAMP, valid_to TIMESTAMP"
        ),
        "key",
        "at",
    )
    assert rows(joined_df, "n", "version.valid_from") == [
        (n, find_version_start(*fact)) for n, fact in enumerate(facts)
    ]
