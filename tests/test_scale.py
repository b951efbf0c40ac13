"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

from __future__ import annotations

import re
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse.entities import CUSTOMERS, ENTITIES, ORDERS, SHIPMENTS
from tallyhouse.frames import add_unique_ids
from tallyhouse.functions.ranges import in_ranges
from tallyhouse.operators import skew
from tallyhouse.operators.fulfilment import order_status
from tallyhouse.operators.quarantine import recheck_open_entries
from tallyhouse.operators.validation import flag_valid_rows
from tallyhouse.queries import (
    health,
    ingestion,
    quality,
    quarantine,
    reports,
    validation,
)
from tallyhouse.sources.export import Export
from tallyhouse.sources.tables import RangedTable
from tests.support import (
    utc_datetime,
    make_quarantine_entry,
    get_executed_plan,
    create_quarantine_df,
    record,
    rows,
    create_silver_df,
)

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def as_if_large(spark):
    """Configure Spark to plan small tables as if they were too large to broadcast."""
    original_conf = {name: spark.conf.get(name) for name in LARGE_SCALE_CONF}
    for name, value in LARGE_SCALE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def one_hot_key(spark):
    ids_df = spark.range(90_000, numPartitions=8)
    return ids_df.selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_revenue,
        reports.revenue_vs_previous_period,
        reports.top_products,
        reports.order_status_lookup,
        reports.monthly_distinct_buyers,
        quality.unmatched_fact_audit,
        quality.source_reconciliation,
        quality.dq_source_constraints,
        quarantine.quarantine_backlog_daily,
        health.check_summary,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_python_udfs_forced_broadcasts_and_cartesian_products(
    spark, odd_export, as_if_large, query
):
    assert not re.findall(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast",
        get_executed_plan(query(spark, odd_export)),
    )


def test_payload_is_parsed_once_with_pruned_schema(spark, odd_export, as_if_large):
    plan = get_executed_plan(
        Export(spark, odd_export).current(ORDERS, "status").where("order_id > 3")
    )
    assert plan.count("from_json") == 1
    assert "payment_method" not in plan
    assert "Exchange" not in plan[plan.index("from_json") : plan.index("FileScan")]


@pytest.mark.parametrize(
    ("query", "logs"),
    [
        (reports.order_status_lookup, 3),
        (quality.dq_fact_grain, 3),
        (reports.top_products, 3),
    ],
)
def test_log_used_in_multiple_joins_is_parsed_once(
    spark, odd_export, as_if_large, query, logs
):
    assert get_executed_plan(query(spark, odd_export)).count("from_json") == logs


def test_generated_ids_are_unique_and_compact(spark):
    many_partitions_df = add_unique_ids(spark.range(1000, numPartitions=50), "n")
    assert rows(many_partitions_df, "count(DISTINCT n)", f"max(n) < {50 * 2**24}") == [
        (1000, True)
    ]
    large_partitions_df = add_unique_ids(
        spark.range(2 * (2**24 + 3), numPartitions=2), "n"
    )
    assert rows(
        large_partitions_df.where(f"n % {2**24} < 3"), "count(*)", "count(DISTINCT n)"
    ) == [(12, 12)]


def test_cursor_and_watermark_filters_are_pushed_down(spark, odd_export):
    assert "GreaterThan(ingestion_id" in get_executed_plan(
        validation.validate_orders(spark, odd_export)
    )
    assert "GreaterThan(delivered_at" in get_executed_plan(
        ingestion.extract_incremental(spark, odd_export)
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_validation_codegen_stays_below_jit_method_size_limit(
    spark, odd_export, capsys, entity
):
    flag_valid_rows(Export(spark, odd_export).bronze(entity), entity.contract).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_joins_to_aggregate_split_hot_key(as_if_large, one_hot_key):
    parents_df = one_hot_key.groupBy("key").count()
    assert "skew=true" in get_executed_plan(
        skew.join_parent(one_hot_key, parents_df, "key")
    )
    assert "skew=true" in get_executed_plan(
        skew.join_children(parents_df, one_hot_key, "key")
    )


def test_join_children_uses_single_skew_join_for_stored_parents(
    spark, as_if_large, one_hot_key
):
    parents_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id AS key", "-id AS label"
    )
    joined_df = skew.join_children(parents_df, one_hot_key, "key", stored=True)
    assert re.findall(r"\w+Join\S*", get_executed_plan(joined_df)) == [
        "SortMergeJoin(skew=true)"
    ]
    assert rows(joined_df, "key", "label", "id") == rows(
        parents_df.join(one_hot_key, "key", "left"), "key", "label", "id"
    )


def test_scan_by_key_splits_hot_key_across_tasks(as_if_large, one_hot_key, monkeypatch):
    def count_preceding_rows(df, scan):
        return scan.before(df, ["id"], earlier=("sum", "1")).selectExpr(
            "*", "spark_partition_id() AS task"
        )

    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    hot_key_rows = rows(
        skew.scan_by_key(one_hot_key, ["key"], count_preceding_rows).where("key = 0"),
        "id",
        "earlier",
        "task",
    )
    assert [count for _, count, _ in hot_key_rows] == [None, *range(1, 30_000)]
    assert (
        max(Counter(task for _, _, task in hot_key_rows).values())
        < len(hot_key_rows) / 4
    )


def test_scan_by_key_splits_hot_null_key(one_hot_key, monkeypatch):
    def count_preceding_rows(df, scan):
        return scan.before(df, ["id"], earlier=("sum", "1")).selectExpr(
            "*", f"{scan.splits_keys} AS is_split"
        )

    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    split_df = skew.scan_by_key(
        one_hot_key.selectExpr("id", "nullif(key, 0) AS key"),
        ["key"],
        count_preceding_rows,
    ).where("is_split")
    assert rows(split_df, "key", "earlier") == [
        (None, count) for count in (None, *range(1, 30_000))
    ]


SPARSE_IDS = (1, 2, 2**20, 2**20 + 1, 2**30)


@pytest.mark.parametrize("name", ["silver_customers", "customers_snapshot"])
def test_small_batch_avoids_shuffling_unchanged_rows_and_rewrites_only_changed_ranges(
    spark, warehouse, name
):
    table = warehouse.stored(name)

    def upsert_batch(batch_number, updated_at_by_key):
        records = (
            record(CUSTOMERS, key, updated_at)
            for key, updated_at in updated_at_by_key.items()
        )
        batch_df = create_silver_df(
            spark, CUSTOMERS, *records, first_id=10 * batch_number
        )
        batch_df = batch_df.selectExpr(
            "*", f"timestamp_seconds({batch_number}) AS ingested_at"
        )
        return (
            table.extend(batch_df)
            if name == "customers_snapshot"
            else table.merge(batch_df)
        )

    upsert_batch(1, dict.fromkeys(SPARSE_IDS, utc_datetime(5)))
    ranges_before = table.ranges()
    with patch.object(
        RangedTable, "placed", autospec=True, side_effect=RangedTable.placed
    ) as placed_spy:
        with patch("tallyhouse.sources.silver.scratch_scope"):
            upsert_batch(
                2, {1: utc_datetime(6), 2**20: utc_datetime(4), 2**30: utc_datetime(6)}
            )
    assert [
        start
        for start, partition in table.ranges().items()
        if ranges_before[start] == partition
    ] == [2**20]
    plan_parts = get_executed_plan(
        RangedTable.placed(*placed_spy.call_args.args)
    ).partition("LeftAnti")
    assert plan_parts[0].splitlines()[-1].count("BroadcastHashJoin") == 1
    assert "Exchange hash" not in plan_parts[2] and plan_parts[0].index(
        "Union"
    ) < plan_parts[0].index("Exchange hash")

    listing_before = table.folder.names()
    upsert_batch(3, dict.fromkeys(SPARSE_IDS, utc_datetime(4)))
    assert table.folder.names() == listing_before


def get_pushed_filters(df):
    return re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", get_executed_plan(df))


@pytest.mark.parametrize(
    "ids",
    [
        {"order_ids": [2]},
        {"customer_ids": [2]},
        {"order_ids": [2], "customer_ids": [2]},
    ],
)
def test_order_lookup_pushes_id_filters_down_to_every_scan(spark, warehouse, ids):
    join_keys = {ORDERS: "customer_id", SHIPMENTS: "order_id", CUSTOMERS: "id"}
    for entity, join_key in join_keys.items():
        records = (record(entity, key) | {join_key: key} for key in SPARSE_IDS)
        warehouse.silver(entity).merge(create_silver_df(spark, entity, *records))
    status_df = order_status(
        *(warehouse.silver(entity).read() for entity in join_keys), **ids
    )
    assert rows(status_df, "order_id", "shipment_id", "customer_id") == [(2, 2, 2)]
    assert {
        bool(re.search(r"EqualTo\(\w+_id,2\)", filters))
        for filters in get_pushed_filters(status_df)
    } == {True}


def test_range_filters_and_open_entry_id_bounds_are_pushed_down(spark, odd_export):
    bronze_df = Export(spark, odd_export).bronze(ORDERS)
    [filters] = get_pushed_filters(
        bronze_df.where(in_ranges("ingestion_id", [0, 2**30]))
    )
    assert f"LessThanOrEqual(ingestion_id,{2**20 - 1})" in filters
    assert f"GreaterThanOrEqual(ingestion_id,{2**30})" in filters

    (_,), (second_id,), (third_id,), *_ = rows(
        bronze_df.where("ingestion_id > 0"), "ingestion_id"
    )
    entries_df = create_quarantine_df(
        spark,
        make_quarantine_entry(1, ORDERS, second_id),
        make_quarantine_entry(2, ORDERS, third_id),
    )
    filters = " ".join(
        get_pushed_filters(recheck_open_entries(entries_df, {ORDERS: bronze_df}))
    )
    assert f"GreaterThanOrEqual(ingestion_id,{second_id})" in filters
    assert f"LessThanOrEqual(ingestion_id,{third_id})" in filters


def test_large_parquet_file_has_multiple_row_groups_for_parallel_reads(
    spark, warehouse, tmp_path
):
    warehouse.gold("wide").replace(
        spark.range(200_000, numPartitions=1).selectExpr(
            "sha2(string(id), 512) AS load"
        )
    )
    [file] = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).num_row_groups > 1
