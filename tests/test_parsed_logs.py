"""Tests for parsing a bronze log once and reusing the result in downstream steps."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from tallyhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS
from tallyhouse.operators import parsing
from tallyhouse.operators.silver import parse_bronze_rows
from tallyhouse.operators.validation import validate
from tallyhouse.queries import operations
from tallyhouse.queries.trial import seed_warehouse_from_export
from tallyhouse.sources.export import Export
from tests.odd_export import write_export
from tests.support import (
    create_bronze_df,
    utc_datetime,
    get_executed_plan,
    create_df,
    landed,
    record,
    rows,
)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_parsed_log_yields_same_typed_and_rejected_rows_as_raw_log(
    spark, odd_export, entity
):
    warehouse = seed_warehouse_from_export(
        Export(spark, odd_export), [entity], quarantine=False
    )
    log = warehouse.bronze(entity)
    cursor = warehouse.validated()[entity.name]
    warehouse.parse_once(entity)
    assert rows(parse_bronze_rows(warehouse.rows_to_type(entity), entity)) == rows(
        parse_bronze_rows(log.read(), entity)
    )
    rejected_df = validate(warehouse.rows_to_validate(entity), entity.contract)
    assert rows(rejected_df) == rows(validate(log.read(), entity.contract))
    for id_range in ((None, cursor), (cursor, None)):
        assert rows(warehouse.rows_to_type(entity, *id_range), "ingestion_id") == rows(
            log.read(*id_range), "ingestion_id"
        )


def get_scan_validity_filters(df):
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", get_executed_plan(df))
    return sorted(
        "invalid" if "NOT is_valid" in predicate else "valid" if predicate else "all"
        for predicate in filters
    )


@pytest.mark.parametrize(
    ("entity", "scans"), [(CUSTOMERS, ["invalid", "valid"]), (ORDERS, ["all"])]
)
def test_casting_scans_parsed_rows_once_and_validation_scans_only_invalid_rows(
    spark, tmp_path, entity, scans
):
    # The malformed payloads are synthetic test data.
    bronze_rows = landed(
        *(record(entity, key) for key in (1, 1, 2, 3, None)), "", '{"id": 4'
    )
    export = Export(
        spark, write_export(tmp_path, **{f"bronze_{entity.name}": bronze_rows})
    )
    warehouse = seed_warehouse_from_export(export, [entity], quarantine=False)
    warehouse.parse_once(entity)
    typed_df = parse_bronze_rows(warehouse.rows_to_type(entity), entity)
    rejected_df = validate(warehouse.rows_to_validate(entity), entity.contract)
    assert (
        get_scan_validity_filters(typed_df),
        get_scan_validity_filters(rejected_df),
    ) == (scans, ["invalid"])
    assert rows(typed_df) == rows(parse_bronze_rows(export.bronze(entity), entity))
    assert rows(rejected_df, "ingestion_id") == [(5,), (6,), (7,)]


def test_rows_ingested_after_parsing_are_included(spark, warehouse):
    warehouse.bronze(ORDERS).land(
        create_df(spark, [record(ORDERS, 1)], ORDERS.source_schema), utc_datetime(2)
    )
    warehouse.parse_once(ORDERS)
    batch = warehouse.bronze(ORDERS).land(
        create_df(spark, [record(ORDERS, 2, status="")], ORDERS.source_schema),
        utc_datetime(3),
    )
    assert rows(warehouse.usable_rows(ORDERS, None, batch.last_id), "order_id") == [
        (1,),
        (2,),
    ]
    assert rows(
        validate(warehouse.rows_to_validate(ORDERS), ORDERS.contract), "resource_pk"
    ) == [("2",)]


def test_valid_payload_is_parsed_once_across_build_validation_and_rebuild(
    spark, tmp_path
):
    export = write_export(
        tmp_path, bronze_orders=landed(*(record(ORDERS, key) for key in range(5)))
    )
    with patch.object(parsing, "with_body", side_effect=parsing.with_body) as parse_spy:
        report_df = operations.warehouse_rebuild_selected(
            spark, export, ["silver_orders"]
        )
    assert sum(call.args[0].count() for call in parse_spy.call_args_list) == 5
    assert rows(
        report_df.filter("rebuilt"), "rows_before", "rows_after", "rows_dropped"
    ) == [(5, 5, 0)]


@pytest.mark.parametrize(
    "entity", [CUSTOMERS, ORDER_ITEMS], ids=lambda entity: entity.name
)
def test_numeric_and_boolean_fields_are_parsed_without_variant_type(spark, entity):
    plan = get_executed_plan(
        parse_bronze_rows(
            create_bronze_df(spark, record(entity, 1)).repartition(2), entity
        )
    )
    assert "from_json" in plan and "VariantType" not in plan
