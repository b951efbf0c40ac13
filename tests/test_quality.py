"""Tests for data quality rules and their runner."""

from __future__ import annotations

import re
from collections import Counter
from unittest.mock import patch

import pytest

from tallyhouse.entities import ORDERS
from tallyhouse.expectations import META_TESTS, WAREHOUSE_TESTS
from tallyhouse.operators import quality
from tallyhouse.operators.quality import (
    Relationship,
    Unique,
    accepted_values,
    grain,
    not_null,
    run_tests,
    unique,
)
from tallyhouse.plans.monitoring import run_declared_tests
from tests.support import (
    attempt,
    utc_datetime,
    make_quarantine_entry,
    get_executed_plan,
    create_run_ledger_df,
    create_quarantine_df,
    record,
    rows,
    create_silver_df,
)


def test_each_rule_type_counts_its_failures(spark):
    pets_df = spark.sql(
        """SELECT * FROM VALUES (1, 'cat', 7), (1, 'Cat', 8), (1, '', 8), (NULL, NULL, NULL), (NULL, 'cat', 7)
           AS pets(tag, kind, owner)"""
    )
    tests = [
        *not_null("pets", ["tag", "kind"]),
        accepted_values("pets", "kind", ["cat"]),
        Unique("pets", "tag"),
        Unique("pets", "owner", where="tag = 1"),
        Unique("pets", "tag, kind"),
        Relationship("pets", "owner", "owners", "id"),
    ]
    owners_df = spark.sql("SELECT * FROM VALUES (7L), (7L), (NULL) AS owners(id)")
    assert rows(
        run_tests({"pets": pets_df, "owners": owners_df}, tests),
        "rule",
        "column_name",
        "failures",
    ) == [
        ("accepted_values", "kind", 2),
        ("not_null", "kind", 1),
        ("not_null", "tag", 2),
        ("relationships", "owner", 2),
        ("unique", "owner", 1),
        ("unique", "tag", 1),
        ("unique", "tag, kind", 0),
    ]
    assert rows(grain("pets", pets_df.filter("owner > 0"), "owner")) == [
        ("pets", 4, 2, 2, False)
    ]


@pytest.mark.parametrize(
    ("kept", "owners", "failures"),
    [("true", 8, [1, 2, 2, 3]), ("true", 0, [1, 2, 4, 3]), ("false", 8, [0] * 4)],
)
def test_row_tests_share_relationship_scan_except_for_string_columns(
    spark, warehouse, kept, owners, failures
):
    pets_df = spark.sql(
        """SELECT * FROM VALUES (1, 'cat', 0), (1, 'cat', 8), (NULL, '', 8), (NULL, NULL, NULL), (NULL, 'dog', NULL),
           (2, 'dog', 7) AS pets(tag, kind, owner)"""
    )
    warehouse.gold("pets").replace(pets_df.filter(kept))
    tests = [
        *not_null("pets", pets_df.columns),
        Relationship("pets", "owner", "owners", "id"),
    ]
    results_df = run_tests(
        {"pets": warehouse.table("pets"), "owners": spark.range(owners)}, tests
    )
    assert [count for *_, count in rows(results_df)] == failures
    if kept == "true":
        read_schemas = re.findall(
            r"ReadSchema: struct<(.*)>", get_executed_plan(results_df)
        )
        assert sorted(read_schemas) == ["kind:string", "tag:int,owner:int"]


def test_meta_tests_detect_duplicate_keys_and_inconsistent_statuses(spark):
    quarantine_df = create_quarantine_df(
        spark,
        make_quarantine_entry(1, ORDERS, 1),
        make_quarantine_entry(1, ORDERS, 2, resolved_at=utc_datetime(2)),
        make_quarantine_entry(2, ORDERS, 2, status="OPEN"),
    )
    ledger_df = create_run_ledger_df(
        spark, attempt(1), attempt(1, status="killed"), attempt(1, try_number=2)
    )
    assert rows(
        run_tests({"quarantine": quarantine_df, "run_ledger": ledger_df}, META_TESTS),
        "rule",
        "failures",
    ) == [
        *[("primary_key", 1)] * 2,
        ("resolution", 2),
        *[("status_domain", 1)] * 2,
        ("unique_row", 1),
    ]


def test_warehouse_tests_are_complete_and_have_no_duplicates():
    assert len(set(WAREHOUSE_TESTS)) == len(WAREHOUSE_TESTS)
    assert Counter(test.rule for test in WAREHOUSE_TESTS) == {
        "not_null": 83,
        "unique": 27,
        "relationships": 11,
    }


def test_uniqueness_precheck_misses_no_duplicates(spark):
    columns = {
        "signed": "id",
        "extreme": f"IF(id < 0, {-(2**63)} - id, {2**63 - 1} - id)",
        "one_repeat": "IF(id = 99, -1, id)",
        "thrice": "pmod(id, 100)",
        "constant": "63",
        "unset": "CAST(NULL AS BIGINT)",
        "label": "string(id)",
        "blank_twice": "IF(id IN (0, 70), '', string(id))",
    }
    df = spark.range(-150, 150, numPartitions=3).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    tests = [
        *unique("t", [*columns, "thrice, label"]),
        Unique("t", "constant", where="signed = 1"),
    ]
    prechecked_results = rows(
        run_tests({"t": df}, tests, screen=True), "column_name", "failures"
    )
    assert prechecked_results == rows(
        run_tests({"t": df}, tests), "column_name", "failures"
    )
    failures_by_column = {
        name: failures for name, failures in prechecked_results if failures
    }
    assert failures_by_column == {
        "blank_twice": 1,
        "constant": 1,
        "one_repeat": 1,
        "thrice": 100,
    }


def test_declared_tests_count_duplicates_only_in_candidate_columns(spark, warehouse):
    orders_df = create_silver_df(
        spark, ORDERS, *(record(ORDERS, key) for key in range(70))
    )
    warehouse.silver(ORDERS).merge(orders_df.replace(2, 1, "bronze_ingestion_id"))
    with patch.object(
        quality, "_repeated_values", side_effect=quality._repeated_values
    ) as count_spy:
        results_df = run_declared_tests(
            warehouse, ["silver_orders"], utc_datetime(9)
        ).filter("rule = 'unique'")
    assert rows(results_df, "column_name", "failures") == [
        ("bronze_ingestion_id", 1),
        ("order_id", 0),
    ]
    assert [
        test.column for test in count_spy.call_args.args[1]["silver_orders"].values()
    ] == ["bronze_ingestion_id"]
