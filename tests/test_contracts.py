"""Tests for payload parsing and validation. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.entities import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    Contract,
    Field,
    Rule,
)
from tallyhouse.functions import payloads
from tallyhouse.functions.kinds import (
    BOOL,
    DATE,
    DATETIME,
    EMAIL,
    INT,
    MONEY,
    TEXT,
    one_of,
    text_matching,
)
from tallyhouse.functions.sql import literal
from tallyhouse.operators.extraction import encode_payloads, to_bronze
from tallyhouse.operators.parsing import parse_fields
from tallyhouse.operators.validation import (
    flag_valid_rows,
    with_errors,
    explode_errors,
    validate,
)
from tests.support import create_bronze_df, utc_datetime, create_df, record, rows

NOON = datetime(2026, 1, 2, 12, tzinfo=UTC)

# Cases per field: (JSON text, expected parsed value, expected error type).
CASES = {
    Field("count", INT, non_negative=True): [
        ("7", 7, None),
        ("7.0", 7, None),
        ("70.00", 70, None),
        ("7e2", 700, None),
        ('"007"', 7, None),
        ('"-0"', 0, None),
        ("9007199254740993.0", 9007199254740993, None),
        ("9007199254740993e0", 9007199254740993, None),
        ("92233720368547758070e-1", 2**63 - 1, None),
        ("0.007E+3", 7, None),
        *((text, 0, None) for text in ("-0", "-0.00", "0e999", "0e-999")),
        ("9223372036854775807", 2**63 - 1, None),
        ('"-9223372036854775808"', -(2**63), "greater_than_equal"),
        ("-1e0", -1, "greater_than_equal"),
        ("9223372036854775808", None, "int_parsing"),
        ("1e30", None, "int_parsing"),
        ("1e999", None, "int_parsing"),
        ("1.5", None, "int_from_float"),
        *(
            (text, None, "int_from_float")
            for text in ("15e-1", "1e-400", "-100e-3", "7." + "0" * 40 + "1")
        ),
        ("1" + "0" * 40, None, "int_parsing"),
        ("9007199254740993.5", None, "int_from_float"),
        *(
            (text, None, "int_parsing")
            for text in ('"7.0"', '"+7"', '" 7"', '"7\\n"', '""', '"1e2"', '"\\u0667"')
        ),
        *(
            (text, None, "int_type")
            for text in ("true", "null", "[7]", '{"a": 1, "a": 2}')
        ),
    ],
    Field("amount", MONEY, non_negative=True): [
        ('"12.50"', Decimal("12.50"), None),
        ("12", Decimal("12.00"), None),
        ("1.005", Decimal("1.01"), None),
        ("1.00499999999999999999", Decimal("1.00"), None),
        ("125e-2", Decimal("1.25"), None),
        ('"99999999.994"', Decimal("99999999.99"), None),
        ('"0.' + "4" * 60 + '"', Decimal("0.44"), None),
        ('"-0.00"', Decimal("0.00"), None),
        ("1e-999999999", Decimal("0.00"), None),
        ("1004999999999999999999e-21", Decimal("1.00"), None),
        ("-0.001", Decimal("0.00"), "greater_than_equal"),
        ("-1e-400", Decimal("0.00"), "greater_than_equal"),
        ('"-1.005"', Decimal("-1.01"), "greater_than_equal"),
        ('"99999999.995"', None, "decimal_parsing"),
        ("-100000000", None, "decimal_parsing"),
        *(
            (text, None, "decimal_parsing")
            for text in ('"12,50"', '".5"', '"5."', '"1e2"', '"NaN"', "1e999")
        ),
        *((text, None, "decimal_type") for text in ("false", "null", "[]")),
    ],
    Field("flag", BOOL): [
        *(
            (text, True, None)
            for text in (
                "true",
                "1",
                "1.0",
                "1e0",
                '"T"',
                '"Yes"',
                '"y"',
                '"ON"',
                '"1"',
            )
        ),
        *(
            (text, False, None)
            for text in (
                "false",
                "0",
                "-0.0",
                '"FALSE"',
                '"f"',
                '"no"',
                '"N"',
                '"off"',
                '"0"',
            )
        ),
        *(
            (text, None, "bool_parsing")
            for text in ("2", "0.5", '"1.0"', '" true"', '"maybe"', '""')
        ),
        *((text, None, "bool_type") for text in ("null", "[true]")),
    ],
    Field("born", DATE): [
        ('"2024-02-29"', date(2024, 2, 29), None),
        ('"1582-10-10"', date(1582, 10, 10), None),
        *(
            (f'"{text}"', None, "date_parsing")
            for text in ("2025-02-29", "2025-1-5", "2025", "0000-01-01")
        ),
        ('"2025-01-05 or so"', None, "date_parsing"),
        *((text, None, "date_type") for text in ("20250105", "null")),
    ],
    Field("seen", DATETIME, nullable=True): [
        ("null", None, None),
        ('"2026-01-02T12:00:00.25Z"', NOON.replace(microsecond=250_000), None),
        *(
            (f'"2026-01-02{time}"', NOON, None)
            for time in (" 12:00:00", "T12:00:00+00:00", "T17:30:00+05:30")
        ),
        ('"2026-01-01T12:30:00-23:30"', NOON, None),
        *(
            (f'"2026-01-02{time}"', None, "datetime_parsing")
            for time in (
                "",
                "T12:00",
                "T24:00:00",
                "T12:00:60",
                "t12:00:00",
                "T12:00:00.1234567",
                "T12:00:00+0100",
            )
        ),
        ('"2026-02-30T12:00:00+01:00"', None, "datetime_parsing"),
        ('"2026-01-02T12:00:00+01:60"', None, "datetime_parsing"),
        ("1767355200", None, "datetime_type"),
    ],
    Field("note", TEXT): [
        ('""', "", None),
        ('" 7\\t"', " 7\t", None),
        ('"null"', "null", None),
        ('"a: 1.50, \\"b\\": 2e0"', 'a: 1.50, "b": 2e0', None),
        *(
            (text, text, "string_type")
            for text in ("7", "12345678.9", "1.50", "1E+3", "-0", '[1.50,"2.0",3]')
        ),
        ("false", "false", "string_type"),
        ('{"b":[1],"a":2}', '{"b":[1],"a":2}', "string_type"),
        ("null", None, "string_type"),
    ],
    Field("mail", EMAIL): [
        *(
            (json.dumps(text), text, None)
            for text in (
                "a@b.c",
                "o'x.y+z@mail.a--b.example",
                "!#$%&'*+-/=?^_`{|}~@x.example",
                "a" * 250 + "@b.c",
            )
        ),
        *(
            (json.dumps(text), text, "value_error")
            for text in (
                "a@b",
                ".a@b.c",
                "a..b@c.d",
                "a@-b.c",
                "a@b-.c",
                "a@b.c\n",
                "é@b.c",
                "a,b@c.d",
            )
        ),
        (json.dumps("a" * 251 + "@b.c"), "a" * 251 + "@b.c", "value_error"),
        ("0", "0", "string_type"),
    ],
    Field("size", one_of("small", "1", "true")): [
        ('"small"', "small", None),
        ('"1"', "1", None),
        ("1", "1", "enum"),
        ("true", "true", "enum"),
        ('"Small"', "Small", "enum"),
        ("null", None, "enum"),
    ],
}


@pytest.mark.parametrize("field", CASES, ids=lambda field: field.name)
def test_parsing_validation_and_errors_agree_for_each_field_type(spark, field):
    cases = [*CASES[field], (None, None, "missing")]
    bronze_df = create_bronze_df(
        spark,
        *(f'{{"{field.name}": {text}}}' if text else "{}" for text, _, _ in cases),
    )
    contract = Contract((field,))
    values = rows(parse_fields(bronze_df, [field]), "ingestion_id", field.name)
    errors = rows(
        with_errors(bronze_df, contract), "ingestion_id", "get(errors, 0).type"
    )
    validity_flags = rows(
        flag_valid_rows(bronze_df, contract), "ingestion_id", "is_valid"
    )
    assert [
        (case[0], value[1], error[1])
        for case, value, error in zip(cases, values, errors, strict=True)
    ] == cases
    assert [is_valid for _, is_valid in validity_flags] == [
        error is None for _, _, error in cases
    ]


def test_payload_must_be_exactly_one_json_object(spark):
    malformed = [
        "",
        "null",
        "7",
        '""',
        "[]",
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1,}',
        "{'id': 1}",
        '{"id": NaN}',
    ]
    malformed += [
        '{"id": 1} x',
        '{"id": 1}}',
        '{"id": 1}]}',
        '{"id": 1},{"id": 2}',
        '{"id": 1},"a":2',
    ]
    malformed += ['{"id": 1, "a": "\t"}', '{"id": 1, "a": "\\x"}', '{"id": 01}']
    malformed += [
        '{"id": 01.5}',
        '{"id": 1.}',
        '{"id": 1.5.2}',
        '{"id": 1e}',
        '{"id": 1, 2.5: 3}',
        "1.5",
    ]
    malformed += [
        '{"id": 1}],"x":[1',
        '{"id": 1}},"x":{"y":1',
        'null},"held":{"x":{"id": 1}',
    ]
    bronze_df = create_bronze_df(spark, *malformed)
    fields = (Field("id", INT),)
    errors = rows(
        explode_errors(validate(bronze_df, Contract(fields))),
        "field",
        "error_type",
        "resource_pk",
    )
    assert errors == [("", "model_type", None)] * len(malformed)
    assert rows(parse_fields(bronze_df, fields), "id") == [(None,)] * len(malformed)


def test_parsing_uses_last_top_level_key_with_exact_name(spark):
    texts = [
        '{"id": 1, "id": 2}',
        ' {"\\u0069d": 2, "in": {"id": 3}}\n',
        '{"ID": 3, "broken": "x", "id": 2}',
    ]
    assert (
        rows(parse_fields(create_bronze_df(spark, *texts), [Field("id", INT)]), "id")
        == [(2,)] * 3
    )


def test_rejected_row_preserves_raw_id(spark):
    expected_pks = {
        text: text for text in ("50000866.0", "7.50", "1E3", "true", "[7]", '{"a":1}')
    }
    expected_pks |= {'"a \\"1\\""': 'a "1"', "null": None}
    bronze_df = create_bronze_df(
        spark,
        *(f'{{"in": {{"id": 9}}, "id": {text}}}' for text in expected_pks),
        '{"in": {"id": 9}}',
    )
    rejected_df = validate(bronze_df, ORDERS.contract)
    assert rows(rejected_df, "ingestion_id", "resource_pk") == list(
        enumerate([*expected_pks.values(), None], 1)
    )


@pytest.mark.parametrize(
    ("entity", "changes", "failing"),
    [
        (CUSTOMERS, {"city": None}, []),
        (CUSTOMERS, {"email": "nobody", "country": None}, ["email", "country"]),
        (PRODUCTS, {"price": "-1.00"}, ["price"]),
        (
            ORDERS,
            {"payment_method": "barter", "status": "lost"},
            ["status", "payment_method"],
        ),
        (ORDER_ITEMS, {"quantity": 0, "unit_price": "0.00"}, []),
        (ORDER_ITEMS, {"quantity": -1, "unit_price": -1}, ["quantity", "unit_price"]),
        (
            SHIPMENTS,
            {
                "shipped_at": utc_datetime(3),
                "delivered_at": utc_datetime(2),
                "weight": 3,
            },
            [],
        ),
    ],
)
def test_entity_contracts_list_all_errors_in_column_order(
    spark, entity, changes, failing
):
    rejected_df = validate(
        create_bronze_df(spark, record(entity, 1, **changes)), entity.contract
    )
    assert rows(rejected_df, "flatten(errors.loc)") == ([(failing,)] if failing else [])


def test_rule_is_checked_only_when_its_fields_are_valid(spark):
    contract = Contract(
        (
            Field("low", INT),
            Field("high end", INT, nullable=True),
            Field("code", text_matching("[A-Z]+", "capitals")),
        ),
        (Rule("ordered", ("low", "high end"), "low <= `high end`"),),
    )
    bronze_df = create_bronze_df(
        spark,
        {"low": 2, "high end": 1, "code": "A"},
        {"low": 2, "high end": None, "code": "A"},
        {"low": "x", "high end": 1, "code": "A"},
        {"low": 2, "high end": 1, "code": "a"},
    )
    assert rows(validate(bronze_df, contract), "ingestion_id", "errors.type") == [
        (1, ["ordered"]),
        (3, ["int_parsing"]),
        (4, ["value_error", "ordered"]),
    ]


@pytest.mark.parametrize("names", [[], ["a", "A"], ["payload"]])
def test_contract_rejects_empty_duplicate_or_reserved_fields(names):
    with pytest.raises(ValueError):
        Contract(tuple(Field(name, TEXT) for name in names))


def test_payload_has_explicit_nulls_decimal_strings_and_full_precision_timestamps(
    spark,
):
    timestamp = NOON.replace(microsecond=1)
    row = {
        "id": 1,
        "city": None,
        "price": Decimal("1299.90"),
        "since": date(2025, 1, 10),
        "at": timestamp,
    }
    source_df = create_df(
        spark,
        [row],
        "id BIGINT, city STRING, price DECIMAL(10, 2), since DATE, at TIMESTAMP",
    )
    [(text,)] = rows(source_df, payloads.encode(source_df.schema))
    as_strings = {
        "price": "1299.90",
        "since": "2025-01-10",
        "at": "2026-01-02T12:00:00.000001+00:00",
    }
    assert json.loads(text) == row | as_strings


def test_encode_rejects_non_json_serializable_column(spark):
    with pytest.raises(TypeError, match="photo"):
        payloads.encode(create_df(spark, [], "photo BINARY").schema)


ROW_STRATEGY = st.fixed_dictionaries(
    {
        "count": st.integers(-(2**63), 2**63 - 1),
        "amount": st.decimals("-99999999.99", "99999999.99", places=2),
        "flag": st.booleans(),
        "born": st.dates(),
        "seen": st.none() | st.datetimes(timezones=st.just(UTC)),
        "note": st.text(),
    }
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@HYPOTHESIS_SETTINGS
@given(st.lists(ROW_STRATEGY, min_size=40, max_size=60))
def test_any_row_round_trips_through_payload(spark, records):
    schema = "count BIGINT, amount DECIMAL(10, 2), flag BOOLEAN, born DATE, seen TIMESTAMP, note STRING"
    source_df = create_df(spark, records, schema)
    fields = [field for field in CASES if field.name in source_df.columns]
    bronze_df = to_bronze(encode_payloads(source_df, "seen"), 0, NOON)
    assert rows(parse_fields(bronze_df, fields), *source_df.columns) == rows(source_df)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("a'\\${}%_\n\"é\U0001f600"), min_size=30, max_size=40))
def test_any_text_round_trips_through_sql_literal(spark, texts):
    texts = [*texts, "${spark.app.name}"]
    assert rows(spark.sql(f"SELECT array({', '.join(map(literal, texts))})")) == [
        (texts,)
    ]
