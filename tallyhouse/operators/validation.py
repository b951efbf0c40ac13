"""Stateless, shuffle-free validation of payloads against a data contract.

Every row gets a cheap validity check. Only the few invalid rows are parsed again to produce error details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.entities import Contract, Field
from tallyhouse.frames import repartition_small_input
from tallyhouse.functions import payloads
from tallyhouse.functions.kinds import FieldColumns, json_type
from tallyhouse.functions.sql import is_in, literal, quoted
from tallyhouse.operators.parsing import select_with_pushdown_barrier, unpack_payload

NOT_AN_OBJECT_ERROR = "model_type"


def validate(bronze: DataFrame, contract: Contract) -> DataFrame:
    """Return the bronze rows that violate the contract, as ``(ingestion_id, resource_pk, errors)``."""
    return select_rejected_rows(flag_valid_rows(bronze, contract), contract)


def flag_valid_rows(bronze: DataFrame, contract: Contract) -> DataFrame:
    """Add a typed column for each contract field and an ``is_valid`` flag."""
    rows, field_columns = unpack_payload(
        repartition_small_input(bronze, "ingestion_id"),
        contract.fields,
        lambda field: field.nullable or not field.kind.text_decides,
    )
    values = {field.name: columns.value for field, columns in field_columns.items()}
    field_checks = " AND ".join(
        _is_valid_sql(field, columns) for field, columns in field_columns.items()
    )
    rule_checks = "".join(
        f" AND ({rule.condition}) IS NOT FALSE" for rule in contract.rules
    )
    typed_rows = select_with_pushdown_barrier(
        rows, bronze.columns, {**values, "_fields_pass": f"({field_checks}) IS TRUE"}
    )
    return typed_rows.selectExpr(
        "* EXCEPT (_fields_pass)", f"_fields_pass{rule_checks} AS is_valid"
    )


def select_rejected_rows(flagged_rows: DataFrame, contract: Contract) -> DataFrame:
    """Return the invalid rows from :func:`flag_valid_rows`, with their errors and the raw id from the payload."""
    rejected_rows = with_errors(
        flagged_rows.filter("NOT is_valid").selectExpr("ingestion_id", "payload"),
        contract,
    )
    return rejected_rows.selectExpr(
        "ingestion_id",
        f"{payloads.extract_original_value('payload', 'id')} AS resource_pk",
        "errors",
    )


def with_errors(bronze: DataFrame, contract: Contract) -> DataFrame:
    """Add ``errors``: one ``(type, loc, msg)`` per invalid field in contract order, then one per violated rule.

    A payload that is not a JSON object gets a single ``model_type`` error.
    """
    rows, field_columns = unpack_payload(bronze, contract.fields, lambda field: True)
    checked_rows = rows.selectExpr(
        *map(quoted, bronze.columns),
        "_body IS NOT NULL AS _is_object",
        *(
            f"{columns.value} AS {quoted(field.name)}"
            for field, columns in field_columns.items()
        ),
        f"array({', '.join(_error_type_sql(field, columns) for field, columns in field_columns.items())}) AS _types",
    )
    error_types = {
        field.name: f"_types[{position}]"
        for position, field in enumerate(contract.fields)
    }
    errors = [
        _error_struct_sql(
            error_types[field.name], [field.name], _describe_expected_value(field)
        )
        for field in contract.fields
    ]
    for rule in contract.rules:
        fields_valid = " AND ".join(
            f"{error_types[name]} IS NULL" for name in rule.fields
        )
        rule_error_type = (
            f"IF({fields_valid} AND NOT ({rule.condition}), {literal(rule.name)}, NULL)"
        )
        errors.append(_error_struct_sql(rule_error_type, [], rule.condition))
    contract_errors = (
        f"filter(array({', '.join(errors)}), error -> error.type IS NOT NULL)"
    )
    non_object_errors = (
        f"array({_error_struct_sql(literal(NOT_AN_OBJECT_ERROR), [], 'a JSON object')})"
    )
    return checked_rows.selectExpr(
        *map(quoted, bronze.columns),
        f"IF(_is_object, {contract_errors}, {non_object_errors}) AS errors",
    )


def explode_errors(rejected_rows: DataFrame) -> DataFrame:
    """Return one row per error. ``field`` is empty for errors that are not specific to a single field."""
    # Every rejected row has an error. A non-outer generator would make Spark recompute the errors for a non-empty check.
    return rejected_rows.selectExpr(
        "ingestion_id", "resource_pk", "inline_outer(errors)"
    ).selectExpr(
        "ingestion_id",
        "coalesce(get(loc, 0), '') AS field",
        "type AS error_type",
        "resource_pk",
    )


def _is_valid_sql(field: Field, columns: FieldColumns) -> str:
    condition = field.kind.well_formed(columns)
    if field.non_negative:
        # Read the sign from the raw text, because -0.001 would round to zero when cast.
        condition += f" AND NOT (startswith({columns.text}, '-') AND {columns.text} RLIKE '^-[0.]*[1-9]')"
    return (
        f"(is_variant_null({columns.json}) OR {condition})"
        if field.nullable
        else f"({condition})"
    )


def _error_type_sql(field: Field, columns: FieldColumns) -> str:
    kind = field.kind
    negative_case = (
        f"WHEN {kind.well_formed(columns)} THEN 'greater_than_equal'"
        if field.non_negative
        else ""
    )
    return f"""CASE
        WHEN {columns.json} IS NULL THEN 'missing'
        WHEN {_is_valid_sql(field, columns)} THEN NULL
        {negative_case}
        WHEN {is_in(json_type(columns.json), kind.json_types)} THEN {kind.form_error(columns)}
        ELSE {literal(kind.type_error)} END"""


def _describe_expected_value(field: Field) -> str:
    bound = ", not below zero" if field.non_negative else ""
    return field.kind.expects + bound + (", or null" if field.nullable else "")


def _error_struct_sql(error_type: str, location: list[str], expectation: str) -> str:
    loc = f"CAST(array({', '.join(map(literal, location))}) AS ARRAY<STRING>)"
    return f"named_struct('type', {error_type}, 'loc', {loc}, 'msg', {literal(f'expected {expectation}')})"
