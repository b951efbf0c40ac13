"""Parse JSON payloads into typed columns inside the JVM."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.entities import Field
from tallyhouse.frames import repartition_small_input
from tallyhouse.functions import payloads
from tallyhouse.functions.kinds import FieldColumns
from tallyhouse.functions.sql import literal, quoted


def parse_fields(bronze: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a typed column per field without validation. Unparseable values become null.

    Text fields accept any value; non-string values are returned as their JSON text.
    """
    rows, field_columns = unpack_payload(
        repartition_small_input(bronze, "ingestion_id"),
        fields,
        lambda field: not field.kind.read_from_text,
    )
    return select_with_pushdown_barrier(
        rows,
        bronze.columns,
        {field.name: cols.value for field, cols in field_columns.items()},
    )


def unpack_payload(
    bronze: DataFrame, fields: Sequence[Field], needs_variant: Callable[[Field], bool]
) -> tuple[DataFrame, dict[Field, FieldColumns]]:
    """Add ``_body`` and the intermediate columns named by each field's :class:`FieldColumns`.

    A variant distinguishes missing from null and "1" from 1, but casting it to a string costs several times more
    than parsing the field as a string. ``FieldColumns.json`` is therefore only usable where ``needs_variant`` is true.
    """
    field_columns = {
        field: FieldColumns(
            f"_body.{quoted(field.name)}",
            f"_raw{index}",
            f"_text{index}",
            f"_value{index}",
        )
        for index, field in enumerate(fields)
    }
    struct_fields = ", ".join(
        f"{quoted(field.name)}: {'VARIANT' if needs_variant(field) else 'STRING'}"
        for field in fields
    )
    text_exprs = {
        cols.text: payloads.to_original_text(cols.raw, field.kind.is_text)
        for field, cols in field_columns.items()
    }
    rows = (
        with_body(bronze, f"STRUCT<{struct_fields}>")
        .selectExpr(
            "*",
            *(
                f"CAST({cols.json} AS STRING) AS {cols.raw}"
                for cols in field_columns.values()
            ),
        )
        .selectExpr(
            "*", *(f"{expression} AS {name}" for name, expression in text_exprs.items())
        )
        .selectExpr(
            "*",
            *(
                f"{field.kind.read(cols)} AS {cols.value}"
                for field, cols in field_columns.items()
            ),
        )
    )
    return rows, field_columns


def with_body(bronze: DataFrame, body_type: str) -> DataFrame:
    """Add ``_body``: the payload parsed as ``body_type``, or null if it does not match that type."""
    parsed = bronze.selectExpr(
        "*", f"{payloads.parse_payload('payload', body_type)} AS _parsed"
    )
    return parsed.selectExpr("*", f"{payloads.get_parsed_body('_parsed')} AS _body")


def select_with_pushdown_barrier(
    rows: DataFrame, passthrough: Sequence[str], computed: Mapping[str, str]
) -> DataFrame:
    """Select the ``passthrough`` and ``computed`` columns, evaluating the computed ones only once.

    Spark pushes a filter through a projection by inlining the expressions it references, which would re-parse the
    payload for each one. It does not push a filter through the generator that produces the column.
    """
    struct_fields = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in computed.items()
    )
    return rows.selectExpr(
        *map(quoted, passthrough), f"inline(array(named_struct({struct_fields})))"
    )
