"""Serialization and strict parsing of JSON payloads."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql.types import (
    BinaryType,
    DayTimeIntervalType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
    YearMonthIntervalType,
)

from tallyhouse.functions.sql import literal, quoted

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# The sentinel is random so that a payload cannot spoof the envelope or a marked number literal.
_SENTINEL = f"x{uuid4().hex[:12]}"
NUMBER_LITERAL_MARKER = f"{_SENTINEL}="

# Parsers normalize some numbers (7.50, 1e3, -0) or round them to doubles. These patterns match the next such number.
_NUMBER_LITERAL_PREFILTER = r"[:,\[](?<!\d:)\s*+(?:-?\d++[.eE]|-0)"
_BEFORE_NUMBER_LITERAL = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)"""
)
_NUMBER_LITERAL = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"


def encode(schema: StructType) -> str:
    """Return SQL that serializes a row to JSON with explicit nulls, decimals as strings and microsecond timestamps."""
    struct_args = ", ".join(
        f"{literal(field.name)}, {_to_serializable_sql(field)}" for field in schema
    )
    return f"to_json(named_struct({struct_args}), {_options_to_sql(_WRITE_OPTIONS)})"


def parse_payload(payload: str, body_type: str) -> str:
    """Return SQL that parses a payload as ``body_type``. Pass the result to :func:`get_parsed_body`.

    ``from_json`` alone cannot distinguish an empty object from a non-object value, and it ignores trailing content
    after the first value. The payload is therefore wrapped in an envelope and accepted only if it is exactly one
    value between two sentinel keys that it cannot spoof.

    Numbers that the parser would normalize are first converted to marked strings. See :func:`is_number_literal` and
    :func:`to_original_text`.
    """
    pattern = literal(_BEFORE_NUMBER_LITERAL + _NUMBER_LITERAL)
    replacement = literal(f'$1"{NUMBER_LITERAL_MARKER}$2"')
    marked_payload = f"regexp_replace({payload}, {pattern}, {replacement})"
    prepared_payload = f"IF({payload} RLIKE {literal(_NUMBER_LITERAL_PREFILTER)}, {marked_payload}, {payload})"
    envelope = f"""concat('{{"held":{{"{_SENTINEL}":', {prepared_payload}, ',"{_SENTINEL}.":null}}}}')"""
    schema = f"held MAP<STRING, {body_type}>, broken STRING"
    return f"from_json({envelope}, {literal(schema)}, {_options_to_sql(_READ_OPTIONS)})"


def get_parsed_body(parsed: str) -> str:
    """Return SQL for the value parsed by :func:`parse_payload`; null if it is truncated or has the wrong type."""
    is_complete = f"{parsed}.broken IS NULL AND map_keys({parsed}.held) = array('{_SENTINEL}', '{_SENTINEL}.')"
    return f"CASE WHEN {is_complete} THEN get(map_values({parsed}.held), 0) END"


def is_number_literal(raw: str) -> str:
    """Return SQL that checks whether a stringified parsed value was -0 or a number with a fraction or exponent."""
    return f"startswith({raw}, '{NUMBER_LITERAL_MARKER}')"


def to_original_text(raw: str, nested: bool = True) -> str:
    """Return SQL that restores the original text of a stringified parsed value by removing number markers.

    If ``nested`` is true, numbers inside arrays and objects are restored too.
    """
    if not nested:
        return f"replace({raw}, '{NUMBER_LITERAL_MARKER}')"
    marker_pattern = literal(f'"?{NUMBER_LITERAL_MARKER}([^"]*+)"?')
    return f"IF(contains({raw}, '{NUMBER_LITERAL_MARKER}'), regexp_replace({raw}, {marker_pattern}, '$1'), {raw})"


def extract_original_value(payload: str, key: str) -> str:
    """Return SQL that extracts the original text of a JSON object's top-level value, with strings unquoted."""
    value = f"({get_parsed_body('parsed')}).{quoted(key)}"
    return f"transform(array({parse_payload(payload, f'STRUCT<{quoted(key)}: STRING>')}), parsed -> {to_original_text(value)})[0]"


def _to_serializable_sql(field: StructField) -> str:
    column = quoted(field.name)
    match field.dataType:
        case DecimalType():
            return f"CAST({column} AS STRING)"
        case TimestampNTZType():
            return f"CAST({column} AS TIMESTAMP)"
        case BinaryType() | DayTimeIntervalType() | YearMonthIntervalType():
            raise TypeError(
                f"column {field.name} of type {field.dataType.simpleString()} has no JSON form"
            )
    return column


def _options_to_sql(options: dict[str, str]) -> str:
    return f"map({', '.join(f'{literal(name)}, {literal(value)}' for name, value in options.items())})"
