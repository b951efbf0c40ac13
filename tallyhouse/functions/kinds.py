"""Payload field types, which define how JSON values are parsed and which errors malformed values produce.

Validation and the silver tables share these expressions, so any value that satisfies a contract can be parsed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampType,
)

from tallyhouse.functions.payloads import NUMBER_LITERAL_MARKER, is_number_literal
from tallyhouse.functions.sql import is_in, literal

# Spark's casts are lenient (accepting '2026' as a timestamp or ' 7' as a number), so these patterns guard them.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?+(?:Z|[+-]\d\d:\d\d)?+"
)
_INTEGER_PATTERN = r"-?\d++"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(?:\.\d++)?+"
_EMAIL_LOCAL_ATOM = r"[A-Za-z0-9!#$%&'*+\-/=?^_`{|}~]++"
_HOST_LABEL = r"[A-Za-z0-9]++(?:-++[A-Za-z0-9]++)*+"
_EMAIL = rf"(?!.{{255}}){_EMAIL_LOCAL_ATOM}(?:\.{_EMAIL_LOCAL_ATOM})*+@{_HOST_LABEL}(?:\.{_HOST_LABEL})++"

# JSON number patterns. An exponent of five or more digits would stall the cast to decimal.
_EXPONENT = r"(?:[eE][+-]?0*+\d{0,4})?"
_CASTABLE = r"[-\d.]++" + _EXPONENT
_UP_TO_19_DIGITS = r"-?[0.]*+(?:\d\.?){1,19}+[0.]*+" + _EXPONENT
_POWER_OF_TEN = r"[0.]*+1[0.]*+" + _EXPONENT
_ZERO = r"-?[0.]++(?:[eE].*)?"
_ZERO_OR_UNDERFLOW = rf"(?:{_ZERO}|.*[eE]-0*+\d{{5,}})"

# Accepted boolean representations (case-insensitive).
_TRUE = "(?i:true|t|yes|y|on|1)"
_FALSE = "(?i:false|f|no|n|off|0)"


def matches(text: str, pattern: str) -> str:
    """Return SQL that checks whether a string fully matches a Java regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def json_type(variant: str) -> str:
    """Return SQL for the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = "map('STR', 'string', 'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"
    type_name = (
        f"coalesce({type_map}[substr(schema_of_variant({variant}), 1, 3)], 'number')"
    )
    return (
        f"IF({is_number_literal(f'CAST({variant} AS STRING)')}, 'number', {type_name})"
    )


@dataclass(frozen=True)
class FieldColumns:
    """The columns that hold one field of a parsed payload."""

    json: str
    """The value as a variant; SQL null if the key is absent."""
    raw: str
    """The raw parser output, cast to a string."""
    text: str
    """The content of a string, or the JSON text of any other value; null for a JSON null."""
    value: str
    """The typed value; null if it cannot be parsed."""

    @property
    def is_spelled(self) -> str:
        """SQL that checks whether the value is a number literal with a fraction or an exponent."""
        return is_number_literal(self.raw)


@dataclass(frozen=True)
class FieldType:
    """A payload field type. The callables build SQL from the field's :class:`FieldColumns`."""

    data_type: DataType
    expects: str
    """A description of the expected format, used in error messages."""
    read: Callable[[FieldColumns], str]
    type_error: str
    """The error type for a value whose JSON type is not in ``json_types``."""
    form_error: Callable[[FieldColumns], str]
    """The error type for any other malformed value."""
    json_types: tuple[str, ...] = ("string",)
    well_formed: Callable[[FieldColumns], str] = (
        lambda slot: f"{slot.value} IS NOT NULL"
    )
    text_decides: bool = False
    """Whether the value can be parsed and validated from its text alone, without the variant."""

    @property
    def is_text(self) -> bool:
        """Whether this is a string type, which can represent any value (arrays and objects as JSON text)."""
        return isinstance(self.data_type, StringType)

    @property
    def read_from_text(self) -> bool:
        """Whether ``read`` works without the variant column."""
        return self.text_decides or self.json_types == ("string",)


def _is_integral(number: str) -> str:
    """Return SQL that checks, without rounding, whether a JSON number has no fractional part."""
    mantissa = f"substring_index(upper({number}), 'E', 1)"
    significant_digits = f"trim(TRAILING '-0' FROM replace({mantissa}, '.'))"
    exponent = f"coalesce(try_cast(split_part(upper({number}), 'E', 2) AS DOUBLE), 0)"
    integer_length = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    return f"length({significant_digits}) <= greatest({integer_length}, 0)"


def _number_literal_matches(slot: FieldColumns, pattern: str) -> str:
    return matches(slot.raw, NUMBER_LITERAL_MARKER + pattern)


def _parse_int(slot: FieldColumns) -> str:
    # A 64-bit integer has at most 19 significant digits, all of which this cast preserves.
    unrounded = f"CAST(try_cast({slot.text} AS DECIMAL(38, 19)) AS STRING)"
    return f"""try_cast(CASE
        WHEN {matches(slot.text, _INTEGER_PATTERN)} THEN {slot.text}
        WHEN {_number_literal_matches(slot, _ZERO)} THEN '0'
        WHEN {_number_literal_matches(slot, _UP_TO_19_DIGITS)} THEN regexp_extract({unrounded}, '^(-?[1-9][0-9]*)[.]0*$', 1)
        END AS BIGINT)"""


def _int_error(slot: FieldColumns) -> str:
    return f"IF({slot.is_spelled} AND NOT {_is_integral(slot.text)}, 'int_from_float', 'int_parsing')"


def _parse_money(slot: FieldColumns) -> str:
    return f"""try_cast(CASE
        WHEN {matches(slot.text, _DECIMAL_PATTERN)} THEN {slot.text}
        WHEN {_number_literal_matches(slot, _ZERO_OR_UNDERFLOW)} THEN '0'
        WHEN {_number_literal_matches(slot, _CASTABLE)} THEN {slot.text}
        END AS DECIMAL(10, 2))"""


def _parse_bool(slot: FieldColumns) -> str:
    return f"""CASE
        WHEN {matches(slot.text, _TRUE)} THEN true
        WHEN {matches(slot.text, _FALSE)} OR {_number_literal_matches(slot, _ZERO)} THEN false
        WHEN {_number_literal_matches(slot, _POWER_OF_TEN)} AND try_cast({slot.text} AS DOUBLE) = 1 THEN true END"""


def _parse_date(slot: FieldColumns) -> str:
    return f"CASE WHEN {matches(slot.text, _DATE_PATTERN)} THEN try_cast({slot.text} AS DATE) END"


def _parse_datetime(slot: FieldColumns) -> str:
    text = slot.text
    # Strip +00:00: the session time zone is UTC, and the cast is much faster without an offset lookup.
    direct_cast = f"try_cast(IF(endswith({text}, '+00:00'), substring_index({text}, '+', 1), {text}) AS TIMESTAMP)"
    # The cast rejects offsets above 18 hours, so fall back to applying the offset manually.
    local_time = f"try_cast(substr({text}, 1, length({text}) - 6) AS TIMESTAMP)"
    offset = f"try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)"
    return f"CASE WHEN {matches(text, _TIMESTAMP_PATTERN)} THEN coalesce({direct_cast}, {local_time} - {offset}) END"


def _constant_error(error_type: str) -> Callable[[FieldColumns], str]:
    return lambda slot: literal(error_type)


INT = FieldType(
    LongType(),
    "a whole number within 64 bits",
    _parse_int,
    "int_type",
    _int_error,
    json_types=("string", "number"),
    text_decides=True,
)
MONEY = FieldType(
    DecimalType(10, 2),
    "an amount of at most eight digits before the point",
    _parse_money,
    "decimal_type",
    _constant_error("decimal_parsing"),
    json_types=("string", "number"),
    text_decides=True,
)
BOOL = FieldType(
    BooleanType(),
    "true or false",
    _parse_bool,
    "bool_type",
    _constant_error("bool_parsing"),
    json_types=("string", "number", "boolean"),
    text_decides=True,
)
DATE = FieldType(
    DateType(),
    "a day as YYYY-MM-DD",
    _parse_date,
    "date_type",
    _constant_error("date_parsing"),
    text_decides=True,
)
DATETIME = FieldType(
    TimestampType(),
    "an ISO 8601 date and time",
    _parse_datetime,
    "datetime_type",
    _constant_error("datetime_parsing"),
    text_decides=True,
)
TEXT = FieldType(
    StringType(),
    "a string",
    lambda slot: slot.text,
    "string_type",
    _constant_error("value_error"),
    well_formed=lambda slot: f"schema_of_variant({slot.json}) = 'STRING' AND NOT {slot.is_spelled}",
)
EMAIL = replace(
    TEXT,
    expects="an email address of at most 254 characters",
    well_formed=lambda slot: matches(slot.text, _EMAIL),
    text_decides=True,
)


def text_matching(pattern: str, expects: str) -> FieldType:
    """Create a string field type whose values must fully match a Java regular expression."""
    return replace(
        TEXT,
        expects=expects,
        well_formed=lambda slot: f"{TEXT.well_formed(slot)} AND {matches(slot.text, pattern)}",
    )


def one_of(*members: str) -> FieldType:
    """Create a string enum field type whose values must exactly match one of ``members``."""
    is_unambiguous = all(
        member.isidentifier() and member not in ("true", "false") for member in members
    )

    def well_formed(slot: FieldColumns) -> str:
        is_member = is_in(slot.text, members)
        return (
            is_member if is_unambiguous else f"{TEXT.well_formed(slot)} AND {is_member}"
        )

    return replace(
        TEXT,
        expects=f"one of {', '.join(members)}",
        type_error="enum",
        form_error=_constant_error("enum"),
        well_formed=well_formed,
        text_decides=is_unambiguous,
    )
