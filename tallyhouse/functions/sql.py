"""Helpers for safely rendering Python values and column names as SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from tallyhouse.functions.times import to_micros

# Escape the dollar sign because Spark substitutes ${...} variables before parsing.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"CAST('{value}' AS DOUBLE)"
        case Decimal():
            return f"{value:f}BD"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case datetime():
            return f"timestamp_micros({to_micros(value)})"
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def is_in(expression: str, values: Iterable[Any]) -> str:
    """Return a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def map_lookup(expression: str, mapping: Mapping[Any, Any]) -> str:
    """Return SQL that looks up an expression in a small dictionary. Missing keys map to null."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {cases} END" if cases else "NULL"


def percentiles(column: str, *levels: int) -> dict[str, str]:
    """Return aggregates named ``p<level>_<column>`` that share one mergeable sketch with 0.1% rank error."""
    sketch = f"percentile_approx({column}, array({', '.join(f'{level / 100}D' for level in levels)}), 1000)"
    return {
        f"p{level}_{column}": f"{sketch}[{index}]" for index, level in enumerate(levels)
    }
