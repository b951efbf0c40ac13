"""Surrogate keys and date keys for the star schema."""

from __future__ import annotations

from datetime import date

from tallyhouse.functions.sql import literal

UNKNOWN_KEY = "-1"
UNKNOWN_ID = -1
UNKNOWN_TEXT = "unknown"

CALENDAR_FIRST_DAY = date(2000, 1, 1)
CALENDAR_LAST_DAY = date(2099, 12, 31)


def surrogate_key(*parts: str) -> str:
    """Return SQL for the MD5 of the parts, cast to strings and hyphen-joined. Null and empty parts hash differently."""
    string_exprs = ", ".join(
        f"coalesce(CAST({part} AS STRING), '<null>')" for part in parts
    )
    return f"md5(concat_ws('-', {string_exprs}))"


def format_key_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp for use in a key, without trailing zeros: ``2026-01-02 09:00:00.25+00``."""
    padded = f"date_format({timestamp}, 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return f"concat(trim(TRAILING '.' FROM trim(TRAILING '0' FROM {padded})), '+00')"


def in_calendar(timestamp: str) -> str:
    """Return SQL that checks whether a timestamp falls within the date dimension's range."""
    return f"(to_date({timestamp}) BETWEEN {literal(CALENDAR_FIRST_DAY)} AND {literal(CALENDAR_LAST_DAY)})"


def date_key(timestamp: str) -> str:
    """Return SQL for a timestamp's YYYYMMDD integer date key, or null outside the date dimension's range.

    The date dimension has no gaps, so this is equivalent to looking up the key with a join.
    """
    key_expr = (
        f"year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp})"
    )
    return f"CASE WHEN {in_calendar(timestamp)} THEN {key_expr} END"
