"""Timestamp helpers for Python and SQL. Naive ``datetime`` values are treated as UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIN_TIMESTAMP = datetime(1900, 1, 1, tzinfo=UTC)
MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=UTC)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def now() -> datetime:
    return datetime.now(UTC)


def to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def to_micros(timestamp: datetime | None) -> int | None:
    return None if timestamp is None else (to_utc(timestamp) - EPOCH) // MICROSECOND


def from_micros(micros: int | None) -> datetime | None:
    return None if micros is None else EPOCH + micros * MICROSECOND


def next_monotonic_timestamp(
    previous: datetime | None, current_time: datetime
) -> datetime:
    """Return ``current_time``, or one microsecond after ``previous`` if the clock stalled or moved backwards."""
    return (
        to_utc(current_time)
        if previous is None
        else max(to_utc(current_time), previous + MICROSECOND)
    )


def micros_between(start: str, end: str) -> str:
    """Return a SQL expression for the signed difference ``end - start`` in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def elapsed(start: str, end: str, unit: timedelta) -> str:
    """Return a SQL expression for the signed difference ``end - start`` as a fractional number of ``unit``."""
    return f"({micros_between(start, end)} / {unit // MICROSECOND})"
