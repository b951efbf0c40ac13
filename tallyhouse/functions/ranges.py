"""ID range bucketing and range predicates that support Parquet file skipping."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from tallyhouse.functions.sql import is_in

_MIN_WIDTH_BITS = 20
_LEADING_BITS = 7
_MAX_SPANS = 64


def id_range(key: str) -> str:
    """Return a SQL expression for the start of the range that contains an ID.

    Each range covers at least 2**20 IDs, and each power-of-two interval is split into at most 64 ranges. This
    scales to any table size without tuning and produces at most about 2,500 ranges.
    """
    width_bits = f"greatest({_MIN_WIDTH_BITS}, length(bin({key})) - {_LEADING_BITS})"
    return f"shiftleft(shiftright({key}, {width_bits}), {width_bits})"


def in_ranges(key: str, range_starts: Collection[int]) -> str:
    """Return a SQL predicate that checks whether an ID falls in any of the given ranges."""
    widths = {
        start: 1 << max(_MIN_WIDTH_BITS, (start % 2**64).bit_length() - _LEADING_BITS)
        for start in range_starts
    }
    spans = ((start, start + width - 1) for start, width in widths.items())
    return f"{build_span_filter(key, spans)} AND {is_in(id_range(key), sorted(range_starts))}"


def build_span_filter(key: str, spans: Iterable[tuple[int, int]]) -> str:
    """Build a pushdown predicate that matches at least the IDs in the disjoint ``(first, last)`` spans.

    Adjacent spans are merged into one ``BETWEEN``. If there are too many spans, only the widest gaps are excluded.
    """
    spans = sorted(spans)
    if not spans:
        return "false"
    gaps = {
        index: spans[index][0] - spans[index - 1][1] - 1
        for index in range(1, len(spans))
    }
    split_indices = sorted(
        sorted(filter(gaps.get, gaps), key=gaps.get, reverse=True)[: _MAX_SPANS - 1]
    )
    groups = zip([0, *split_indices], [*split_indices, len(spans)])
    return (
        "("
        + " OR ".join(
            f"{key} BETWEEN {spans[start][0]} AND {spans[end - 1][1]}"
            for start, end in groups
        )
        + ")"
    )
