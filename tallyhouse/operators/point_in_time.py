"""Joining each fact to the version of its key that was valid at the fact's time.

Joined on the key alone, every fact would be compared with every version of its key, which is quadratic for a
customer who both orders and changes often. The versions of such a busy key are therefore filed in time grids:
each in the finest grid whose cells are at least as long as itself. There it touches at most two cells, and it
shares them with a bounded number of others, since versions do not overlap. A fact looks into one cell per grid
that its key uses. That leaves an equi-join with a bounded number of comparisons per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs
from tallyhouse.functions.times import MAX_TIMESTAMP, to_micros
from tallyhouse.operators.skew import PrefixScan, scan_by_key
from tallyhouse.scratch import stage

FEW_VERSIONS = 32
"""A key with no more versions than this needs no grid."""

# Cell lengths as powers of two microseconds, from 64 microseconds to 51 days. The last grid spans all time.
_BIN_WIDTH_BITS = (6, 12, 18, 24, 30, 36, 42)
_UNBOUNDED_BIN_BITS = 63


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Add ``version``: a struct of the version with the fact's key and ``valid_from <= at < valid_to``, or null.

    The versions of a key must not overlap. One without a ``valid_to`` lasts until the end of time.
    """
    spans = versions.selectExpr(
        key,
        "struct(*) AS version",
        "unix_micros(valid_from) AS _from",
        f"coalesce(unix_micros(valid_to), {to_micros(MAX_TIMESTAMP)}) AS _to",
    ).filter("_from < _to")

    # Staged, the busy keys have a known size: few are broadcast, and the facts are not shuffled to meet them.
    busy = stage(
        _find_keys_with_many_versions(spans, key), with_gaps="count_if(_has_gaps)"
    )
    if busy.measured["with_gaps"]:
        gaps = _find_version_gaps(
            spans.join(busy.rows.filter("_has_gaps"), key, "left_semi"), key
        )
        spans = spans.unionByName(gaps, allowMissingColumns=True)
        busy = stage(_find_keys_with_many_versions(spans, key))

    cells = (
        spans.join(busy.rows, key, "left")
        .selectExpr(
            "*",
            f"IF(_grids IS NULL, {_UNBOUNDED_BIN_BITS}, {_bin_width_bits_sql()}) AS _grid",
        )
        .selectExpr(
            f"{key} AS _key",
            "_grid",
            "explode(sequence(shiftright(_from, _grid), shiftright(_to - 1, _grid))) AS _cell",
            "_from",
            "_to",
            "version",
        )
    )
    # With its gaps filled, a history has a span for every fact within it, so the fact's other probes can be dropped.
    is_sure = (
        f"coalesce(unix_micros({at}) >= _first AND unix_micros({at}) < _last, false)"
    )
    probes = facts.join(busy.rows, key, "left").selectExpr(
        *facts.columns,
        f"unix_micros({at}) AS _at",
        f"{is_sure} AS _is_sure",
        f"explode(IF({is_sure}, _grids, array({_UNBOUNDED_BIN_BITS}))) AS _probed_grid",
    )
    same_cell = f"{key} = _key AND _probed_grid = _grid AND shiftright(_at, _probed_grid) = _cell"
    return (
        probes.join(
            cells, F.expr(f"{same_cell} AND _from <= _at AND _at < _to"), "left"
        )
        .filter("_from IS NOT NULL OR NOT _is_sure")
        .selectExpr(*facts.columns, "version")
    )


def _bin_width_bits_sql() -> str:
    return f"CASE {' '.join(f'WHEN _to - _from <= {1 << grid} THEN {grid}' for grid in _BIN_WIDTH_BITS)} ELSE {_UNBOUNDED_BIN_BITS} END"


def _find_keys_with_many_versions(spans: DataFrame, key: str) -> DataFrame:
    summary = alias_exprs(
        _versions="count(*)",
        _first="min(_from)",
        _last="max(_to)",
        _has_gaps="sum(_to - _from) < max(_to) - min(_from)",
        _grids=f"collect_set({_bin_width_bits_sql()})",
    )
    return spans.groupBy(key).agg(*summary).filter(f"_versions > {FEW_VERSIONS}")


def _find_version_gaps(spans: DataFrame, key: str) -> DataFrame:
    """The times between a key's versions, as spans without a version."""

    def find(rows: DataFrame, scan: PrefixScan) -> DataFrame:
        followers = scan.before(rows, ["_from"], _ended=("max", "_to")).filter(
            "_ended < _from"
        )
        return followers.selectExpr(key, "_ended AS _from", "_from AS _to")

    return scan_by_key(spans.select(key, "_from", "_to"), [key], find)
