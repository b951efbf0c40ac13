"""SQL expression builders for array operations that have no built-in Spark function."""

from __future__ import annotations

_BLOCK_SIZE = 256


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, because Spark re-evaluates repeated expressions inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running_sum(array_expr: str) -> str:
    """Return a SQL expression for the cumulative sum of an integer array."""
    return _prefix_scan(array_expr, "{} + {}")


def running_max(array_expr: str) -> str:
    """Return a SQL expression for the cumulative maximum of an array of non-negative integers."""
    return _prefix_scan(array_expr, "greatest({}, {})")


def format_spans(spans: str) -> str:
    """Return a SQL expression that formats an array of spans as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def _prefix_scan(array_expr: str, combine: str) -> str:
    """Scan within blocks and then across block totals, because a fold copies its accumulator array at every step."""

    def scan(values: str) -> str:
        step = combine.format("element_at(so_far, -1)", "addend")
        return f"aggregate({values}, array(0), (so_far, addend) -> array_append(so_far, {step}))"

    block_scan = scan(f"slice(addends, block_start + 1, {_BLOCK_SIZE})")
    block_scans = f"transform(sequence(0, size(addends), {_BLOCK_SIZE}), block_start -> {block_scan})"
    carries = scan("transform(folds, folded -> element_at(folded, -1))")
    with_carry = f"transform(slice(folded, 2, {_BLOCK_SIZE}), local -> {combine.format('carries[block_number]', 'local')})"
    result = f"flatten(transform(folds, (folded, block_number) -> {with_carry}))"
    return let(
        "addends",
        array_expr,
        let("folds", block_scans, let("carries", carries, result)),
    )
