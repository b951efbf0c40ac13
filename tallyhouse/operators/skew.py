"""Skew-resistant joins, running aggregates and rankings that stay parallel when the data has hot keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs
from tallyhouse.scratch import stage

Order = Sequence[Column | str]
Aggregate = tuple[str, str]

HOT_KEY_ROWS = 100_000
"""Row count above which a key is considered hot. Also the maximum window partition size in :func:`scan_by_key`."""

# SQL templates that merge two partial aggregates, either of which may be null.
_COMBINE = {
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


def join_parent(
    children: DataFrame, parents: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join on a key that may be skewed on the child side.

    Adaptive query execution splits skewed partitions only if both sides come directly from a shuffle. Parents
    just aggregated by the join key would skip their shuffle, so the key goes through a no-op generator to force one.
    Unlike other expressions, a generator also blocks pushdown of the join's filters into the parent plan, so
    other joins can reuse that plan.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return children.join(
        parents.withColumn(keys[0], F.expr(f"explode(array({keys[0]}))")), keys, how
    )


def join_children(
    parents: DataFrame, children: DataFrame, key: str, stored: bool = False
) -> DataFrame:
    """Perform a one-to-many left join. The parent key must be unique and non-null.

    For columns present on both sides, the parent's is kept. Spark can split a hot key on either side of an inner
    join but not on the right side of a left join, so unmatched parents are found separately. Set ``stored`` for
    materialized parents: that lookup then reads only the key column, leaving a single join on full rows.
    """
    parents = parents.filter(f"{key} IS NOT NULL")
    children = children.drop(*set(parents.columns) - {key})
    if stored:
        keys = parents.selectExpr(key, "true AS _is_parent").union(
            children.selectExpr(key, "false")
        )
        unmatched_keys = (
            keys.groupBy(key)
            .agg(*alias_exprs(_is_alone="bool_and(_is_parent)"))
            .filter("_is_alone")
            .select(key)
        )
        return join_parent(
            children.unionByName(unmatched_keys, allowMissingColumns=True),
            parents,
            key,
            "inner",
        )
    unmatched_parents = parents.join(
        children.selectExpr(key).distinct(), key, "left_anti"
    )
    return join_parent(children, parents, key, "inner").unionByName(
        unmatched_parents, allowMissingColumns=True
    )


@dataclass(frozen=True)
class PrefixScan:
    """Computes running aggregates per key. :func:`scan_by_key` passes an instance to its callback."""

    keys: Sequence[str]
    splits_keys: bool

    def before(
        self, rows: DataFrame, order_by: Order, **aggregates: Aggregate
    ) -> DataFrame:
        """Add a column per ``name=(function, expression)`` with the max, min or sum over the key's preceding rows.

        Hot keys are sorted globally and split into fixed-size blocks, regardless of value distribution. Each
        block is scanned independently, then combined with the aggregate of the preceding blocks.
        """
        if not self.splits_keys:
            return _with_running_aggregates(rows, self.keys, order_by, aggregates)

        # Wrap the key in a struct to make the join null-safe.
        block_key = ["_key", "_block"]
        block_id = f"monotonically_increasing_id() DIV {HOT_KEY_ROWS}"
        block_columns = alias_exprs(
            _key=f"struct({', '.join(self.keys)})", _block=block_id
        )
        blocks = stage(
            rows.orderBy(*self.keys, *order_by).select("*", *block_columns)
        ).rows
        block_aggs = {}
        prefix_aggs = {}
        combined_exprs = {}
        for name, (function, expression) in aggregates.items():
            block_aggs[name] = f"{function}({expression})"
            prefix_aggs[f"_earlier_{name}"] = (function, name)
            combined_exprs[name] = _COMBINE[function].format(name, f"_earlier_{name}")
        prefixes = _with_running_aggregates(
            blocks.groupBy(*block_key).agg(*alias_exprs(**block_aggs)),
            ["_key"],
            ["_block"],
            prefix_aggs,
        )
        scanned = _with_running_aggregates(
            blocks, block_key, order_by, aggregates
        ).join(prefixes.drop(*block_aggs), block_key)
        return scanned.select(*rows.columns, *alias_exprs(**combined_exprs))


def scan_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, PrefixScan], DataFrame],
) -> DataFrame:
    """Run ``compute(rows, scan)``, using standard windows for regular keys and a blockwise scan for hot keys."""
    staged = stage(rows)
    rows = staged.rows
    if staged.row_count > HOT_KEY_ROWS:
        hot_keys = stage(
            rows.groupBy(*keys).count().filter(f"count > {HOT_KEY_ROWS}").drop("count")
        )
        if hot_keys.row_count:
            hot_key_lookup = hot_keys.rows.toDF(*(f"_hot_{key}" for key in keys))
            is_hot = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))
            regular_result = compute(
                rows.join(hot_key_lookup, is_hot, "left_anti"),
                PrefixScan(keys, splits_keys=False),
            )
            hot_result = compute(
                rows.join(hot_key_lookup, is_hot, "left_semi"),
                PrefixScan(keys, splits_keys=True),
            )
            return regular_result.unionByName(hot_result)
    return compute(rows, PrefixScan(keys, splits_keys=False))


def with_global_rank(rows: DataFrame, order_by: Order, rank_column: str) -> DataFrame:
    """Add a global row number starting at 1. Only small inputs are processed in a single task."""

    def add_row_number(rows: DataFrame, scan: PrefixScan) -> DataFrame:
        counted = scan.before(rows, order_by, _ahead=("sum", "1"))
        return counted.selectExpr(
            "* EXCEPT (_all, _ahead)",
            f"CAST(coalesce(_ahead, 0) + 1 AS INT) AS {rank_column}",
        )

    return scan_by_key(rows.selectExpr("*", "0 AS _all"), ["_all"], add_row_number)


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: F.expr(f"{function}({expression})").over(window)
            for name, (function, expression) in aggregates.items()
        }
    )
