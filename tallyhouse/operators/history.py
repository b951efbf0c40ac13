"""SCD Type 2 history: one row per version of an entity, valid over ``[valid_from, valid_to)``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import alias_exprs
from tallyhouse.functions.sql import literal
from tallyhouse.operators.silver import latest_per_key
from tallyhouse.operators.skew import Aggregate, PrefixScan, scan_by_key


def snapshot_history(
    df: DataFrame, key: str, existing_history: DataFrame | None = None
) -> DataFrame:
    """Build the history equivalent to taking a snapshot at every distinct ``ingested_at`` of the usable rows.

    A snapshot opens a version when a key is new or its ``updated_at`` has strictly increased, whether or not an
    attribute changed. States superseded between two snapshots are lost. All snapshots are computed in one
    ordered pass: a row opens a version if it is newer than all preceding rows for its key.

    If given, ``existing_history`` is extended. Its versions can replace the rows it was built from, because a row
    that did not open a version never will. It is therefore safe to replay rows or split them across batches.
    """

    def build_versions(df: DataFrame, scan: PrefixScan) -> DataFrame:
        if scan.splits_keys:
            df = latest_per_key(df, key, "ingested_at")
        sort_order = [
            "ingested_at",
            F.desc("updated_at"),
            F.desc("bronze_ingestion_id"),
        ]
        with_running_max = scan.before(df, sort_order, _newest=("max", "updated_at"))
        versions = with_running_max.filter(
            "_newest IS NULL OR updated_at > _newest"
        ).drop("_newest")
        return _with_validity_interval(versions, scan)

    if existing_history is not None:
        existing_versions = existing_history.drop("valid_from", "valid_to")
        df = existing_versions.unionByName(df.selectExpr(*existing_versions.columns))
    return scan_by_key(df, [key], build_versions)


def full_history(df: DataFrame, key: str) -> DataFrame:
    """Build one version per key and distinct ``updated_at``, including late-arriving records.

    ``in_snapshot`` is false for the states that :func:`snapshot_history` omits: those ingested together with or
    after a newer state.
    """

    def build_versions(states: DataFrame, scan: PrefixScan) -> DataFrame:
        return _with_validity_interval(
            states, scan, _overtaken=("min", "_landed")
        ).selectExpr(
            "* EXCEPT (_landed, _overtaken)",
            "coalesce(_landed < _overtaken, true) AS in_snapshot",
        )

    value_columns = ", ".join(
        column
        for column in df.columns
        if column not in (key, "updated_at", "ingested_at")
    )
    states = df.groupBy(key, "updated_at").agg(
        *alias_exprs(
            _state=f"max_by(struct({value_columns}), bronze_ingestion_id)",
            _landed="min(ingested_at)",
        )
    )
    return scan_by_key(
        states.selectExpr(key, "updated_at", "_state.*", "_landed"),
        [key],
        build_versions,
    )


def attribute_changes(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per version and changed attribute, with the old and new values as strings.

    Each version starts where the previous one ends, so the self-join is one-to-one and unaffected by key skew.
    """
    values = f"struct({', '.join(f'CAST({name} AS STRING) AS {name}' for name in attributes)})"
    old = history.selectExpr(key, "valid_to AS changed_at", f"{values} AS _old")
    new = history.selectExpr(key, "valid_from AS changed_at", f"{values} AS _new")
    change_structs = ", ".join(
        f"struct({literal(name)} AS attribute, _old.{name} AS old_value, _new.{name} AS new_value)"
        for name in attributes
    )
    changes = old.join(new, [key, "changed_at"]).selectExpr(
        key, "changed_at", f"inline(array({change_structs}))"
    )
    return changes.filter("old_value IS DISTINCT FROM new_value")


def monthly_customer_base(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count total, active and newly moved-in customers per country at the start of each month.

    Versions are aggregated as month ranges before being exploded, which avoids shuffling each one once per month.
    """
    first_index, last_index = (
        month.year * 12 + month.month - 1 for month in (first_month, last_month)
    )
    month_ranges = history.selectExpr(
        "customer_id",
        "country",
        "is_active",
        f"greatest({_month_index_before('valid_from')} + 1, {first_index - 1}) AS first_month",
        f"least({_month_index_before('valid_to')}, {last_index}) AS last_month",
    ).filter("first_month <= last_month")
    # Each customer now has at most one version per month, which bounds the window partition size.
    previous_version = "lag(struct(country, last_month)) OVER (PARTITION BY customer_id ORDER BY first_month)"
    has_moved = "previous.last_month = first_month - 1 AND previous.country IS DISTINCT FROM country"
    range_counts = (
        month_ranges.selectExpr("*", f"{previous_version} AS previous")
        .groupBy("country", "first_month", "last_month")
        .agg(
            *alias_exprs(
                total="count(*)",
                active="count_if(is_active)",
                moved=f"count_if({has_moved})",
            )
        )
    )
    return (
        range_counts.selectExpr(
            "*", "explode(sequence(first_month, last_month)) AS month"
        )
        .filter(f"month >= {first_index}")
        .groupBy(
            *alias_exprs(month_start="make_date(month DIV 12, month % 12 + 1, 1)"),
            "country",
        )
        .agg(
            *alias_exprs(
                customers="sum(total)",
                active_customers="sum(active)",
                moved_in="sum(IF(month = first_month, moved, 0))",
            )
        )
    )


def _with_validity_interval(
    versions: DataFrame, scan: PrefixScan, **newer_version_aggs: Aggregate
) -> DataFrame:
    with_valid_from = versions.selectExpr("*", "updated_at AS valid_from")
    return scan.before(
        with_valid_from,
        [F.desc("updated_at")],
        valid_to=("min", "updated_at"),
        **newer_version_aggs,
    )


def _month_index_before(timestamp: str) -> str:
    """Return SQL for the index of the last month that starts strictly before a timestamp."""
    previous_instant = f"({timestamp} - INTERVAL 1 MICROSECOND)"
    return f"(year({previous_instant}) * 12 + month({previous_instant}) - 1)"
