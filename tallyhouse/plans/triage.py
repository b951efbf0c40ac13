"""Bulk resolution of quarantine entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.operators.quarantine import (
    recheck_open_entries,
    find_superseded_entries,
)
from tallyhouse.scratch import stage
from tallyhouse.sources.warehouse import Warehouse


def close_superseded(warehouse: Warehouse, as_of: datetime) -> int:
    """Resolve open entries superseded by a later valid version of the record, and return the number resolved."""
    return warehouse.quarantine.resolve(
        find_superseded_entries(warehouse.quarantine.read(), warehouse.logs()), as_of
    )


def revalidate_open(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Resolve open entries whose payload passes the current data contract.

    Returns ``(quarantine_id, error_count)`` for every entry whose payload was found and checked.
    """
    rechecked_df = stage(
        recheck_open_entries(warehouse.quarantine.read(), warehouse.logs())
    ).rows
    valid_df = rechecked_df.filter("error_count = 0").selectExpr(
        "quarantine_id", "'revalidated' AS status"
    )
    warehouse.quarantine.resolve(valid_df, as_of)
    return rechecked_df
