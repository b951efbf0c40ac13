"""Temporary warehouses that the built-in jobs write to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.scratch import scratch_folder
from tallyhouse.sources.export import Export
from tallyhouse.sources.warehouse import Warehouse


def empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark).uri)


def seed_warehouse_from_export(
    export: Export, entities: Sequence[Entity] = ENTITIES, quarantine: bool = True
) -> Warehouse:
    """Create a warehouse seeded with the entities' exported logs and checkpoints, and optionally the quarantine."""
    warehouse = empty_warehouse(export.spark)
    export.hand_over(warehouse, entities, quarantine)
    return warehouse
