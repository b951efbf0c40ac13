"""Determine which transforms can run based on the health of their sources."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from tallyhouse.entities import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    Entity,
)
from tallyhouse.plans.transform import DIMENSION_TABLES, ORDER_TABLES, SHIPMENT_TABLES
from tallyhouse.sources.warehouse import ReadLimits, Warehouse


@dataclass(frozen=True)
class TableGroup:
    """Tables that are transformed together, once ``all`` or ``any`` of their sources are ready."""

    tables: tuple[str, ...]
    sources: tuple[Entity, ...]
    needs: Callable[[Iterable[bool]], bool]


# Orders and order items must both be ready: an order published without its items would have an incorrect total.
TABLE_GROUPS: Mapping[str, TableGroup] = {
    "dimensions": TableGroup(DIMENSION_TABLES, (CUSTOMERS, PRODUCTS), any),
    "orders": TableGroup(ORDER_TABLES, (ORDERS, ORDER_ITEMS), all),
    "shipments": TableGroup(SHIPMENT_TABLES, (SHIPMENTS,), all),
}


@dataclass(frozen=True)
class GateDecision:
    tables: tuple[str, ...]
    """Tables in the groups that are allowed to run."""
    horizon: ReadLimits
    held: tuple[str, ...]
    """Names of the blocked groups. Their new rows stay in bronze until the groups can run."""


def evaluate_health_gate(
    warehouse: Warehouse, groups: Iterable[str] = TABLE_GROUPS
) -> GateDecision:
    """Select runnable groups from each source's latest health check. Ready sources are read up to the checked position."""
    ready_sources = warehouse.ready()
    tables = []
    blocked_groups = []
    for name in groups:
        if (group := TABLE_GROUPS[name]).needs(
            entity.name in ready_sources for entity in group.sources
        ):
            tables.extend(group.tables)
        else:
            blocked_groups.append(name)
    return GateDecision(
        tuple(tables), {**warehouse.validated(), **ready_sources}, tuple(blocked_groups)
    )
