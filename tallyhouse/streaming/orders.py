"""Streaming jobs that incrementally join orders with their shipments or items.

Either side may be updated or arrive arbitrarily late, and a stream-stream join cannot retract its output. Both
sides are therefore upserted into tables, and the result is recomputed only for the order id ranges that changed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.entities import ORDER_ITEMS, ORDERS, SHIPMENTS, Entity
from tallyhouse.files import Location
from tallyhouse.frames import alias_exprs
from tallyhouse.functions.ranges import id_range, in_ranges
from tallyhouse.functions.sql import literal
from tallyhouse.operators.fulfilment import order_tracking
from tallyhouse.operators.sales import daily_revenue
from tallyhouse.operators.silver import IS_UPSERT, usable_rows
from tallyhouse.session import map_concurrently
from tallyhouse.sources.silver import SilverTable
from tallyhouse.sources.tables import RangedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import Stream, union_streams, start, stream_folder


def start_order_tracking(
    orders: Stream, shipments: Stream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``order_tracking`` (status and shipment progress per order) from two bronze streams."""
    tracking_table = RangedTable(warehouse.gold("order_tracking").folder, "order_id")

    def update_tracking(
        orders_df: DataFrame, shipments_df: DataFrame, ranges: set[int]
    ) -> None:
        tracking_table.commit_ranges(
            tracking_table.draft(order_tracking(orders_df, shipments_df)), ranges
        )

    folder = stream_folder(warehouse, "order_tracking")
    return _start_join_query(
        {ORDERS: orders, SHIPMENTS: shipments},
        warehouse,
        folder,
        update_tracking,
        every,
    )


def start_daily_revenue(
    orders: Stream, items: Stream, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_revenue`` from two bronze streams, correcting for later cancellations and updates.

    Subtotals are stored per day and order id range, so each batch recomputes only the ranges it affects.
    """
    folder = stream_folder(warehouse, "daily_revenue")
    subtotals_table = RangedTable(folder / "subtotals", "first_order_id")

    def update_revenue(
        orders_df: DataFrame, items_df: DataFrame, ranges: set[int]
    ) -> None:
        orders_with_range_df = orders_df.selectExpr(
            "*", f"{id_range('order_id')} AS first_order_id"
        )
        subtotals_table.commit_ranges(
            subtotals_table.draft(
                daily_revenue(orders_with_range_df, items_df, "first_order_id")
            ),
            ranges,
        )
        daily_df = (
            subtotals_table.read()
            .groupBy("order_day")
            .agg(*alias_exprs(sold_items="sum(sold_items)", revenue="sum(revenue)"))
        )
        warehouse.gold("daily_revenue").replace(daily_df)

    return _start_join_query(
        {ORDERS: orders, ORDER_ITEMS: items}, warehouse, folder, update_revenue, every
    )


def _start_join_query(
    streams: Mapping[Entity, Stream],
    warehouse: Warehouse,
    folder: Location,
    update_output: Callable[[DataFrame, DataFrame, set[int]], None],
    every: str | None,
) -> StreamingQuery:
    """Upsert each batch, then call ``update_output`` with the current orders and child rows in the changed ranges."""
    tables = {entity: SilverTable(folder / entity.name, entity) for entity in streams}
    # Reassigning a child row affects both its new order and its previous one.
    changed_range_exprs = {
        column: f"collect_set(IF({IS_UPSERT}, {id_range(column)}, NULL))"
        for column in ("order_id", "previous_order_id")
    }

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        min_ingestion_ids = dict(
            batch_df.groupBy("bronze_table").min("ingestion_id").collect()
        )

        def upsert_entity(entity: Entity) -> list[int]:
            # Merging a replayed batch would detect no changes, so commit the changed ranges with the rows.
            table = tables[entity]
            if table.notes().get("batch") != batch_name:
                entity_df = batch_df.filter(f"bronze_table = {literal(entity.name)}")
                table.merge(
                    usable_rows(
                        entity_df,
                        warehouse.quarantine.read_log(
                            entity, min_ingestion_ids[entity.name] - 1
                        ),
                        entity,
                    ),
                    watch=["order_id"],
                    measures=changed_range_exprs,
                    notes=lambda result: {
                        "batch": batch_name,
                        "changed": [*chain(*result.measured.values())],
                    },
                )
            return table.notes()["changed"]

        batch_entities = [
            entity for entity in tables if entity.name in min_ingestion_ids
        ]
        ranges = set(
            chain(
                *map_concurrently(batch_df.sparkSession, batch_entities, upsert_entity)
            )
        )
        orders_table, child_table = tables.values()
        update_output(
            orders_table.read_ranges(ranges),
            child_table.read().filter(in_ranges("order_id", ranges)),
            ranges,
        )

    return start(union_streams(streams), folder, process_batch, every)
