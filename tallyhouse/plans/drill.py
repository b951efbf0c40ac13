"""Fault injection to verify that ingestion recovers from a worst-case crash on a given cluster and file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import Entity
from tallyhouse.functions.sql import literal
from tallyhouse.operators.progress import Position
from tallyhouse.plans.ingestion import land_changes
from tallyhouse.schemas import INGESTION
from tallyhouse.sources.checkpoints import CheckpointStore
from tallyhouse.sources.ledger import Run
from tallyhouse.sources.operational import CutoffSource, Source
from tallyhouse.sources.warehouse import Warehouse


class InjectedFailure(Exception):
    """Raised to simulate a crash during ingestion."""


def simulate_restart(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str,
    entity: Entity,
    cutoffs: Sequence[datetime | None],
    fail_on_run: int,
    as_of: datetime,
) -> DataFrame:
    """Run one ingestion per cutoff, reading source changes up to that cutoff (all changes if it is None).

    Run number ``fail_on_run`` fails between landing and checkpointing, and is retried. Every attempt reopens the
    warehouse, so it relies only on persisted state. Returns one row per run, with counts from the final bronze log.
    """
    report_exprs, previous_last_id = [], 0
    for run_no, cutoff in enumerate(cutoffs, start=1):
        run = Run(dag_id="restart_drill")
        run_source = source if cutoff is None else CutoffSource(source, cutoff)
        if run_no == fail_on_run:
            failing_warehouse = Warehouse(spark, warehouse_dir)
            failing_warehouse.checkpoints = _FailingCheckpoints(
                failing_warehouse.checkpoints.folder, failing_warehouse.source_system
            )
            with suppress(InjectedFailure):
                land_changes(failing_warehouse, run_source, entity, as_of, run)
            run = replace(run, try_number=2)
        warehouse = Warehouse(spark, warehouse_dir)
        land_changes(warehouse, run_source, entity, as_of, run)

        last_id = warehouse.bronze(entity).last_landing().last_id
        watermark = warehouse.checkpoints.get(INGESTION, entity.name).position
        report_exprs.append(
            f"""struct({literal(entity.name)} AS resource, {run_no} AS run_no,
                       count_if(ingestion_id > {previous_last_id} AND ingestion_id <= {last_id}) AS rows_landed,
                       count_if(ingestion_id <= {last_id}) AS total_rows,
                       CAST({literal(watermark)} AS TIMESTAMP) AS watermark)"""
        )
        previous_last_id = last_id
    bronze = Warehouse(spark, warehouse_dir).bronze(entity).read()
    return bronze.selectExpr(f"array({', '.join(report_exprs)}) AS runs").selectExpr(
        "inline(runs)"
    )


class _FailingCheckpoints(CheckpointStore):
    def set(self, stage: str, resource: str, position: Position) -> NoReturn:
        raise InjectedFailure(
            f"stopped on purpose before storing the watermark of {resource}"
        )
