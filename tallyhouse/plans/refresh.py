"""Run an end-to-end refresh cycle, from ingesting source changes to testing the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.plans.ingestion import land_changes
from tallyhouse.plans.monitoring import (
    HealthCheckResult,
    run_cycle_tests,
    run_source_checks,
)
from tallyhouse.plans.transform import TransformResult, transform
from tallyhouse.plans.validation import ValidationResult, validate_new_rows
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import run_concurrently, map_concurrently
from tallyhouse.sources.ledger import AttemptMetrics, Run
from tallyhouse.sources.operational import ParquetSource, Source
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    warehouse: Warehouse
    ingested: Mapping[str, tuple[AttemptMetrics, ValidationResult]]
    """Ingestion metrics and validation results, keyed by entity name."""
    checked: HealthCheckResult
    transformed: TransformResult


def refresh(
    spark: SparkSession,
    source: Source | str,
    warehouse_dir: str,
    as_of: datetime,
    *,
    run: Run | None = None,
    stop_on_alert: bool = False,
    test_everything: bool = False,
) -> RefreshResult:
    """Ingest and validate changes for all entities, check source health, then update and test the tables.

    ``source`` may be a directory of Parquet tables. On an empty warehouse this performs the initial load. Every
    step starts from persisted state, so rerunning after an interruption at any point produces the same tables. With
    ``stop_on_alert``, a triggered check raises ``ChecksTriggeredError`` before silver is modified. After the initial
    load, bronze and silver rows tested in an earlier cycle are retested only when ``test_everything`` is set.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    resolved_source = (
        ParquetSource(spark, source) if isinstance(source, str) else source
    )
    run = run or Run()

    def ingest(entity: Entity) -> tuple[AttemptMetrics, ValidationResult]:
        metrics = land_changes(warehouse, resolved_source, entity, as_of, run)
        # Keep the parsed rows on the first load, since the empty silver table also needs the full bronze log.
        is_first_load = not warehouse.silver(entity).state().total_rows
        return metrics, validate_new_rows(
            warehouse, entity, as_of, run, keep_parsed=is_first_load
        )

    def check_source_health() -> HealthCheckResult:
        return run_source_checks(warehouse, as_of)

    def transform_and_test() -> TransformResult:
        read_limits = warehouse.validated()
        merges = transform(
            warehouse, as_of, horizon=read_limits, tested=(), store_customers=True
        ).merges
        return TransformResult(
            merges, run_cycle_tests(warehouse, read_limits, as_of, test_everything)
        )

    with scratch_scope():
        ingestion_results = dict(
            zip(
                (entity.name for entity in ENTITIES),
                map_concurrently(spark, ENTITIES, ingest),
            )
        )
        if stop_on_alert:
            health_result = check_source_health()
            health_result.raise_if_fired()
            transform_result = transform_and_test()
        else:
            health_result, transform_result = run_concurrently(
                spark, check_source_health, transform_and_test
            )
    return RefreshResult(
        warehouse.reopened(), ingestion_results, health_result, transform_result
    )
