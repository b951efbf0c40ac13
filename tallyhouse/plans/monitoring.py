"""Run health checks and data tests on a warehouse and persist the results."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.expectations import WAREHOUSE_TESTS
from tallyhouse.functions.sql import is_in, literal
from tallyhouse.operators import health
from tallyhouse.operators.quality import (
    DataTest,
    RowTest,
    Tables,
    run_tests,
    get_required_tables,
)
from tallyhouse.operators.star import MODELS
from tallyhouse.schemas import VALIDATION
from tallyhouse.sources.warehouse import ReadLimits, Warehouse


@dataclass(frozen=True)
class HealthCheckResult:
    results: DataFrame
    fired: int
    unhealthy: Collection[str]
    """Resources with at least one triggered check."""

    def raise_if_fired(self) -> None:
        if self.fired:
            health.raise_if_fired(self.results)


def run_source_checks(
    warehouse: Warehouse,
    as_of: datetime,
    entities: Sequence[Entity] = ENTITIES,
    checks: Sequence[health.SourceCheck] = health.DEFAULT_SOURCE_CHECKS,
) -> HealthCheckResult:
    """Run source health checks for the given entities and mark those with no triggered checks as ready to transform."""
    cursors = {
        entity.name: warehouse.checkpoints.get(VALIDATION, entity.name).position or 0
        for entity in entities
    }
    source_filter = f"source_system = {literal(warehouse.source_system)} AND {is_in('resource', cursors)}"
    result = _store_check_results(
        warehouse,
        health.check_sources(warehouse.ledger.read().filter(source_filter), checks),
        as_of,
    )
    for entity in entities:
        warehouse.signal(
            entity, entity.name not in result.unhealthy, cursors[entity.name]
        )
    return result


def run_global_checks(
    warehouse: Warehouse,
    as_of: datetime,
    thresholds: health.GlobalThresholds | None = None,
) -> HealthCheckResult:
    """Check for stuck runs and for a quarantine backlog that exceeds its size or age threshold."""
    results = health.evaluate_global_checks(
        warehouse.ledger.read(), warehouse.quarantine.read(), as_of, thresholds
    )
    return _store_check_results(warehouse, results, as_of)


def run_declared_tests(
    warehouse: Warehouse,
    tables: Collection[str],
    as_of: datetime,
    views: Tables | None = None,
) -> DataFrame:
    """Run the data tests declared on the given tables. Failures are reported without aborting the run or dropping rows."""
    return _run_and_store_tests(
        warehouse,
        [test for test in WAREHOUSE_TESTS if test.table in tables],
        as_of,
        views or {},
    )


def run_cycle_tests(
    warehouse: Warehouse,
    horizon: ReadLimits,
    as_of: datetime,
    test_everything: bool = False,
) -> DataFrame:
    """Test all gold rows, plus the bronze and silver rows ingested since the previous test cycle.

    Ingestion ids increase monotonically, so uniqueness only needs checking among the new ones. Tests that need
    a full silver table or the quarantine run only in the first cycle, or when ``test_everything`` is set.
    """
    tests, new_rows = WAREHOUSE_TESTS, {}
    if (last_tested_ids := warehouse.tested.notes()) and not test_everything:
        for entity in ENTITIES:
            last_tested_id = last_tested_ids[entity.name]
            silver_name = f"silver_{entity.name}"
            new_rows[f"bronze_{entity.name}"] = warehouse.bronze(entity).read(
                last_tested_id, horizon[entity.name]
            )
            new_rows[silver_name] = warehouse.table(silver_name).filter(
                f"bronze_ingestion_id > {last_tested_id}"
            )
        tests = [
            test for test in tests if test.table in MODELS or _is_incremental_test(test)
        ]
    results = _run_and_store_tests(warehouse, tests, as_of, new_rows)
    warehouse.tested.write(**horizon)
    return results


def failed_tests(results: DataFrame) -> DataFrame:
    """Return the results that count as run failures. Orphaned silver rows are only warnings, as parents may arrive later."""
    return results.filter(
        f"failures > 0 AND (rule <> 'relationships' OR {is_in('table_name', MODELS)})"
    )


def _is_incremental_test(test: DataTest) -> bool:
    return test.table.startswith("bronze_") or (
        test.table.startswith("silver_") and isinstance(test, RowTest)
    )


def _run_and_store_tests(
    warehouse: Warehouse, tests: Sequence[DataTest], as_of: datetime, views: Tables
) -> DataFrame:
    results_table = warehouse.test_results
    if not tests:
        return results_table.read([])
    inputs = {
        name: views[name] if name in views else warehouse.table(name)
        for name in get_required_tables(tests)
    }
    results = run_tests(inputs, tests, screen=True).selectExpr(
        "*", f"{literal(as_of)} AS tested_at"
    )
    return results_table.read([results_table.append(results)])


def _store_check_results(
    warehouse: Warehouse, results: DataFrame, as_of: datetime
) -> HealthCheckResult:
    results_table = warehouse.check_results
    pending_write = results_table.draft(
        results.selectExpr("*", f"{literal(as_of)} AS checked_at"),
        fired="count_if(triggered)",
        unhealthy="collect_set(IF(triggered, resource, NULL))",
    )
    return HealthCheckResult(
        results_table.read([results_table.commit(pending_write)]),
        **pending_write.measured,
    )
