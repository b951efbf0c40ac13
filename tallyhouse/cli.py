"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Exits with 0 on success, 3 if a health check fired, or 1 if a data test failed and --fail-on-tests is set.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse.entities import CUSTOMERS, ENTITIES, Entity
from tallyhouse.functions.times import to_utc, now
from tallyhouse.operators.health import ChecksTriggeredError, GlobalThresholds
from tallyhouse.plans import monitoring, rebuild, transform, triage, validation
from tallyhouse.plans.gate import TABLE_GROUPS, evaluate_health_gate
from tallyhouse.plans.ingestion import ingest
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.release import release_revalidated
from tallyhouse.plans.repair import repair
from tallyhouse.plans.reporting import REPORTS
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import Schemas, publish_to
from tallyhouse.sources.export import Export
from tallyhouse.sources.ledger import Run
from tallyhouse.sources.operational import (
    CutoffSource,
    DatabaseSource,
    ParquetSource,
    Source,
)
from tallyhouse.sources.warehouse import Warehouse

EXIT_TEST_FAILED = 1
EXIT_CHECK_FAILED = 3

_ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        return args.command(Warehouse(build_session(), args.warehouse), args) or 0
    except ChecksTriggeredError as error:
        for alert in error.alerts.toLocalIterator():
            print(alert.message, file=sys.stderr)
        return EXIT_CHECK_FAILED


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run one end-to-end refresh cycle, or the initial load if the warehouse is empty."""
    options = {
        "run": _create_run(args),
        "stop_on_alert": args.stop_on_alert,
        "test_everything": args.test_everything,
    }
    result = refresh(
        warehouse.spark,
        _create_source(warehouse, args),
        warehouse.folder.uri,
        args.as_of,
        **options,
    )
    for name, (landed, validated) in result.ingested.items():
        print(
            f"{name}: {landed.rows_loaded} landed, {validated.rows_rejected} rejected"
        )
    exit_code = _print_transform_result(result.transformed, args)
    result.checked.raise_if_fired()
    return exit_code


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest and validate one entity's changes, then run its source health checks."""
    result = ingest(
        warehouse,
        _create_source(warehouse, args),
        _get_entity(args),
        args.as_of,
        _create_run(args),
    )
    print(
        f"{args.entity}: {result.landed.rows_loaded} landed, {result.validated.rows_rejected} rejected"
    )
    result.checked.raise_if_fired()


def _repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill the rows of one entity that watermark-based extraction missed."""
    findings_df = repair(
        warehouse, _create_source(warehouse, args), _get_entity(args), args.as_of
    )
    findings_df.groupBy("finding", "repaired").count().orderBy(
        "finding", "repaired"
    ).show()


def _catch_up(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Validate one entity's backlog month by month."""
    for step in validation.catch_up(warehouse, _get_entity(args), args.as_of):
        print(
            f"{step.landing_month:%Y-%m}: {step.validated.rows_rejected} rejected, {step.rows_left} left"
        )


def _transform(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Update and test a group of silver and gold tables, if its sources are ready."""
    groups = list(TABLE_GROUPS) if args.group == "all" else [args.group]
    if args.ignore_checks:
        tables = [table for name in groups for table in TABLE_GROUPS[name].tables]
        horizon = warehouse.validated()
    else:
        gate_result = evaluate_health_gate(warehouse, groups)
        tables = gate_result.tables
        horizon = gate_result.horizon
        for name in gate_result.held:
            print(f"{name}: held until its sources are healthy")
    return _print_transform_result(
        transform.transform(warehouse, args.as_of, tables, horizon=horizon), args
    )


def _full_refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild silver from validated bronze, and reconcile row counts against bronze."""
    for result in rebuild.full_refresh(
        warehouse, entities=[_ENTITIES_BY_NAME[name] for name in args.entities]
    ):
        print(
            f"{result.resource}: {result.silver_rows} rows from {result.bronze_rows} in bronze"
        )


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Rebuild the selected silver and gold tables from scratch, and test them."""
    return _print_test_results(
        rebuild.rebuild_tables(warehouse, args.tables, args.as_of), args
    )


def _triage(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Close quarantine entries that now pass validation or have been superseded."""
    revalidated_count = (
        triage.revalidate_open(warehouse, args.as_of).filter("error_count = 0").count()
    )
    print(
        f"{revalidated_count} revalidated, {triage.close_superseded(warehouse, args.as_of)} superseded"
    )


def _release(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Release one entity's revalidated rows from quarantine into silver."""
    release_revalidated(warehouse, _get_entity(args), args.as_of).groupBy(
        "outcome"
    ).count().orderBy("outcome").show()


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Register silver and gold tables in the catalog. Later builds keep the entries up to date."""
    transform.merge_new_rows(
        warehouse, CUSTOMERS, warehouse.history.notes().get("last_id", 0)
    )
    publish_to(warehouse, Schemas(args.silver_schema, args.gold_schema))


def _check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Check for stuck runs and for a quarantine backlog that is too large or too old."""
    thresholds = GlobalThresholds(
        args.stuck_minutes, args.open_entries, args.open_hours
    )
    monitoring.run_global_checks(warehouse, args.as_of, thresholds).raise_if_fired()


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the first rows of a report, or write the full report to Parquet."""
    report_df = REPORTS[args.name](warehouse, args.as_of)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(truncate=False)


def _adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Initialize a warehouse from another warehouse's export, without copying its data."""
    Export(warehouse.spark, args.export).hand_over(warehouse)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact the run ledger's events into a table, and list paths that no table references any more."""
    warehouse.ledger.compact()
    for path in warehouse.superseded_paths():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("warehouse", help="the warehouse's folder")
    common.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=now(),
        help="the clock, in ISO 8601 (default: now)",
    )
    entity = argparse.ArgumentParser(add_help=False)
    entity.add_argument("entity", choices=_ENTITIES_BY_NAME)
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--source", required=True, help="a folder of Parquet tables, or a JDBC URL"
    )
    source.add_argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )
    source.add_argument(
        "--defer-future",
        action="store_true",
        help="leave rows dated after the clock for later",
    )
    source.add_argument("--run-id", help="the scheduler's id of this run")
    source.add_argument("--try-number", type=int, default=1)
    tests = argparse.ArgumentParser(add_help=False)
    tests.add_argument(
        "--fail-on-tests", action="store_true", help="exit with 1 if a data test failed"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=[common, *parents], help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh_parser = add_command("refresh", _refresh, source, tests)
    refresh_parser.add_argument(
        "--stop-on-alert",
        action="store_true",
        help="leave silver and gold alone if a check fires",
    )
    refresh_parser.add_argument(
        "--test-everything",
        action="store_true",
        help="also test the rows of earlier cycles",
    )
    add_command("ingest", _ingest, entity, source)
    add_command("repair", _repair, entity, source)
    add_command("catch-up", _catch_up, entity)
    transform_parser = add_command("transform", _transform, tests)
    transform_parser.add_argument("group", choices=[*TABLE_GROUPS, "all"])
    transform_parser.add_argument(
        "--ignore-checks",
        action="store_true",
        help="also take rows that a fired check holds back",
    )
    add_command("full-refresh", _full_refresh).add_argument(
        "--entities", nargs="+", choices=_ENTITIES_BY_NAME, default=_ENTITIES_BY_NAME
    )
    add_command("rebuild", _rebuild, tests).add_argument(
        "tables", nargs="+", choices=transform.ALL_TABLES
    )
    add_command("triage", _triage)
    add_command("release", _release, entity)
    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("--silver-schema", default=Schemas.silver)
    publish_parser.add_argument("--gold-schema", default=Schemas.gold)
    check_parser = add_command("check", _check)
    check_parser.add_argument(
        "--stuck-minutes", type=float, default=GlobalThresholds.stuck_minutes
    )
    check_parser.add_argument(
        "--open-entries", type=int, default=GlobalThresholds.open_entries
    )
    check_parser.add_argument(
        "--open-hours", type=float, default=GlobalThresholds.open_hours
    )
    report_parser = add_command("report", _report)
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument("--output", help="a new folder to write Parquet to")
    add_command("adopt", _adopt).add_argument("export", help="the export's folder")
    add_command("compact", _compact)
    return parser


def _parse_timestamp(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _get_entity(args: argparse.Namespace) -> Entity:
    return _ENTITIES_BY_NAME[args.entity]


def _create_run(args: argparse.Namespace) -> Run:
    return Run(args.run_id or Run().run_id, try_number=args.try_number)


def _create_source(warehouse: Warehouse, args: argparse.Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        source = DatabaseSource(warehouse.spark, args.source, options)
    else:
        source = ParquetSource(warehouse.spark, args.source)
    return CutoffSource(source, args.as_of) if args.defer_future else source


def _print_transform_result(
    result: transform.TransformResult, args: argparse.Namespace
) -> int:
    for name, stats in result.merges.items():
        print(
            f"silver_{name}: {stats.inserted} inserted, {stats.updated} updated, {stats.total_rows} in all"
        )
    return _print_test_results(result.test_results, args)


def _print_test_results(results_df: DataFrame, args: argparse.Namespace) -> int:
    """Print the data tests that have failures and return the exit code."""
    for test in sorted(results_df.filter("failures > 0").collect()):
        print(
            f"test failed: {test.table_name}.{test.column_name} {test.rule} ({test.failures})"
        )
    return (
        EXIT_TEST_FAILED
        if args.fail_on_tests and not monitoring.failed_tests(results_df).isEmpty()
        else 0
    )
