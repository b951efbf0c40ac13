"""Routine warehouse operations: health gating, catalog publishing and selective rebuilds."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.frames import create_literal_df, alias_exprs, union_all
from tallyhouse.functions.sql import is_in, literal
from tallyhouse.operators.quality import profile_columns, count_row_changes
from tallyhouse.plans.gate import evaluate_health_gate
from tallyhouse.plans.monitoring import failed_tests, run_source_checks
from tallyhouse.plans.rebuild import rebuild_tables
from tallyhouse.plans.transform import (
    ALL_TABLES,
    ORDER_TABLES,
    validate_table_names,
    transform,
)
from tallyhouse.plans.validation import (
    ValidationResult,
    validate_from_start,
    validate_new_rows,
)
from tallyhouse.queries.trial import seed_warehouse_from_export, empty_warehouse
from tallyhouse.schemas import INGESTION
from tallyhouse.session import configure, map_concurrently
from tallyhouse.sources.catalog import (
    PUBLISHED_TABLES,
    Schemas,
    catalog_name,
    publish_to,
)
from tallyhouse.sources.export import Export
from tallyhouse.sources.ledger import Run
from tallyhouse.sources.warehouse import ReadLimits

# Cutoff for each ready_gate round except the last, as an offset back from the export time.
_RUN_CUTOFF_AGES = (timedelta(days=113), timedelta(days=107), timedelta(days=92))
_TABLES_EXCLUDED_FROM_COMPARISON = (
    "silver_customers",
    "customers_snapshot",
    "dim_date",
)


def ready_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the exported logs through four rounds of validation, health checks and gated transforms.

    Returns one row per round and entity with ingestion counts, whether the source was ``ready`` and its table group
    ``transformed``, the number of valid rows blocked in bronze, and the resulting silver table statistics.
    """
    export = Export(spark, data_dir)
    warehouse = empty_warehouse(spark)
    as_of = export.times.warehouse_time
    entities_by_table = {f"silver_{entity.name}": entity for entity in ENTITIES}

    def record_and_validate_batch(
        run: Run, cursors: ReadLimits, entity: Entity
    ) -> ValidationResult:
        with warehouse.ledger.attempt(run, INGESTION, entity.name) as metrics:
            batch_df = warehouse.bronze(entity).read(after=cursors[entity.name])
            metrics.rows_extracted = metrics.rows_loaded = batch_df.count()
        return validate_new_rows(warehouse, entity, as_of, run)

    report_rows = []
    silver_snapshots = []
    blocked_counts = Counter()
    last_ids_by_round = export.last_ids_before(
        [as_of - age for age in _RUN_CUTOFF_AGES], ENTITIES
    )
    for round_no, last_ids in enumerate(last_ids_by_round, start=1):
        export.reveal(warehouse, last_ids)
        validation_results = map_concurrently(
            spark,
            ENTITIES,
            partial(record_and_validate_batch, Run(), warehouse.validated()),
        )
        unhealthy = run_source_checks(warehouse, as_of).unhealthy
        gate = evaluate_health_gate(warehouse)
        ready_tables = entities_by_table.keys() & gate.tables
        transform(
            warehouse,
            as_of,
            ready_tables,
            horizon=gate.horizon,
            tested=(),
            store_customers=True,
        )
        for (table, entity), result in zip(
            entities_by_table.items(), validation_results
        ):
            blocked_counts[table] = (
                0
                if table in ready_tables
                else blocked_counts[table]
                + result.rows_inspected
                - result.rows_rejected
            )
            gate_status = (
                entity.name not in unhealthy,
                table in ready_tables,
                blocked_counts[table],
            )
            report_rows.append(
                (
                    round_no,
                    entity.name,
                    result.rows_inspected,
                    result.rows_rejected,
                    *gate_status,
                )
            )
            key_exprs = f"{round_no} AS round_no", f"{literal(entity.name)} AS resource"
            silver_snapshots.append(
                warehouse.silver(entity)
                .read()
                .selectExpr(*key_exprs, "bronze_ingestion_id")
            )

    schema = """round_no INT, resource STRING, rows_landed BIGINT, rows_rejected BIGINT, ready BOOLEAN,
                transformed BOOLEAN, rows_held BIGINT"""
    join_keys = ["round_no", "resource"]
    agg_exprs = alias_exprs(
        silver_rows="count(*)", max_ingestion_id="max(bronze_ingestion_id)"
    )
    silver_stats_df = union_all(silver_snapshots).groupBy(*join_keys).agg(*agg_exprs)
    return (
        create_literal_df(spark, report_rows, schema)
        .join(silver_stats_df, join_keys, "left")
        .fillna({"silver_rows": 0})
    )


def warehouse_publish(
    spark: SparkSession, data_dir: str, schemas: Schemas | None = None
) -> DataFrame:
    """Build and publish from validated bronze, then all bronze, and profile the catalog views from a new session.

    This replaces the views in the catalog's ``silver`` and ``gold`` schemas, unless ``schemas`` specifies others.
    """
    export, schemas = Export(spark, data_dir), schemas or Schemas()
    warehouse = seed_warehouse_from_export(export)
    publish_to(warehouse, schemas)
    for read_limits in (warehouse.validated(), warehouse.landed()):
        transform(
            warehouse, export.times.warehouse_time, horizon=read_limits, tested=()
        )

    reader_session = configure(spark.newSession())

    def profile_table(table: str) -> DataFrame:
        layer, name = map(literal, PUBLISHED_TABLES[table])
        profile_df = profile_columns(reader_session.table(catalog_name(schemas, table)))
        return profile_df.selectExpr(f"{layer} AS layer", f"{name} AS table_name", "*")

    return union_all(map_concurrently(reader_session, PUBLISHED_TABLES, profile_table))


def warehouse_rebuild_selected(
    spark: SparkSession, data_dir: str, tables: Collection[str] = ORDER_TABLES
) -> DataFrame:
    """Build all tables, quarantine all invalid rows, rebuild only ``tables``, and compare rows before and after.

    ``failed_tests`` counts the failed tests of a rebuilt table, and ``exit_status`` is 1 if any test failed.
    """
    validate_table_names(tables)
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export)
    as_of = export.times.warehouse_time
    map_concurrently(spark, ENTITIES, warehouse.parse_once)
    transform(warehouse, as_of, horizon=warehouse.landed(), tested=())
    before_dfs = {
        name: warehouse.table(name)
        for name in ALL_TABLES
        if name not in _TABLES_EXCLUDED_FROM_COMPARISON
    }
    parts_before = {name: warehouse.stored(name).parts() for name in before_dfs}
    map_concurrently(
        spark, ENTITIES, lambda entity: validate_from_start(warehouse, entity, as_of)
    )
    failures_df = failed_tests(
        rebuild_tables(warehouse, tables, as_of, warehouse.landed())
    )

    # Data files are immutable, so a table with the same parts has the same rows.
    after_dfs = before_dfs | {
        name: warehouse.table(name)
        for name in before_dfs
        if warehouse.stored(name).parts() != parts_before[name]
    }
    changes_df = union_all(
        count_row_changes(before_df, after_dfs[name]).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, before_df in before_dfs.items()
    )
    is_rebuilt = is_in("table_name", tables)
    return changes_df.join(
        failures_df.groupBy("table_name").count(), "table_name", "left"
    ).selectExpr(
        "table_name",
        f"{is_rebuilt} AS rebuilt",
        "rows_before",
        "rows_after",
        "rows_dropped",
        f"IF({is_rebuilt}, CAST(coalesce(count, 0) AS INT), NULL) AS failed_tests",
        f"{int(not failures_df.isEmpty())} AS exit_status",
    )
