"""Append, resolve and report on quarantine entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.frames import union_all
from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import DAY
from tallyhouse.operators.quarantine import (
    find_blocked_entities,
    daily_backlog,
    error_profile,
)
from tallyhouse.plans.release import release_revalidated
from tallyhouse.plans.triage import close_superseded, revalidate_open
from tallyhouse.plans.validation import validate_from_start
from tallyhouse.queries.trial import seed_warehouse_from_export
from tallyhouse.session import map_concurrently
from tallyhouse.sources.export import Export


def quarantine_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate all of bronze and return the quarantine table. Existing entries are unchanged."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export)
    previous_max_id = warehouse.quarantine.last_entry_id()
    map_concurrently(
        spark,
        ENTITIES,
        lambda entity: validate_from_start(
            warehouse, entity, export.times.warehouse_time
        ),
    )
    return warehouse.quarantine.read().selectExpr(
        "bronze_table",
        "ingestion_id",
        "resource_pk",
        "status",
        "quarantined_at",
        "resolved_at",
        "size(errors) AS error_count",
        f"quarantine_id > {previous_max_id} AS is_new",
    )


def quarantine_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve entries superseded by a later valid version of the record, and return every entry's status."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export)
    before_df = warehouse.quarantine.read().selectExpr(
        "quarantine_id", "status AS status_before"
    )
    close_superseded(warehouse, export.times.warehouse_time)
    after_df = warehouse.quarantine.read().join(before_df, "quarantine_id")
    return after_df.selectExpr(
        "quarantine_id", "status", "resolved_at", "status <> status_before AS changed"
    )


def quarantine_revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate open entries against the current contracts, resolve those that pass, and return each result."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export)
    previously_open_df = warehouse.quarantine.read().filter("status = 'open'")
    error_counts = revalidate_open(warehouse, export.times.warehouse_time)
    return (
        warehouse.quarantine.read()
        .join(previously_open_df, "quarantine_id", "left_semi")
        .join(error_counts, "quarantine_id", "left")
        .selectExpr(
            "quarantine_id",
            "bronze_table",
            "ingestion_id",
            "error_count",
            "status",
            "resolved_at",
        )
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate open entries, release eligible rows to silver, and return each revalidated entry's outcome."""
    export = Export(spark, data_dir)
    warehouse = seed_warehouse_from_export(export)
    as_of = export.times.warehouse_time
    revalidate_open(warehouse, as_of)

    def release_rows(entity: Entity) -> DataFrame:
        outcomes = release_revalidated(warehouse, entity, as_of, validate=False)
        return outcomes.selectExpr("*", f"{literal(entity.name)} AS bronze_table")

    outcomes = union_all(map_concurrently(spark, ENTITIES, release_rows))
    revalidated_df = warehouse.quarantine.read().filter("status = 'revalidated'")
    return revalidated_df.join(
        outcomes, ["bronze_table", "ingestion_id"], "left"
    ).selectExpr(
        "quarantine_id",
        "bronze_table",
        "ingestion_id",
        "entity_id",
        "coalesce(outcome, 'no_row') AS outcome",
        "silver_updated_at",
    )


def quarantine_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantine errors by field and error type for triage."""
    return error_profile(Export(spark, data_dir).quarantine())


def quarantine_blocked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities that are missing or stale in silver because their latest version is quarantined."""
    export = Export(spark, data_dir)
    return find_blocked_entities(export.quarantine(), export.logs())


def quarantine_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily size and age of the open quarantine backlog through the export's last complete day."""
    export = Export(spark, data_dir)
    return daily_backlog(export.quarantine(), export.times.warehouse_time.date() - DAY)
